"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.session import checkpointed


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, most_rows: int = 2_000_000, most_text: int = 64 << 20) -> DataFrame:
    """Mark a materialised table of a few narrow columns for broadcast if it has at
    most ``most_rows`` rows and its texts ``most_text`` bytes; a larger one is
    joined by a shuffle."""
    if df.limit(most_rows + 1).count() > most_rows:
        return df
    texts = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    if texts and (df.agg(F.sum(sum(texts, F.lit(0)))).first()[0] or 0) > most_text:
        return df
    return F.broadcast(df)


def texts_as_bytes(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


#: What counts as a word in statistics over the corpus.
WORD = re.compile(r"[^\W_]{3,}")
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1 << 19


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (lower-case) and ``n``, how often it occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                seen.update(WORD.findall((text.as_py() or "").lower()))
                if len(seen) > HELD_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def with_text_key(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``text_key``, a 64-bit hash of the text.

    ``(doc_id, text_key)`` finds a row again even where ids repeat.
    """
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def _keyed(docs: DataFrame) -> DataFrame:
    # The row travels as one struct, so no column of it can clash with the keys.
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))


def _matches(rows: DataFrame, keys: DataFrame):
    return rows["id"].eqNullSafe(keys["doc_id"]) & (rows["key"] == keys["text_key"])


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows named by ``keys`` (``doc_id``, ``text_key``)."""
    rows = _keyed(docs)
    return rows.join(keys, _matches(rows, keys), "left_anti").select("doc.*")


def kept_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps; of identical rows, one.

    ``judged`` has ``doc_id``, ``text_key`` and ``kept`` for every row.  Only
    keys that go or that occur more than once are looked up, so the texts of
    all other rows stay where they are read.
    """
    marked = judged.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    marked = broadcast_if_small(checkpointed(marked.filter("NOT kept OR n > 1").drop("n")))
    rows = _keyed(docs)
    found = rows.join(marked, _matches(rows, marked), "left")
    repeated = found.filter("kept").dropDuplicates(["id", "key"])
    return found.filter("kept IS NULL").union(repeated).select("doc.*")
