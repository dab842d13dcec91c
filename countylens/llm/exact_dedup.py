"""Exact duplicates by counting quotient filters.

Each partition counts the 64-bit fingerprints of its texts in a counting
quotient filter: the high half of a fingerprint (the quotient) names a run,
the low half (the remainder) is kept in sorted order within the run, beside
its count.  Filters of different partitions merge without loss, since equal
fingerprints meet when the sorted remainders of a run are merged and their
counts add up.  Only texts whose fingerprint was counted more than once are
then compared byte by byte; all others are unique and are never shuffled for
comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import broadcast_if_small, kept_rows, table, texts_as_bytes, with_text_key
from countylens.session import checkpointed

#: Fingerprints that one merged filter block holds on average, at most.
BLOCK_FINGERPRINTS = 1 << 20


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shas = [hashlib.sha256(t.lower()).digest() for t in texts_as_bytes(batch.column("text"))]
        marks = np.frombuffer(b"".join(s[:8] for s in shas), "<i8")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(shas, pa.binary()), pa.array(marks)],
            ["doc_id", "text_key", "sha", "fingerprint"])


def _folded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = pc.ascii_lower(batch.column("text").fill_null(""))
        shas = [hashlib.sha256(t).digest() for t in texts_as_bytes(folded)]
        marks = np.frombuffer(b"".join(s[:8] for s in shas), "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(shas, pa.binary()), folded.cast(pa.string())],
                                         ["fingerprint", "sha", "folded"])


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """A counting quotient filter of sorted distinct fingerprints: occupied
    quotients, the length of each run, sorted remainders, and their counts."""
    quotients, runs = np.unique((fingerprints >> np.uint64(32)).astype("<u4"), return_counts=True)
    return (quotients.tobytes(), runs.astype("<u4").tobytes(),
            fingerprints.astype("<u4").tobytes(), counts.astype("<u8").tobytes())


def merge_filters(filters: list[tuple[bytes, bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and summed counts of several filters.

    Each filter is already sorted, which the stable sort uses: it merges the
    sorted stretches instead of sorting anew.
    """
    parts, counts = [], []
    for quotients, runs, remainders, n in filters:
        high = np.repeat(np.frombuffer(quotients, "<u4"), np.frombuffer(runs, "<u4")).astype("<u8")
        parts.append((high << np.uint64(32)) | np.frombuffer(remainders, "<u4"))
        counts.append(np.frombuffer(n, "<u8"))
    found, n = np.concatenate(parts), np.concatenate(counts)
    order = np.argsort(found, kind="stable")
    found, n = found[order], n[order]
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    return found[first], np.add.reduceat(n, first)


def partition_filters(digests: DataFrame, block_bits: int) -> DataFrame:
    """One counting quotient filter per partition, cut into blocks by the
    first ``block_bits`` bits of the quotient."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column("fingerprint").to_numpy(zero_copy_only=False).view("<u8") for b in batches]
        if not seen:
            return
        found, counts = np.unique(np.concatenate(seen), return_counts=True)
        blocks = (found >> np.uint64(64 - block_bits)).astype("i8")
        cuts = np.flatnonzero(np.diff(blocks)) + 1
        rows = [(int(b[0]), *pack_filter(f, n)) for b, f, n in
                zip(np.split(blocks, cuts), np.split(found, cuts), np.split(counts, cuts)) if len(b)]
        names = ["block", "quotients", "runs", "remainders", "counts"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema(
            [("block", pa.int64()), *[(n, pa.binary()) for n in names[1:]]]))

    return digests.select("fingerprint").mapInArrow(
        build, "block long, quotients binary, runs binary, remainders binary, counts binary")


def repeated_fingerprints(digests: DataFrame, rows: int) -> DataFrame:
    """Fingerprints counted more than once over all partitions."""
    block_bits = max(6, (max(rows, 1) // BLOCK_FINGERPRINTS).bit_length())

    def merge(block: pd.DataFrame) -> pd.DataFrame:
        found, n = merge_filters(list(block[["quotients", "runs", "remainders", "counts"]].itertuples(index=False)))
        return pd.DataFrame({"fingerprint": found[n > 1].view("<i8")})

    return partition_filters(digests, block_bits).groupBy("block").applyInPandas(merge, "fingerprint long")


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), the row that stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Of equal texts the row with the largest id stays, and of
    several such rows exactly one.  Returns ``doc_id``, ``text_key``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per
    input row.  An empty table gives an empty result; other columns are not
    read.
    """
    keyed = with_text_key(docs)
    digests = checkpointed(
        keyed.mapInArrow(_digests, "doc_id long, text_key long, sha binary, fingerprint long")
        .withColumn("row", F.monotonically_increasing_id()))
    repeated = broadcast_if_small(checkpointed(repeated_fingerprints(digests, digests.count())))

    # Byte verification: grouping by the text itself tells equal texts from
    # texts that merely share a fingerprint.  Copies collapse before the shuffle.
    texts = docs.select("text").mapInArrow(_folded_texts, "fingerprint long, sha binary, folded string")
    verified = (texts.join(repeated, "fingerprint", "left_semi").groupBy("sha", "folded").agg(F.count("*").alias("n"))
                .groupBy("sha").agg(F.sum("n").alias("n"), F.count("*").alias("texts")))
    groups = (digests.join(repeated, "fingerprint", "left_semi").groupBy("sha")
              .agg(F.max(F.struct("doc_id", "row")).alias("last")))
    groups = groups.join(verified, "sha").select(
        "sha", "last", F.when(F.col("texts") == 1, F.col("n"))
        .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long")).alias("n"))

    return digests.join(broadcast_if_small(checkpointed(groups), most_rows=500_000), "sha", "left").select(
        "doc_id", "text_key",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return kept_rows(docs, find_copies(docs))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Job: every document with the copy that stays and the size of its group."""
    found = find_copies(table(spark, base, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_key")
