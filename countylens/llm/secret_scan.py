"""Credentials left in texts, told from harmless strings by a random forest.

A pattern finds every string long and mixed enough to be a key.  Most are
not: card numbers, checksums, identifiers, placeholders.  A forest trained on
labelled findings removes these false positives.  It looks at a candidate's
length, how usual its characters follow each other, how much of it dictionary
words cover, the path of its document, and the words around it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm.common import texts_as_bytes, word_counts
from countylens.session import checkpointed

#: Labelled findings the forest is fitted on, at most.
FIT_FINDINGS = 50_000
#: The dictionary: words of at least four letters that make up at least this share of all words, so at most 200,000.
DICTIONARY_SHARE = 1 / 200_000
#: Words on each side of a candidate, and slots into which their hashes are counted.
NEIGHBOURS, WORD_SLOTS, PATH_SLOTS = 4, 64, 16
TREES, DEPTH = 40, 8

#: At least 16 characters as keys have them, with a digit among them.  "=" only pads the end; elsewhere it assigns.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?:[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
                        r"|(?:[A-Za-z0-9+/_-]{15}=|[A-Za-z0-9+/_-]{14,15}==)(?![A-Za-z0-9+/_=-]))")
_NEAR = re.compile(r"[^\W\d_]+|[:=]")
_LETTERS = re.compile(r"[a-z]{4,}")

FINDING = "doc_id long, path string, start int, end int, value string, before array<string>, after array<string>"
_FEATURES = 4 + 2 * WORD_SLOTS + PATH_SLOTS


@dataclass(frozen=True)
class Corpus:
    """What all texts together tell about usual strings."""

    transitions: np.ndarray  # negative log probability of each byte after each other
    dictionary: frozenset[str]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every string in ``docs`` (``doc_id``, ``text``, ``path``) that may be a credential.

    ``before`` and ``after`` hold the words around it, the nearest first.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, where, text in zip(batch.column("doc_id").to_pylist(), batch.column("path").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                found = list(_CANDIDATE.finditer(text))
                words = list(_NEAR.finditer(text)) if found else []
                for m in found:
                    before = words[max(0, (at := bisect_right(words, m.start(), key=re.Match.end)) - NEIGHBOURS):at][::-1]
                    after = words[(at := bisect_left(words, m.end(), key=re.Match.start)):at + NEIGHBOURS]
                    rows.append((doc_id, where, *m.span(), m[0], *([w[0].lower() for w in near] for near in (before, after))))
            near = pa.list_(pa.string())
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), near, near]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [c.split()[0] for c in FINDING.split(", ")])

    return docs.select("doc_id", F.col(path).cast("string").alias("path"), "text").mapInArrow(each, FINDING)


def corpus_statistics(docs: DataFrame) -> Corpus:
    """Character transitions and dictionary, counted over all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for text in texts_as_bytes(batch.column("text")):
                s = np.frombuffer(text, np.uint8).astype(np.int64)
                total += np.bincount(s[:-1] * 256 + s[1:], minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    counts = np.full(1 << 16, 0.5)
    pairs = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n"))
    for pair, n in pairs.collect():  # at most 65,536 rows
        counts[pair] += n
    counts = counts.reshape(256, 256)
    words = checkpointed(word_counts(docs))
    least = (words.agg(F.sum("n")).first()[0] or 0) * DICTIONARY_SHARE
    frequent = words.filter(F.col("word").rlike("^[a-z]{4,}$") & (F.col("n") >= least)).select("word")
    return Corpus(-np.log(counts / counts.sum(axis=1, keepdims=True)), frozenset(r.word for r in frequent.collect()))


def covered(value: str, dictionary: frozenset[str]) -> float:
    """Share of a string's characters that dictionary words cover, longest first."""
    total = 0
    for run in _LETTERS.findall(value.lower()):
        at = 0
        while at <= len(run) - 4:
            size = next((n for n in range(min(16, len(run) - at), 3, -1) if run[at:at + n] in dictionary), 0)
            total += size
            at += size or 1
    return total / max(1, len(value))


def _slots(words: list[str], slots: int) -> np.ndarray:
    marks = [xxhash.xxh32_intdigest(w) % slots for w in words]
    return np.bincount(np.array(marks, int), minlength=slots).astype(float)


def features(value: str, path: str | None, before: list[str], after: list[str], corpus: Corpus) -> np.ndarray:
    """The numbers by which the forest judges a candidate."""
    s = np.frombuffer(value.encode(), np.uint8).astype(int)
    kinds = np.select([(48 <= s) & (s <= 57), s >= 97, s >= 65], [0, 1, 2], 3)
    own = [len(s), corpus.transitions[s[:-1], s[1:]].mean() if len(s) > 1 else 0.0,
           (kinds[1:] != kinds[:-1]).mean() if len(s) > 1 else 0.0, covered(value, corpus.dictionary)]
    return np.concatenate([own, _slots(before, WORD_SLOTS), _slots(after, WORD_SLOTS),
                           _slots(_NEAR.findall((path or "").lower()), PATH_SLOTS)])


def with_features(findings: DataFrame, corpus: Corpus) -> DataFrame:
    """``findings`` with their ``features`` as a vector."""
    shared = findings.sparkSession.sparkContext.broadcast(corpus)  # at most 64 Ki pairs and 200,000 words

    @F.arrow_udf("array<double>")
    def each(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = [features(v or "", p, b or [], a or [], shared.value) for v, p, b, a in zip(*(c.to_pylist() for c in columns))]
            values = np.concatenate(rows) if rows else np.empty(0)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * _FEATURES, pa.int32()), pa.array(values))

    return findings.withColumn("features", array_to_vector(each("value", "path", "before", "after")))


def fit_forest(labelled: DataFrame, corpus: Corpus) -> RandomForestClassificationModel | None:
    """A forest from findings with ``is_secret`` 0 or 1; none unless both occur.

    At most FIT_FINDINGS rows are used, chosen by a hash of their content.
    """
    order = F.xxhash64("value", "path", "before", "after", "doc_id")
    rows = checkpointed(with_features(labelled.filter("is_secret IN (0, 1)").orderBy(order).limit(FIT_FINDINGS), corpus)
                        .select("features", F.col("is_secret").cast("double").alias("label")))
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird").fit(rows)


def scan_secrets(docs: DataFrame, labelled: DataFrame, path: str = "source", found: DataFrame | None = None) -> DataFrame:
    """A row for each candidate in ``docs``, with the forest's judgement.

    Returns ``doc_id``, ``start`` and ``end`` in characters, ``value_sha256``
    in place of the string itself, ``score`` and ``is_secret``.  Null and empty
    texts have no candidates.  Without labelled findings of both kinds every
    candidate is kept: its score is null and ``is_secret`` true.  ``found`` are
    the candidates, if they have been searched before.
    """
    corpus = corpus_statistics(docs)
    model = fit_forest(labelled, corpus)
    found = find_candidates(docs, path) if found is None else found
    if model:
        found = model.transform(with_features(found, corpus)).withColumn("score", vector_to_array("probability")[1])
    else:
        found = found.withColumn("score", F.lit(None).cast("double"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score",
                        F.coalesce(F.col("score") >= 0.5, F.lit(True)).alias("is_secret"))
