"""Toxicity scores that see through disguised spelling.

A noisy-channel model undoes leetspeak (``1d10t``), spacing (``i d i o t``,
``i.d.i.o.t``) and repetition (``idiooot``): each character of a suspicious
word opens a few alternatives, and the Viterbi algorithm takes the path that a
character language model of the whole corpus finds likeliest.  The restored
words are then scored by character sequences learnt from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import table, texts_as_bytes
from countylens.session import checkpointed

#: Labelled documents the classifier is fitted on, at most.
FIT_DOCS = 20_000
#: Words whose evidence a task remembers.
REMEMBERED = 100_000
#: Words and counts of sequences that a task holds while it learns.
HELD_WORDS, HELD_SEQUENCES = 10_000, 300_000
#: Characters of the longest beginning of a word that is a piece of evidence.
LONGEST_BEGINNING = 9
#: Log odds from which a sequence counts as evidence.
LEAST_ODDS = 0.5
#: Documents from which a word is judged by itself and not by its parts.
KNOWN_WORD = 5
#: Standard errors by which a sequence's log odds are lowered, so that rare ones count little.
CAUTION = 2.0

#: Characters that stand for letters in disguised words.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
#: Channel costs in nats: reading a symbol as a letter, and dropping a symbol or a repeated letter.
SUBSTITUTED, DROPPED = 0.5, 2.0

#: Symbols of the language model: 0 anything between words, 1-26 letters, 27 bytes of other letters.
_SYMBOLS = 28
_CLASS = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0
                   for b in range(256)], np.int64)

_REPEATED = re.compile(r"(.)\1{3,}", re.DOTALL)
_DISGUISED = re.compile(r"[^\W\d_](?:[^\w\s]|[\d_])++(?<=[\d@$!|+(*._-])[^\W\d_]|[\d@$!|+(*][^\W\d_]{2}|[^\W\d_]{2}[\d@$]|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)[\w@$!|+*](?: [\w@$!|+*]){3,}(?!\S)")
_EDGE = ".,;:?\"'()[]{}<>#%&^~`=/\\-_"


def character_counts(docs: DataFrame) -> DataFrame:
    """How often each three symbols follow each other in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in texts_as_bytes(batch.column("text")):
                s = _CLASS[np.frombuffer(b"  " + text + b" ", np.uint8)]
                total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counted = docs.select("text").mapInArrow(count, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def language_model(docs: DataFrame) -> list:
    """Negative log probabilities ``[a][b][c]`` of symbol ``c`` after ``a``, ``b``."""
    counts = np.full(_SYMBOLS ** 3, 0.1)
    for gram, n in character_counts(docs).collect():  # at most 28 ** 3 rows
        counts[gram] += n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return (-np.log(counts / counts.sum(axis=2, keepdims=True))).tolist()


def restore(word: str, costs: list) -> str:
    """The likeliest plain spelling of a disguised lower-case word."""
    # A path is its cost, its last letter and a chain of all its letters.
    paths: dict[tuple[int, int], tuple[float, str, tuple | None]] = {(0, 0): (0.0, "", None)}
    for char in _REPEATED.sub(r"\1\1\1", word):
        if "a" <= char <= "z":
            readings = [(ord(char) - 96, char, 0.0)]
        elif char.isalpha():
            readings = [(27, char, 0.0)]
        else:
            readings = [(ord(c) - 96, c, SUBSTITUTED) for c in LEET.get(char, "")]
        longer: dict[tuple[int, int], tuple[float, str, tuple | None]] = {}
        for (a, b), (cost, last, letters) in paths.items():
            steps = [((b, c), cost + extra + costs[a][b][c], letter, (letters, letter)) for c, letter, extra in readings]
            if not char.isalpha() or last == char:
                steps.append(((a, b), cost + DROPPED, last, letters))
            for state, total, *rest in steps:
                if state not in longer or total < longer[state][0]:
                    longer[state] = (total, *rest)
        paths = longer
    _, letters = min(((cost + costs[a][b][0], letters) for (a, b), (cost, _, letters) in paths.items()), key=lambda p: p[0])
    plain = []
    while letters:
        letters, letter = letters
        plain.append(letter)
    return "".join(reversed(plain))


def plain_words(text: str) -> Counter[str]:
    """How often each lower-case word occurs, with letters spaced apart put together."""
    text = text.lower()
    words = Counter(text.split())
    words.update(run.replace(" ", "") for run in _SPACED.findall(text))
    return words


def sequences(word: str) -> list[str]:
    """A word between its edges, runs of four and five characters of that, and longer beginnings."""
    edged = f"^{word}$"
    runs = [edged[i:i + n] for n in (4, 5) for i in range(len(edged) - n + 1)]
    return [edged, *runs, *[edged[:n] for n in range(6, min(len(edged) - 1, LONGEST_BEGINNING) + 1)]]


def spellings(word: str, costs: list) -> list[str]:
    """A word without punctuation around it, and restored if it looks disguised."""
    bare = word.strip(_EDGE)
    found = [bare.strip("!$*+|")]
    if len(bare) >= 3 and _DISGUISED.search(bare):
        found.append(restore(bare, costs))
    return found


#: What a text is judged by: the evidence of its most telling word and of the
#: second, and that of all words together and per hundred words.
SIGNALS = ("first", "second", "total", "density")


@dataclass
class Model:
    """Everything a task needs to score texts."""

    costs: list
    evidence: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (0.0,) * (len(SIGNALS) + 1)
    known: dict[str, float] = field(default_factory=dict)

    def _of_word(self, word: str) -> float:
        found, most = self.evidence, 0.0
        for spelling in spellings(word, self.costs):
            runs = sequences(spelling)
            own = found.get(runs[0])
            most = max(most, own if own is not None else max((found[s] for s in runs if s in found), default=0.0))
        return most

    def signals(self, text: str) -> tuple[float, ...]:
        """The values of SIGNALS for a text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, words = self.known, plain_words(text)
        first = second = total = 0.0
        for word, n in words.items():
            e = known.get(word)
            if e is None:
                e = known[word] = self._of_word(word)
            if e:
                total += e * n
                if e > first:
                    first, second = e, first
                elif e > second:
                    second = e
        return first, second, math.log1p(total), math.log1p(100 * total / max(1, words.total()))

    def score(self, text: str) -> float:
        x = self.weights[0] + sum(w * s for w, s in zip(self.weights[1:], self.signals(text)))
        return 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))


def _sequence_counts(sample: DataFrame, costs: list) -> DataFrame:
    """In how many toxic and other documents each character sequence occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset] = {}
        seen = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            every = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), *[pa.array([n[s] for s in every], pa.int64()) for n in seen]],
                ["sequence", "other", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found: set[str] = set()
                for word in plain_words(text.as_py() or ""):
                    if word not in known:
                        if len(known) >= HELD_WORDS:
                            known.clear()
                        known[word] = frozenset(s for w in spellings(word, costs) for s in sequences(w))
                    found |= known[word]
                seen[toxic].update(found)
                if len(seen[0]) + len(seen[1]) > HELD_SEQUENCES:
                    yield counted()
                    for n in seen:
                        n.clear()
        yield counted()

    counted = sample.select("text", "toxic").mapInArrow(count, "sequence string, other long, toxic long")
    return counted.groupBy("sequence").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps: an intercept and weights of at least 0."""
    used = [0, *range(1, x.shape[1] + 1)]
    x = np.column_stack([np.ones(len(x)), x])
    while True:
        own, w = x[:, used], np.zeros(len(used))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(own @ w, -30, 30)))
            step = np.linalg.solve(own.T * (p * (1 - p) + 1e-9) @ own + ridge * np.eye(len(w)), own.T @ (y - p) - ridge * w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        if len(used) == 1 or w[1:].min() >= 0:
            return np.bincount(used, w, x.shape[1])
        del used[1 + int(w[1:].argmin())]


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The language model counts every text of ``docs``.  The classifier is
    fitted on at most FIT_DOCS labelled documents, chosen by a hash of their
    ids: two thirds teach the character sequences, the rest how far to trust
    them.  Rows without an id, a label or a text teach nothing; without labels
    every score is below one half.
    """
    model = Model(language_model(docs))
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCS))
    sample = checkpointed(docs.select("doc_id", "text").filter("text IS NOT NULL")
                          .join(F.broadcast(chosen), "doc_id")  # at most FIT_DOCS rows
                          .withColumn("teaches", F.pmod(F.xxhash64(F.lit("teach"), "doc_id"), F.lit(3)) > 0))
    teaching = sample.filter("teaches")
    toxic, every = teaching.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    t, o = F.col("toxic") + 0.5, F.col("other") + 0.5
    odds = F.log(t / (toxic + 1)) - F.log(o / (every - toxic + 1)) - CAUTION * F.sqrt(1 / t + 1 / o)
    own = F.col("sequence").startswith("^") & F.col("sequence").endswith("$") & (F.col("toxic") + F.col("other") >= KNOWN_WORD)
    strong = (_sequence_counts(teaching, model.costs).select("sequence", F.greatest(odds, F.lit(0.0)).alias("odds"), own.alias("own"))
              .filter((F.col("odds") > LEAST_ODDS) | F.col("own")).select("sequence", "odds"))
    model.evidence = dict(map(tuple, strong.collect()))  # sequences of a bounded sample

    def signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.signals(t.as_py()) for t in batch.column("text")]).reshape(-1, len(SIGNALS))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column("toxic")], [*SIGNALS, "toxic"])

    rest = sample.filter("NOT teaches").select("text", F.col("toxic").cast("double").alias("toxic"))
    kinds = ", ".join(f"{c} double" for c in (*SIGNALS, "toxic"))
    seen = np.array(rest.mapInArrow(signals, kinds).collect()).reshape(-1, len(SIGNALS) + 1)
    seen = np.r_[seen, np.zeros((1, seen.shape[1]))]  # a text without evidence isn't toxic
    model.weights = tuple(_logistic(seen[:, :-1], seen[:, -1]).tolist())
    model.known.clear()
    return model


def toxicity(text: Column, model: Model, spark: SparkSession) -> Column:
    """The score of a text, from 0 to 1; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for batch in batches:
            yield pa.array([own.score(t.as_py() or "") for t in batch], pa.float64())

    return score(text)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_tables(spark: SparkSession, base: str) -> Model:
    """The model of a folder's documents and labels, a fifth of which is held out."""
    return fit(table(spark, base, "documents"), table(spark, base, "labels").filter(~_held_out()))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without rows that score one half or more, all columns kept."""
    return docs.filter(toxicity(F.col("text"), model, docs.sparkSession) < 0.5)


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Job: the toxicity score of every document."""
    model = fit_on_tables(spark, base)
    scored = table(spark, base, "documents").select(
        "doc_id", _held_out().alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
