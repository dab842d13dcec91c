"""Benchmark contamination by a distributed positional inverted index.

The corpus is indexed in segments of about a megabyte of text.  A segment
holds, for each of its terms, the sorted list of positions at which the term
stands (its postings), so it can be searched on its own, and building and
searching need no shuffle.  A phrase of the benchmark is looked up from its
rarest terms on: the positions of each term, less the term's place in the
phrase, are intersected until none is left or all terms agree.

:func:`build_index` gives the index as a table; write it once to search the
same corpus for further benchmarks without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import broadcast_if_small, table, texts_as_bytes, with_text_key, without_rows
from countylens.session import checkpointed

#: Text bytes after which a segment is closed.
SEGMENT_BYTES = 1 << 20
#: Documents after which a segment is closed.
SEGMENT_DOCS = 1 << 16
#: Free positions between documents, so that no match spans two of them.
GAP = 64
#: Benchmark words that are searched for in one pass over the index.
PASS_WORDS = 1 << 20

#: A-Z become a-z; digits, letters and all non-ASCII characters belong to words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_INDEX = ("doc_ids array<long>, text_keys array<long>, starts binary, lengths binary, "
          "terms array<binary>, ends binary, postings binary")
_FOUND = ("segment long, nth int, doc_id long, text_key long, n_words long, "
          "hits array<struct<start:int, length:int>>, items array<string>, near_items array<string>")


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, lower-cased in A-Z."""
    return text.translate(_FOLD).split()


def _segment(rows: list[tuple], words: list[bytes], lengths: list[int]) -> dict:
    sizes = np.array(lengths, "<i8")
    starts = np.cumsum(sizes + GAP) - sizes - GAP
    terms = pa.array(words, pa.binary()).dictionary_encode()
    ids = terms.indices.to_numpy(zero_copy_only=False).astype("<i4")
    positions = np.arange(len(ids)) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
    return {"doc_ids": [r[0] for r in rows], "text_keys": [r[1] for r in rows],
            "starts": starts.astype("<i8").tobytes(), "lengths": sizes.tobytes(), "terms": terms.dictionary,
            "ends": np.cumsum(np.bincount(ids, minlength=len(terms.dictionary))).astype("<i8").tobytes(),
            "postings": positions[np.argsort(ids, kind="stable")].astype("<i4").tobytes()}


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    words: list[bytes] = []
    lengths: list[int] = []
    size = 0

    def closed() -> pa.RecordBatch:
        s = _segment(rows, words, lengths)
        columns = [pa.array([s["doc_ids"]], pa.list_(pa.int64())), pa.array([s["text_keys"]], pa.list_(pa.int64())),
                   pa.array([s["starts"]]), pa.array([s["lengths"]]),
                   pa.ListArray.from_arrays(pa.array([0, len(s["terms"])], pa.int32()), s["terms"]),
                   pa.array([s["ends"]]), pa.array([s["postings"]])]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _INDEX.split(", ")])

    for batch in batches:
        ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
        for doc_id, key, text in zip(ids, keys, texts_as_bytes(batch.column("text"))):
            own = words_of(text)
            rows.append((doc_id, key))
            words.extend(own)
            lengths.append(len(own))
            size += len(text)
            if size >= SEGMENT_BYTES or len(rows) >= SEGMENT_DOCS:
                yield closed()
                rows, words, lengths, size = [], [], [], 0
    if rows:
        yield closed()


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (``doc_id``, ``text``), a row per segment."""
    index = with_text_key(docs).mapInArrow(_index_batches, _INDEX)
    return index.withColumn("segment", F.monotonically_increasing_id())


class Phrases:
    """All windows of ``width`` consecutive words of a set of items."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        vocabulary: dict[bytes, int] = {}
        windows, owners = [], []
        self.width = width
        self.names = [name for name, _ in items]
        for number, (_, text) in enumerate(items):
            ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of((text or "").encode())]
            if ids:
                ids += [-1] * (width - len(ids))  # a short item is one window
                windows.append(np.lib.stride_tricks.sliding_window_view(np.array(ids, np.int32), width))
                owners.append(np.full(len(windows[-1]), number))
        self.vocabulary = pa.array(list(vocabulary), pa.binary())
        self.windows = np.concatenate(windows) if windows else np.empty((0, width), np.int32)
        self.owners = np.concatenate(owners) if owners else np.empty(0, int)


def _within(places: np.ndarray, at: np.ndarray, slop: int) -> np.ndarray:
    """Which of ``at`` have one of the sorted ``places`` within ``slop``."""
    nearest = np.searchsorted(places, (at - slop).astype(places.dtype))
    found = nearest < len(places)
    found[found] = places[nearest[found]] <= at[found] + slop
    return found


def _search(segment: dict, phrases: Phrases, slop: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each phrase that occurs: its number, its length, the positions of
    its exact occurrences and those of occurrences with words out of place."""
    ends = np.frombuffer(segment["ends"], "<i8")
    postings = np.frombuffer(segment["postings"], "<i4")
    terms = pc.index_in(phrases.vocabulary, value_set=segment["terms"]).fill_null(-1).to_numpy(zero_copy_only=False)
    here = np.where(phrases.windows < 0, -2, np.r_[terms, -1][phrases.windows])
    begins = np.r_[0, ends[:-1]]
    counts = ends - begins
    for number in np.flatnonzero((here != -1).all(axis=1)):
        window = here[number][here[number] >= 0]
        # Rarest first: the candidates never outgrow the shortest list.  Around a
        # match every word stands within twice the slop of its place beside the
        # rarest word, which leaves few candidates for the two exact tests.
        order = np.argsort(counts[window], kind="stable").tolist()
        places = [(o, postings[begins[window[o]]:ends[window[o]]]) for o in order]
        candidates = places[0][1].astype("i8") - order[0]
        for place, positions in places[1:]:
            candidates = candidates[_within(positions, candidates + place, 2 * slop)]
            if not len(candidates):
                break
        if not len(candidates):
            continue
        exact = candidates
        near = np.unique(candidates[:, None] + np.arange(-slop, slop + 1))
        for place, positions in places:
            exact = exact[_within(positions, exact + place, 0)]
            near = near[_within(positions, near + place, slop)]
        if len(near):
            yield int(number), len(window), exact, near


def find_phrases(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    """Search every segment of ``index``; one row per indexed document."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    return index.mapInArrow(lambda segments: _searched(segments, shared.value, slop), _FOUND)


def _find_phrases_once(docs: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    """As :func:`find_phrases`, with an index that isn't kept: each segment is
    searched by the Python worker that has just built it."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    return with_text_key(docs).mapInArrow(
        lambda batches: _searched(_index_batches(batches), shared.value, slop), _FOUND)


def _searched(segments: Iterator[pa.RecordBatch], wanted: Phrases, slop: int) -> Iterator[pa.RecordBatch]:
    for batch in segments:
        for row in range(batch.num_rows):
            yield _matches_of({n: batch.column(n)[row] for n in batch.schema.names}, wanted, slop)


def _matches_of(row: dict, wanted: Phrases, slop: int) -> pa.RecordBatch:
    segment = {"terms": row["terms"].values, "ends": row["ends"].as_py(), "postings": row["postings"].as_py()}
    starts = np.frombuffer(row["starts"].as_py(), "<i8")
    hits: dict[int, set] = {}
    items: dict[int, set] = {}
    near_items: dict[int, set] = {}
    for number, length, exact, near in _search(segment, wanted, slop):
        name = wanted.names[wanted.owners[number]]
        for doc in np.searchsorted(starts, near + slop, "right") - 1:
            near_items.setdefault(int(doc), set()).add(name)
        for doc, at in zip((np.searchsorted(starts, exact, "right") - 1).tolist(), exact.tolist()):
            hits.setdefault(doc, set()).add((at - int(starts[doc]), length))
            items.setdefault(doc, set()).add(name)

    def listed(found: dict[int, set]) -> pa.Array:
        return pa.array([sorted(found.get(d, set()) - {None}) for d in range(len(starts))], pa.list_(pa.string()))

    spans = [[{"start": a, "length": n} for a, n in sorted(hits.get(d, ()))] for d in range(len(starts))]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(starts), row["segment"].as_py() if "segment" in row else 0)), pa.array(np.arange(len(starts), dtype="i4")),
         row["doc_ids"].values, row["text_keys"].values, pa.array(np.frombuffer(row["lengths"].as_py(), "<i8")),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
         listed(items), listed(near_items)],
        ["segment", "nth", "doc_id", "text_key", "n_words", "hits", "items", "near_items"])


def _passes(benchmark: DataFrame, width: int) -> Iterator[tuple[Phrases, bool]]:
    """The items in passes of about PASS_WORDS words, and whether each is the
    last; a longer item is a pass of its own."""
    held, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size >= PASS_WORDS:
            yield Phrases(held, width), False
            held, size = [], 0
        held.append((item_id, text))
        size += len((text or "").split())
    yield Phrases(held, width), True


def _find_items(docs: DataFrame, benchmark: DataFrame, width: int, slop: int) -> DataFrame:
    """All passages found in each document.

    A pass fits every task.  If there are several, only one is held at a time,
    and its matches are stored before the next one is read.
    """
    index, found = None, []
    for phrases, last in _passes(benchmark, width):
        if last and index is None:
            return _find_phrases_once(docs, phrases, slop)
        index = index or checkpointed(build_index(docs))
        found.append(checkpointed(find_phrases(index, phrases, slop)))
    return reduce(DataFrame.union, found).groupBy("segment", "nth").agg(
        *[F.first(c).alias(c) for c in ("doc_id", "text_key", "n_words")],
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")])


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, slop: int = 2,
                       least_share: float = 0.05) -> DataFrame:
    """Which documents hold passages of ``benchmark`` (``item_id``, ``text``).

    A passage is a window of ``width`` consecutive words of an item, or the
    whole of a shorter one.  ``hits`` lists where passages stand in a document
    (first word and length), ``items`` the items they come from, and
    ``near_items`` items of which every word of a window stands within
    ``slop`` words of its place.  A document is ``contaminated`` when the
    ``n_hit`` words inside exact hits are at least ``least_share`` of its
    ``n_words``.

    One row per document.  Null and empty texts have no words; an item without
    an id marks words but is not listed; an empty benchmark marks nothing.
    """
    if width + 2 * slop > GAP:
        raise ValueError(f"width + 2 * slop may be at most {GAP}")
    found = _find_items(docs, benchmark, width, slop)

    def covered(seen, hit):
        end = hit["start"] + hit["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(seen["end"], hit["start"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["total"] + fresh).alias("total"))

    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    n_hit = F.aggregate("hits", nothing, covered)["total"].cast("long")
    return found.drop("segment", "nth").withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") / F.col("n_words") >= least_share))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows, all columns kept."""
    found = find_contamination(docs, benchmark).filter("contaminated").select("doc_id", "text_key")
    return without_rows(docs, broadcast_if_small(checkpointed(found)))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Job: benchmark passages found in every document."""
    found = find_contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
        "hits", "items", "near_items")
