"""Near duplicates by SimHash and pigeonhole blocks.

Two fingerprints that differ in at most ``distance`` bits must agree on some
of the blocks into which they are cut, so only fingerprints that share those
blocks are compared.  Equal fingerprints are one row from the start, blocks
that many fingerprints share are compared in pieces of bounded size, and of
the links found in a piece only a spanning forest leaves the task, which is
all that groups need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import kept_rows, table, texts_as_bytes, with_text_key
from countylens.llm.components import component_roots
from countylens.session import checkpointed

BITS = 64
#: Mean number of fingerprints per block beyond which longer block keys are used.
MEAN_SHARED = 256
#: Fingerprints of one block compared in one piece.
PIECE = 1024
#: Rows compared at a time within a task.
BUFFER = 1 << 18

_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``.

    Each byte of a word counts one bit position; a word can add up 255 hashes
    before its bytes would overflow.
    """
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    rows = padded.reshape(-1, 255)
    result = 0
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        totals = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for lane in np.flatnonzero(2 * totals > len(hashes)):
            result |= 1 << (8 * int(lane) + bit)
    return result


def simhash(text: bytes, words_per_shingle: int = 4) -> int:
    """The SimHash fingerprint of a text; 0 if it has no words.

    A-Z are lower-cased, words are split at white space, and each shingle of
    consecutive words, repeats included, is hashed by XXH64 with seed 42.  A
    text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    return _majority(np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64))


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (64 bits) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t, words_per_shingle) for t in texts_as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(marks.view(np.int64))],
                ["doc_id", "text_key", "fingerprint"])

    return with_text_key(docs).mapInArrow(each, "doc_id long, text_key long, fingerprint long")


def block_masks(distance: int, rows: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree on one.

    Cut into ``distance + c`` blocks, such a pair agrees on at least ``c`` of
    them; there is one mask for each choice of ``c``.  ``c`` grows with the
    table, so that the number of fingerprints behind one key stays bounded.
    """
    agreeing = 1
    while rows >> (BITS * agreeing // (distance + agreeing)) > MEAN_SHARED and agreeing < 4:
        agreeing += 1
    edges = np.linspace(0, BITS, distance + agreeing + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agreeing)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item linked to it by any path."""
    root = np.arange(size)
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _links_in_pieces(piece: np.ndarray, marks: np.ndarray, distance: int) -> np.ndarray:
    """The root of each row after linking close fingerprints of equal pieces;
    rows of a piece are adjacent."""
    n = len(piece)
    root, shift, rows = np.arange(n), 1, np.arange(n - 1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    pending = 0
    while len(rows):
        rows = rows[piece[rows] == piece[rows + shift]]
        close = rows[np.bitwise_count(marks[rows] ^ marks[rows + shift]) <= distance]
        found.append((close, close + shift))
        pending += len(close)
        shift += 1
        rows = rows[rows < n - shift]
        if pending > BUFFER or not len(rows):
            # Contract what was found so far, so that dense groups stay small.
            a = np.concatenate([np.arange(n), *(x for x, _ in found)])
            b = np.concatenate([root, *(y for _, y in found)])
            root, found, pending = spanning_links(n, a, b), [], 0
    return root


def close_links(nodes: DataFrame, distance: int, rows: int) -> DataFrame:
    """Links ``a``, ``b`` that join all ``nodes`` (``node``, ``fingerprint``,
    distinct fingerprints) within ``distance`` bits of each other into groups."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("part"))
                     for i, m in enumerate(block_masks(distance, rows))])
    shared = nodes.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", "key.*")

    # A block with many fingerprints is dealt into pieces; every two pieces meet.
    crowded = (shared.groupBy("mask", "part").agg(F.count("*").alias("n")).filter(F.col("n") > PIECE)
               .select("mask", "part", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    dealt = (shared.join(crowded, ["mask", "part"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .select("node", "fingerprint",
                     F.xxhash64("mask", "part", F.least("own", "other"), F.greatest("own", "other")).alias("piece")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size = 0

        def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
            piece, node, marks = columns
            root = _links_in_pieces(piece, marks.view(np.uint64), distance)
            own = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]])], ["a", "b"])

        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("piece", "node", "fingerprint")])
            size += batch.num_rows
            if size >= BUFFER:
                joined = [np.concatenate(c) for c in zip(*held)]
                whole = int(np.searchsorted(joined[0], joined[0][-1]))  # the last piece may go on
                if whole:
                    yield linked([c[:whole] for c in joined])
                held = [[c[whole:].copy() for c in joined]]
                size = len(held[0][0])
        if held:
            yield linked([np.concatenate(c) for c in zip(*held)])

    return dealt.repartition("piece").sortWithinPartitions("piece").select("piece", "node", "fingerprint").mapInArrow(
        compare, "a long, b long")


def group_near_copies(docs: DataFrame, distance: int = 4, words_per_shingle: int = 4) -> DataFrame:
    """For every row its fingerprint and the smallest ``doc_id`` of its group.

    Rows link when their fingerprints differ in at most ``distance`` bits, and
    a group is everything reachable over links.  Null and empty texts have
    fingerprint 0 and link like any other.  Rows that share an id count as one
    document.  A row without an id has the group of its fingerprint's other
    rows, or none.  Returns ``doc_id``, ``text_key``, ``fingerprint`` (16 hex
    digits) and ``component_id``; an empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(docs, words_per_shingle))
    nodes = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    known = nodes.filter("node IS NOT NULL")
    roots = component_roots(close_links(known, distance, nodes.count()))
    groups = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, distance: int = 4, words_per_shingle: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns kept.

    The row with the smallest id stays; a row without any group stays too.
    """
    stays = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return kept_rows(docs, group_near_copies(docs, distance, words_per_shingle).withColumn("kept", stays))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Job: the fingerprint and near-copy group of every document."""
    groups = group_near_copies(table(spark, base, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id", "text_key")
