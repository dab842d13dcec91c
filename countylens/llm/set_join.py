"""Documents linked by the Jaccard similarity of their word n-grams.

Two similar sets must share one of their first elements, whatever the order
of elements; with frequent n-grams last, few other sets share any of these.
Sets that share one meet in a tile, sorted by size, where only sizes close
enough are compared.  A hashed bitmap of each set bounds the overlap from
above by counting bits.  What passes is compared exactly, as sorted arrays, in
tiles of their own; there, pairs that links already join aren't compared again.

Equal sets are one node from the start, and what leaves a tile is a spanning
forest of its links, so large groups of copies never become lists of pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import broadcast_if_small, table, texts_as_bytes, with_text_key
from countylens.llm.components import component_roots
from countylens.llm.near_dedup import spanning_links
from countylens.session import checkpointed

#: Text bytes that are split into words at a time within a task.
BLOCK_BYTES = 2 << 20
#: Fewest bits in a bitmap; sets of over twice as many elements have larger ones.
BITMAP_BITS = 1024
#: Counters for the frequency of n-grams; each covers an equal share of all hashes.
COUNTERS = 1 << 20
#: Counters that are summed in one row.
COUNTER_BLOCK = 1 << 14
#: Sets in one tile; what is more is dealt into several, every two of which meet.
TILE = 2048
#: Rows, or bytes of sets and bitmaps, compared at a time within a task.
BUFFER, BUFFER_BYTES = 1 << 17, 32 << 20

_MIX = np.uint64(0xD6E8FEB86659FD93)
_PROFILE = "doc_id long, text_key long, n_shingles long, node long, bitmap binary, block int, counts binary"


def _shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles."""
    split = [text.lower().split() for text in texts]
    flat = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    hashed = np.array([xxhash.xxh64_intdigest(w) for w in flat.dictionary.to_pylist()], np.uint64)
    # Words after the last one count as none, so a short text is one shingle.
    words = np.r_[hashed[flat.indices.to_numpy(zero_copy_only=False)], np.zeros(width, np.uint64)]
    begin = 0
    for own in split:
        n = len(own)
        part = words[begin:begin + n] if n >= width else np.r_[words[begin:begin + n], np.zeros(width - n, np.uint64)]
        shingles = np.zeros(len(part) - width + 1 if n else 0, np.uint64)
        for k in range(width if n else 0):
            shingles = (shingles ^ part[k:k + len(shingles)]) * _MIX
            shingles ^= shingles >> np.uint64(32)
        begin += n
        shingles.sort()
        yield shingles[np.r_[True, shingles[1:] != shingles[:-1]]] if n else shingles


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Ids, text keys and shingle sets of some documents at a time."""
    ids, keys, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(),
                                     texts_as_bytes(batch.column("text"))):
            ids.append(doc_id)
            keys.append(key)
            texts.append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield ids, keys, list(_shingle_sets(texts, width))
                ids, keys, texts, size = [], [], [], 0
    if ids:
        yield ids, keys, list(_shingle_sets(texts, width))


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles) - (1 << 63)


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each hash value: whether an odd number of elements has it."""
    bits = BITMAP_BITS
    while len(shingles) > 2 * bits:
        bits *= 2
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _differing_bits(bitmaps: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that counts the bits in which pairs of ``bitmaps`` differ; of
    two sizes, the first may be half the second."""
    lengths = np.array([len(b) for b in bitmaps])
    place, tables = np.zeros((2, len(bitmaps)), np.int64), {}
    for length in np.unique(lengths).tolist():
        own, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        halves = np.frombuffer(b"".join(bitmaps[double]), np.uint64).reshape(len(double), 2, length // 8)
        place[0, own], place[1, double] = np.arange(len(own)), len(own) + np.arange(len(double))
        tables[length] = np.r_[np.frombuffer(b"".join(bitmaps[own]), np.uint64).reshape(len(own), -1), halves[:, 0] ^ halves[:, 1]]

    def count(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = np.zeros(len(a), np.int64)
        for length, bits in tables.items():
            at = np.flatnonzero(lengths[a] == length)
            folded = (lengths[b[at]] != length).astype(np.int64)
            apart[at] = np.bitwise_count(bits[place[0, a[at]]] ^ bits[place[folded, b[at]]]).sum(axis=1, dtype=np.int64)
        return apart

    return count


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """For every row the size, node and bitmap of its set.  Further rows, with
    a ``block``, hold how often each task met the n-grams of each counter."""
    names = [c.split()[0] for c in _PROFILE.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]

    def rows(*columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for ids, keys, sets in _blocks(batches, width):
            none = [None] * len(ids)
            yield rows(ids, keys, [len(s) for s in sets], [_node(s) for s in sets], [_bitmap(s) for s in sets], none, none)
            np.add.at(counts, _counter(np.concatenate(sets)), 1)
        for block in range(COUNTERS // COUNTER_BLOCK):
            part = counts[block * COUNTER_BLOCK:(block + 1) * COUNTER_BLOCK]
            if part.any():
                yield rows([None], [None], [None], [None], [None], [block], [zlib.compress(part.tobytes(), 1)])

    return checkpointed(with_text_key(docs).mapInArrow(each, _PROFILE))


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """How often all documents together met the n-grams of each counter."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                own = sums.setdefault(block, np.zeros(COUNTER_BLOCK, np.int64))
                own += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["block", "counts"])

    parts = profiles.filter("block IS NOT NULL").select("block", "counts").repartition("block").mapInArrow(
        summed, "block int, counts binary")
    total = np.zeros(COUNTERS, np.int64)
    for block, counts in parts.collect():  # COUNTERS numbers, however many documents there are
        total[block * COUNTER_BLOCK:(block + 1) * COUNTER_BLOCK] = np.frombuffer(counts, np.int64)
    return total


def _first_elements(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """Elements of which every set at least ``percent`` similar shares one."""
    needed = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return shingles[np.argsort(levels[_counter(shingles)], kind="stable")[:needed]]


def _shared_elements(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """``tile`` and ``node`` of sets that share a first element with another of fitting size."""
    # An n-gram's own frequency is what its counter has beyond the usual.
    usual = int(np.median(counts))
    tables = docs.sparkSession.sparkContext.broadcast(
        (np.log2(np.maximum(counts, 1)).astype(np.uint8), np.maximum(-(-(counts - 2 * usual) // TILE), 1).astype(np.int32)))

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, pieces = tables.value
        seen: set[int] = set()
        for _, _, sets in _blocks(batches, width):
            tiles, nodes, sizes = [np.empty(0, np.uint64)], [], []
            for shingles in sets:
                node = _node(shingles)
                if not len(shingles) or node in seen:
                    continue
                seen.add(node)
                first = _first_elements(shingles, levels, percent)
                dealt = pieces[_counter(first)]
                own = [first[dealt == 1]]
                for element, n in zip(first[dealt > 1], dealt[dealt > 1].tolist()):
                    mine, others = node % n, np.arange(n)
                    pair = np.minimum(mine, others) * n + np.maximum(mine, others) + 1
                    own.append((element ^ pair.astype(np.uint64)) * _MIX)
                tiles.extend(own)
                n = sum(map(len, own))
                nodes.append(np.full(n, node))
                sizes.append(np.full(n, len(shingles), np.int32))
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (
                    [t.view(np.int64) for t in tiles], nodes, sizes)], ["tile", "node", "size"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, node, size in _whole_tiles(batches, ("tile", "node", "size"), lambda b: b.num_rows, BUFFER):
            near = (tile[1:] == tile[:-1]) & (node[1:] != node[:-1]) & (percent * size[1:].astype(np.int64) <= 100 * size[:-1].astype(np.int64))
            kept = np.r_[near, False] | np.r_[False, near]
            # Copies of one set lie side by side; what meets one of them meets all.
            yield pa.RecordBatch.from_arrays([pa.array(tile[kept]), pa.array(node[kept])], ["tile", "node"])

    rows = with_text_key(docs).mapInArrow(emitted, "tile long, node long, size int")
    return rows.repartition("tile").sortWithinPartitions("tile", "size", "node").mapInArrow(shared, "tile long, node long")


def _whole_tiles(batches: Iterator[pa.RecordBatch], names: tuple[str, ...], weight, most: int) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows, cut only between tiles; the first column names the tile."""
    held: list[list[np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append([batch.column(n).to_numpy(zero_copy_only=False) for n in names])
        size += weight(batch)
        if size >= most:
            joined = [np.concatenate(c) for c in zip(*held)]
            whole = int(np.searchsorted(joined[0], joined[0][-1]))
            if whole:
                yield [c[:whole] for c in joined]
                joined, size = [c[whole:].copy() for c in joined], 0
            held = [joined]
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _possible_pairs(tile: np.ndarray, size: np.ndarray, bitmap: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a tile whose sizes and bitmaps allow the similarity.

    Rows are sorted by tile and size.  Every bit in which two bitmaps differ
    stands for an element that only one of the sets has.
    """
    differing = _differing_bits(bitmap)
    size = size.astype(np.int64)
    rows, shift = np.arange(len(tile) - 1), 1
    while len(rows):
        rows = rows[rows < len(tile) - shift]
        rows = rows[(tile[rows] == tile[rows + shift]) & (percent * size[rows + shift] <= 100 * size[rows])]
        both = size[rows] + size[rows + shift]
        fits = (100 + percent) * ((both - differing(rows, rows + shift)) // 2) >= percent * both
        yield rows[fits], rows[fits] + shift
        shift += 1


def _possible_links(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all sets which may be similar into clusters."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, node, size, bitmap in _whole_tiles(batches, ("tile", "node", "size", "bitmap"), lambda b: b.nbytes, BUFFER_BYTES):
            root, found, pending = np.arange(len(tile)), [], 0
            for a, b in _possible_pairs(tile, size, bitmap, percent):
                found.append((a, b))
                pending += len(a)
                if pending > BUFFER:
                    root, found, pending = _contracted(root, found), [], 0
            root = _contracted(root, found)
            own = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[root[own]])], ["a", "b"])

    marked = shared.join(nodes.select("node", "size", "bitmap"), "node")
    return marked.repartition("tile").sortWithinPartitions("tile", "size").select("tile", "node", "size", "bitmap").mapInArrow(
        compare, "a long, b long").distinct()


def _contracted(root: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    a = np.concatenate([np.arange(len(root)), *(x for x, _ in found)])
    b = np.concatenate([root, *(y for _, y in found)])
    return spanning_links(len(root), a, b)


def _similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two sorted sets reach the similarity."""
    few, many = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    at = np.minimum(np.searchsorted(many, few), len(many) - 1)
    common = int(np.count_nonzero(many[at] == few))
    return 100 * common >= percent * (len(few) + len(many) - common)


def _exact_links(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets of each cluster."""
    crowded = clusters.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("pieces"))
    wanted = broadcast_if_small(checkpointed(clusters.join(crowded, "root").join(nodes.select("node", "row.*"), "node")), 500_000)
    rows = with_text_key(docs)
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["doc_id"]) & (rows["text_key"] == wanted["text_key"])).select(
        rows["doc_id"], "text", rows["text_key"], "node", "root", "pieces")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = list(_shingle_sets(list(texts_as_bytes(batch.column("text"))), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("root"), batch.column("node"), batch.column("pieces"), pa.array([len(s) for s in arrays], pa.int32()),
                 pa.array([_bitmap(s) for s in arrays], pa.binary()), pa.array([s.tobytes() for s in arrays], pa.binary())],
                ["root", "node", "pieces", "size", "bitmap", "elements"])

    own = F.pmod(F.col("node"), F.col("pieces")).cast("int")
    dealt = (texts.mapInArrow(sets, "root long, node long, pieces int, size int, bitmap binary, elements binary")
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .withColumn("tile", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))))
    names = ("tile", "node", "size", "bitmap", "elements")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, node, size, bitmap, elements in _whole_tiles(batches, names, lambda b: b.nbytes, BUFFER_BYTES):
            root = list(range(len(tile)))

            def top(row: int) -> int:
                while root[row] != row:
                    root[row] = row = root[root[row]]
                return row

            for first, second in _possible_pairs(tile, size, bitmap, percent):
                for a, b in zip(first.tolist(), second.tolist()):
                    x, y = top(a), top(b)
                    if x != y and _similar(elements[a], elements[b], percent):
                        root[max(x, y)] = min(x, y)
            linked = [r for r in range(len(root)) if root[r] != r]
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[[root[r] for r in linked]])], ["a", "b"])

    return dealt.repartition("tile").sortWithinPartitions("tile", "size").select(*names).mapInArrow(compare, "a long, b long")


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (``doc_id``, ``text``) that are linked by similar texts.

    A text's set holds its distinct shingles of ``width`` words, split at ASCII
    white space and lower-cased in A-Z; a shorter text is one shingle.  Two rows
    link when the sets have at least ``percent`` percent (50 or more) of their
    union in common.  Returns for every row ``doc_id``, ``text_key``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links.

    Null texts and texts without words link with nothing.  Rows that share an
    id are each compared; a row without an id has the smallest id of its
    group, or none.
    """
    profiles = _profiles(docs, width)
    rows = profiles.filter("block IS NULL").drop("block", "counts")
    nodes = checkpointed(rows.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_key")).alias("row"),
        F.first("n_shingles").cast("int").alias("size"), F.first("bitmap").alias("bitmap")))
    shared = _shared_elements(docs, _frequencies(profiles), width, percent)
    possible = component_roots(_possible_links(shared, broadcast_if_small(nodes, 500_000), percent))
    clusters = checkpointed(possible.union(possible.select("root", "root").distinct()))
    roots = component_roots(_exact_links(docs, nodes, clusters, width, percent))
    grouped = nodes.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    found = grouped.join(least, "root").select("node", "component_id")
    return rows.join(found, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Job: the group of similar texts of every document."""
    return group_similar(table(spark, base, "documents")).select("doc_id", "n_shingles", "component_id", "text_key")
