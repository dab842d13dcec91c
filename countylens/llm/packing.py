"""Packing documents into training sequences of a fixed length.

Documents are tokenised, ended by a separator id and laid end to end in table
order.  A dynamic programme then chooses where to cut this stream into
windows: at document ends for free, at sentence ends for a small penalty, and
inside a stretch without sentence ends for a larger one.  It minimises the
sum of padding and penalties.  The best window that ends at a cut is found
with a monotone queue over earlier cuts, so the work per cut is constant.

Every partition packs its own rows while it reads them, with no shuffle and a
bounded part of the stream in memory.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from countylens.llm.common import table

#: Penalties in tokens of padding that a cut may save.
SENTENCE_CUT, FORCED_CUT = 8, 32
#: A stretch of more tokens without a sentence end can be cut inside, at
#: multiples of this length.
FORCED_EVERY = 128
#: Windows of a power of two from this length on need no padding.
SHORTEST_UNPADDED = 256
#: Tokens of the stream that are cut at a time.
BLOCK = 1 << 20
#: Characters from which a text is tokenised by the library that has no limit
#: on runs of white space; both give the same ids.
LONG_TEXT = 200_000

#: How the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, padded_length long")


def byte_bpe(folder: str, name: str = "byte_bpe_50k") -> tuple[Callable[[str], list[int]], np.ndarray]:
    """An encoder for ``<folder>/<name>.json`` and, by id, whether a token ends a sentence."""
    slow = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    quick = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    special = [t.content for t in slow.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if len(text) > LONG_TEXT or any(s in text for s in special):
            return slow.encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    ends = np.zeros(slow.get_vocab_size(), bool)
    for token, rank in ranks.items():
        ends[rank] = token.endswith((b".", b"!", b"?")) or b"\n" in token
    return encode, ends


def cut_points(ids: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document may be cut, as numbers of tokens before the cut, and
    the penalty of each; the end of the document comes last and is free."""
    ends = np.flatnonzero(sentence_ends[ids[:-1]]) + 1
    ends = np.r_[ends[ends < len(ids)], len(ids)]
    penalties = np.full(len(ends), SENTENCE_CUT)
    penalties[-1] = 0
    gaps = np.diff(ends, prepend=0)
    if gaps.max() > FORCED_EVERY:
        long = np.flatnonzero(gaps > FORCED_EVERY)
        inner = np.concatenate([np.arange(ends[i] - gaps[i] + FORCED_EVERY, ends[i], FORCED_EVERY) for i in long])
        order = np.argsort(np.r_[ends, inner], kind="stable")
        penalties = np.r_[penalties, np.full(len(inner), FORCED_CUT)][order]
        ends = np.r_[ends, inner][order]
    return ends, penalties


def padded(length: int, size: int) -> int:
    """The stored length of a window: ``size``, or a power of two as it is."""
    return length if length & (length - 1) == 0 else size


def best_windows(cuts: list[int], penalties: list[int], size: int) -> list[int]:
    """The cuts, first and last included, that divide the stream most cheaply.

    ``cuts`` ascends from 0 in steps of at most ``size``.  A window costs its
    padding plus the penalty of the cut that ends it.
    """
    n = len(cuts)
    cost, before = [0] * n, [0] * n
    at = {cuts[0]: 0}
    exact = [size >> k for k in range(size.bit_length()) if size >> k >= min(SHORTEST_UNPADDED, size)]
    # Padding is size - (end - begin), so for any end the best begin has the
    # least cost + begin; the queue holds the candidates in rising order of it.
    queue: deque[tuple[int, int, int]] = deque([(cuts[0], cuts[0], 0)])
    for j in range(1, n):
        end = cuts[j]
        while queue[0][1] < end - size:
            queue.popleft()
        least, i = queue[0][0] + size - end, queue[0][2]
        for length in exact:
            k = at.get(end - length)
            if k is not None and cost[k] < least:
                least, i = cost[k], k
        cost[j], before[j] = least + penalties[j], i
        at[end] = j
        key = cost[j] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end, j))
    chosen, j = [n - 1], n - 1
    while j:
        j = before[j]
        chosen.append(j)
    return [cuts[j] for j in reversed(chosen)]


def split_tail(length: int, size: int) -> list[int]:
    """Lengths for the last window: powers of two, if that beats padding it."""
    powers = [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]
    return powers if (len(powers) - 1) * FORCED_CUT < padded(length, size) - length else [length]


class _Packer:
    """Packs the documents of one partition as they come."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.docs: deque[list] = deque()  # doc_id, ids, tokens already placed
        self.cuts: list[int] = [0]
        self.penalties: list[int] = [0]

    def add(self, doc_id: int | None, ids: np.ndarray, ends: np.ndarray, penalties: np.ndarray) -> None:
        self.docs.append([doc_id, ids, 0])
        self.cuts.extend((ends + self.cuts[-1]).tolist())
        self.penalties.extend(penalties.tolist())

    def place(self, last: bool) -> list[tuple]:
        """Cut what is held; but for the last time, the final window stays."""
        if len(self.cuts) == 1:
            return []
        chosen = best_windows(self.cuts, self.penalties, self.size)
        lengths = np.diff(chosen).tolist()
        tail = lengths.pop()
        if last:
            lengths += split_tail(tail, self.size)
        pieces = [piece for length in lengths for piece in self._window(length)]
        done = sum(lengths)
        kept = next((k for k, c in enumerate(self.cuts) if c >= done), len(self.cuts) - 1)
        self.cuts = [c - done for c in self.cuts[kept:]]
        self.penalties = self.penalties[kept:]
        return pieces

    def _window(self, length: int) -> Iterator[tuple]:
        offset, stored = 0, padded(length, self.size)
        while offset < length:
            doc_id, ids, start = self.docs[0]
            take = min(length - offset, len(ids) - start)
            yield (doc_id, start, take, zlib.crc32(ids[start:start + take]), len(ids), self.sequence, offset, stored)
            offset += take
            if start + take == len(ids):
                self.docs.popleft()
            else:
                self.docs[0][2] = start + take
        self.sequence += 1


def pack(docs: DataFrame, tokenizer_dir: str, size: int = 2048, separator: int = 1) -> DataFrame:
    """Pack every text of ``docs`` (``doc_id``, ``text``) into sequences.

    A document's ids are those of its text and ``separator``; a null text is
    empty.  ``size`` is a power of two.  Returns a row per piece: the document,
    the piece's ``start`` and ``length`` in it, the CRC-32 of its ids as
    little-endian 32-bit numbers, the document's ``doc_tokens``, the
    ``sequence_id`` and ``offset`` where it lies, and the sequence's
    ``padded_length``.  Rows that share an id are packed each for itself.
    Sequence ids are unique over the table; an empty table gives no pieces.
    """
    names = [c.split()[0] for c in _PIECES.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sentence_ends = byte_bpe(tokenizer_dir)
        packer = _Packer(size, TaskContext.get().partitionId() << 33)

        def placed(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.place(last))) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), separator], "<u4")
                packer.add(doc_id, ids, *cut_points(ids, sentence_ends))
                if packer.cuts[-1] >= BLOCK:
                    yield placed(last=False)
        yield placed(last=True)

    return docs.select("doc_id", "text").mapInArrow(each, _PIECES)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Job: every document packed into sequences of 2,048 tokens.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    return pack(table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])
