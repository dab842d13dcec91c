"""Fill-in-the-middle training texts, cut at word or character boundaries.

A text is cut in two places into prefix, middle and suffix, and put together
again with the middle last, so that a model learns to fill gaps.  The places
where a text may be cut are kept as a compressed set of byte offsets; the
k-th boundary is found by a search over containers and a look into one of
them, without listing the boundaries.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import table, texts_as_bytes

#: Offsets that one container covers.
SPAN = 1 << 16
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_CUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class _Values:
    """Few offsets: their sorted list."""

    def __init__(self, marked: np.ndarray):
        self.values = np.flatnonzero(marked).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class _Bits:
    """Many scattered offsets: one bit for each possible one."""

    def __init__(self, marked: np.ndarray):
        self.bits = np.packbits(marked, bitorder="little")

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)
        at = int(np.searchsorted(upto, k, "right"))
        within = k - (int(upto[at - 1]) if at else 0)
        return 8 * at + int(np.flatnonzero(np.unpackbits(self.bits[at:at + 1], bitorder="little"))[within])


class _Runs:
    """Adjacent offsets: the first of each run, and how many lie in the runs up to it."""

    def __init__(self, marked: np.ndarray):
        edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
        self.starts, self.upto = edges[::2], np.cumsum(edges[1::2] - edges[::2])

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.upto, k, "right"))
        return int(self.starts[at]) + k - (int(self.upto[at - 1]) if at else 0)


class BoundarySet:
    """A sorted set of offsets in containers of the smallest kind each."""

    def __init__(self, marked: np.ndarray):
        self.containers, sizes = [], []
        for begin in range(0, len(marked), SPAN):
            part = marked[begin:begin + SPAN]
            size = int(np.count_nonzero(part))
            runs = int(np.count_nonzero(part[1:] & ~part[:-1])) + int(part[0])
            # Bytes of each kind: two a value, a bit an offset, four a run.
            _, kind = min((2 * size, _Values), (len(part) // 8, _Bits), (4 * runs, _Runs), key=lambda c: c[0])
            self.containers.append(kind(part))
            sizes.append(size)
        self.upto = np.cumsum(sizes)

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, k: int) -> int:
        """The k-th smallest offset, counted from 0."""
        at = int(np.searchsorted(self.upto, k, "right"))
        return at * SPAN + self.containers[at].select(k - (int(self.upto[at - 1]) if at else 0))


def boundaries(text: bytes, unit: str = "word") -> BoundarySet:
    """Byte offsets at which a text may be cut, its start and end included.

    A ``word`` takes the white space before it along; white space at the end
    of the text is a unit of its own.  A ``character`` is a code point.
    """
    data = np.frombuffer(text, np.uint8)
    marked = np.ones(len(data) + 1, bool)
    if unit == "word":
        space = _SPACE[data]
        marked[1:-1] = ~space[:-1] & space[1:]
    else:
        marked[:-1] = data & 0xC0 != 0x80
    return BoundarySet(marked)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _rearranged(doc_id: int | None, text: bytes, unit: str, percent: int, suffix_first: int, seed: int) -> tuple:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, whether, order = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
    cuts = boundaries(text, unit)
    n = len(cuts) - 1
    p, s, m = (mark.encode() for mark in MARKS)
    if not text or whether % 100 >= percent or any(mark in text for mark in (p, s, m)):
        return doc_id, n, "plain", None, None, text
    a, b = sorted(cuts.select(h % (n + 1)) for h in (one, other))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if order % 100 < suffix_first else "psm"
    output = b"".join((s, suffix, p, prefix, m, middle) if form == "spm" else (p, prefix, s, suffix, m, middle))
    return doc_id, n, form, _characters(prefix), _characters(middle), output


def fill_in_middle(docs: DataFrame, unit: str = "word", percent: int = 50, suffix_first: int = 80,
                   seed: int = 42) -> DataFrame:
    """Rearrange about ``percent`` of the texts of ``docs`` (``doc_id``, ``text``).

    Returns for every row ``doc_id``, ``n`` (units in the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and the ``output``.  Of the rearranged
    texts about ``suffix_first`` percent have the suffix before the prefix
    (``spm``), the others behind it (``psm``).  The rest stays ``plain``, and so
    do empty texts and texts that hold one of :data:`MARKS`; a null text is
    empty.  All choices follow from ``seed`` and ``doc_id``, so rows that share
    an id share them too, and a row without an id has choices of its own.
    """
    names = [c.split()[0] for c in _CUT.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_rearranged(i, t, unit, percent, suffix_first, seed)
                    for i, t in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch.column("text")))]
            columns = list(zip(*rows)) or [()] * len(names)
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*arrays[:-1], arrays[-1].cast(pa.string())], names)

    return docs.select("doc_id", "text").mapInArrow(each, _CUT)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Job: every document prepared for filling gaps, as digests of the texts
    before and after, by which a training run can check what it reads."""
    cut = fill_in_middle(table(spark, base, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
