"""Periodic runs of words: passages that repeat themselves without a gap.

A text's words are fed to a suffix automaton.  For each of its states the
last place where the state's words ended is kept as a colour.  Appending a
word recolours the way from the state of the whole text so far up to the
root, as the access operation of link-cut trees does: stretches of one colour
on that way show how much of the text's end was last seen where.  If a
stretch is at least as long as its distance from there, the text ends in a
square, and the longest such passages are the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countylens.llm.common import texts_as_bytes

#: Text bytes whose words are compared at a time within a task.
BLOCK_BYTES = 2 << 20

_RUNS = "doc_id long, n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of every state, and the state of every prefix."""
    follow: list[dict[int, int]] = [{}]
    length, link, prefixes = [0], [-1], []
    last = 0
    for word in words:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            seen = follow[at][word]
            if length[seen] == length[at] + 1:
                link.append(seen)
            else:
                split = len(follow)
                link.append(split)
                follow.append(follow[seen].copy())
                length.append(length[at] + 1)
                link.append(link[seen])
                link[seen] = split
                while at >= 0 and follow[at].get(word) == seen:
                    follow[at][word] = split
                    at = link[at]
        prefixes.append(new)
        last = new
    return length, link, prefixes


def _heavy_tops(length: list[int], link: list[int]) -> list[int]:
    """The top of the heavy path through each state of the tree of suffix links."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy, most = [1] * len(link), [-1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if size[state] > most[above]:
            most[above], heavy[above] = size[state], state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def find_runs(words: list[int], min_length: int = 12) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), sorted.

    A run repeats its smallest period, at least twice, over ``min_length`` or
    more words, and can't be extended on either side.
    """
    length, link, prefixes = _automaton(words)
    top = _heavy_tops(length, link)
    # The tree is complete before the first access, so it never changes shape.
    # The coloured stretches of a heavy path are then a stack of (length of the
    # deepest state, colour), the stretch next to the root last.
    stretches: dict[int, list[tuple[int, int]]] = {}
    shortest = -(-min_length // 2)  # half of a run, which is all that has to be seen again
    runs = []
    for now, state in enumerate(prefixes):
        colour = -1
        while state > 0 and length[state] >= shortest:
            deep, head = length[state], top[state]
            stack = stretches.setdefault(head, [])
            met = len(stack)
            while met and stack[met - 1][0] <= deep:
                met -= 1
            # The way may end within a stretch, whose deeper part then keeps its colour.
            cut = met and (met == len(stack) or stack[met][0] < deep)
            # From the deepest stretch on the way to the one next to the root.
            for reach, end in stack[met - 1 if cut else met:]:
                known, period = min(reach, deep), now - end
                if end != colour and known >= period and known + period >= min_length and (
                        now + 1 == len(words) or words[now + 1] != words[end + 1]):
                    runs.append((now + 1 - known - period, known + period, period))
                colour = end
            del stack[met:]
            stack.append((deep, now))
            state = link[head]
    return sorted(runs)


def _repeated(ids: np.ndarray, part: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in ``width`` consecutive words that occur again in the same part."""
    covered = np.zeros(len(ids) + 1, np.int32)
    if len(ids) >= width:
        marks = part[:len(ids) - width + 1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for k in range(width):
            marks = (marks ^ ids[k:len(ids) - width + 1 + k].astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
            marks ^= marks >> np.uint64(32)
        whole = np.flatnonzero(part[:len(marks)] == part[width - 1:])
        order = whole[np.argsort(marks[whole])]
        same = marks[order[1:]] == marks[order[:-1]]
        again = np.unique(np.r_[order[1:][same], order[:-1][same]])
        covered[again] += 1
        covered[again + width] -= 1  # starts are distinct
    return np.cumsum(covered[:-1]) > 0


def _stretches(ids: np.ndarray, docs: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Stretches that can hold runs.

    At least half of a run occurs again within it, so every word of a run lies
    in some words that do.  Most texts have no such stretch.
    """
    width = max(1, -(-min_length // 2))
    places, part = np.arange(len(ids)), docs
    while True:
        inside = _repeated(ids[places], part, width)
        if inside.all():
            break
        places, part = places[inside], part[inside]
        fresh = np.r_[True, (np.diff(places) != 1) | (np.diff(part) != 0)][:len(places)]
        part = np.cumsum(fresh)
    edges = np.flatnonzero(np.r_[True, np.diff(part) != 0, True]) if len(places) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(places[a]), int(places[b - 1]) + 1


def _examined(texts: list[bytes], min_length: int) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For each text its number of words, its runs and the text without repetitions."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    starts = np.cumsum(sizes) - sizes
    flat = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    ids = flat.indices.to_numpy(zero_copy_only=False)
    docs = np.repeat(np.arange(len(texts)), sizes)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for begin, end in _stretches(ids, docs, min_length):
        doc = int(docs[begin])
        shift = begin - int(starts[doc])
        found.setdefault(doc, []).extend((s + shift, n, p) for s, n, p in find_runs(ids[begin:end].tolist(), min_length))
    for doc, words in enumerate(split):
        runs = found.get(doc, [])
        if runs:
            dropped = np.zeros(len(words) + 1, np.int32)
            for start, length, period in runs:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
        yield int(sizes[doc]), runs, b" ".join(words)


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """The periodic runs of every text of ``docs`` (``doc_id``, ``text``).

    Words are split at ASCII white space and compared as they are written.
    Returns a row per row: ``doc_id``, ``n_words``, ``runs`` (first word,
    length and period of each, by start and period) and ``collapsed``, the
    words joined by single spaces without those that only repeat a run's first
    period.  Null and empty texts have no words and no runs; rows that share
    an id, or have none, are each examined for themselves.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examined(ids: list, texts: list[bytes]) -> pa.RecordBatch:
            n_words, runs, collapsed = zip(*_examined(texts, min_length))
            spans = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n_words, pa.int64()), pa.array(spans, _RUN_TYPE),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch.column("text"))):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield examined(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield examined(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(each, _RUNS)
