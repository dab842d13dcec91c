"""Groups of similar texts equal those found by comparing all pairs."""

import random

import pytest

from countylens.llm import set_join


def plain_sets(texts, width):
    found = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        found.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    return found


def plain_groups(sets, percent):
    group = list(range(len(sets)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = top(i), top(j)
                group[max(x, y)] = min(x, y)
    return [top(i) for i in range(len(sets))]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("tile", [2048, 8])
def test_groups_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(set_join, "TILE", tile)  # a small tile deals every group into several
    rng = random.Random(11)
    texts = [None, "", "  \n ", "one", "ONE", "one two", "É a b c d", "é a b c d"]
    for size in (12, 60, 200, 2100, 2600):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(1 + size // 25)) for _ in range(25)] + [" ".join(base[:size * 4 // 5]), " ".join(base).upper()]
    common = " ".join(f"c{i}" for i in range(50))
    texts += [common + " " + " ".join(f"u{i}x{k}" for k in range(20 + i)) for i in range(60)]  # one passage in unlike texts
    sets = plain_sets(texts, 5)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(5)
    found = {r.doc_id: r for r in set_join.group_similar(docs).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(sets, 80)


def test_an_empty_table_and_rows_without_ids(spark):
    schema = "doc_id long, text string"
    assert set_join.group_similar(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (None, "A b c"), (7, "a b C"), (7, "x"), (None, "alone"), (None, None)]
    found = set_join.group_similar(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in found) == [(0, 0), (1, 0), (1, 7), (1, 7), (1, 7), (1, 7)]
