"""Periodic runs equal those that a plain search of every period finds."""

from hypothesis import given, settings
from hypothesis import strategies as st

from countylens.llm import word_runs


def plain_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                own = words[start:end]
                smallest = next((q for q in range(1, period) if own[q:] == own[:-q]), period)
                if length >= max(least, 2 * period) and smallest == period:
                    found.append((start, length, period))
                start = end - period + 1
    return sorted(found)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=8), max_size=6), st.lists(st.integers(1, 5), min_size=6, max_size=6),
       st.sampled_from([2, 5, 12]))
def test_runs_equal_a_plain_search(parts, times, least):
    words = [w for part, n in zip(parts, times) for w in part * n]
    assert word_runs.find_runs(words, least) == plain_runs(words, least)
    texts = [" ".join(f"v{w}" for w in words).encode(), b"", b"v1 v2", b"\t" + b" ".join(b"v%d" % w for w in words[::-1])]
    found = [runs for _, runs, _ in word_runs._examined(texts, least)]
    assert found == [plain_runs(words, least), [], [], plain_runs(words[::-1], least)]


def test_repetitions_are_collapsed(spark):
    texts = ["so " + "a b c " * 5 + "end", "a b c", None, "", "x " * 30_000, " ".join(f"w{i}" for i in range(60_000)), "no " * 11]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in word_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[0].runs] == [(1, 15, 3)] and found[0].collapsed == "so a b c end"
    assert [tuple(r) for r in found[4].runs] == [(0, 30_000, 1)] and found[4].collapsed == "x"
    assert [(len(found[i].runs), found[i].n_words) for i in (1, 2, 3, 5, 6)] == [(0, 3), (0, 0), (0, 0), (0, 60_000), (0, 11)]
    assert found[5].collapsed == texts[5]
    assert word_runs.periodic_runs(docs.limit(0)).count() == 0
