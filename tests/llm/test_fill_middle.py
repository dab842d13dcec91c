"""Rearranged texts can be restored, and cuts lie where a plain split puts them."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countylens.llm import fill_middle

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "character": r"(?s)."}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab \n\t\x1fé😀", max_size=40), st.sampled_from(sorted(UNITS)))
def test_boundaries_equal_a_plain_split(text, unit):
    ends, at = [0], 0
    for piece in re.findall(UNITS[unit], text):
        at += len(piece.encode())
        ends.append(at)
    found = fill_middle.boundaries(text.encode(), unit)
    assert [found.select(k) for k in range(len(found))] == ends


def test_all_kinds_of_containers():
    rng = np.random.default_rng(2)
    span = fill_middle.SPAN
    marked = np.concatenate([rng.random(span) < 0.001, rng.random(span) < 0.4, np.ones(span, bool), np.zeros(span, bool), np.ones(99, bool)])
    found = fill_middle.BoundarySet(marked)
    assert [type(c).__name__ for c in found.containers] == ["_Values", "_Bits", "_Runs", "_Values", "_Runs"]
    expected = np.flatnonzero(marked)
    assert len(found) == len(expected)
    chosen = [*range(0, len(expected), 997), len(expected) - 1]
    assert [found.select(k) for k in chosen] == expected[chosen].tolist()


@pytest.mark.parametrize("unit", sorted(UNITS))
def test_texts_are_restored(spark, unit):
    texts = [f"one two\t{i}  é <P, S> <" * (i % 5) + "end <" for i in range(300)] + ["", None, " ", "has <S> in it", "x" * 200_000, "a b " * 40_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    cut = fill_middle.fill_in_middle(docs, unit)
    found = {r.doc_id: r for r in cut.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()}
    assert [found[i].back for i in range(len(texts))] == [t or "" for t in texts]
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    assert found[300].form == found[301].form == found[303].form == "plain"
    for i, t in enumerate(texts[:300]):
        if found[i].form != "plain":
            a, b = found[i].prefix_chars, found[i].prefix_chars + found[i].middle_chars
            parts = (t[:a], t[b:], t[a:b])
            assert found[i].output == ("<P>{}<S>{}<M>{}" if found[i].form == "psm" else "<S>{1}<P>{0}<M>{2}").format(*parts)
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
