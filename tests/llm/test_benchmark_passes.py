"""Benchmark passages found in one pass, in several, and by a plain search."""

import re

from countylens.llm import decontaminate


def plain_hits(text, items, width):
    """Words inside an occurrence of a window of an item, and those items."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    own, hit, found = words(text), set(), set()
    for name, item in items:
        all_words = words(item)
        size = min(width, len(all_words))
        for window in {tuple(all_words[i:i + size]) for i in range(len(all_words) - size + 1)} if size else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(name)
    return len(own), len(hit), sorted(found)


def test_passes_give_the_same_as_a_plain_search(spark, monkeypatch):
    items = [(f"q{k}", " ".join(f"t{(k * i) % 11}" for i in range(k % 23))) for k in range(40)] + [("é", "É ß, x"), ("none", None)]
    texts = [" ".join(f"t{(k * i + k) % 11}" for i in range(3 * k)) for k in range(30)] + ["a É-ß x b", None, "", "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: plain_hits(t, items, 5) for i, t in enumerate(texts)}
    for most in (1 << 20, 100):
        monkeypatch.setattr(decontaminate, "PASS_WORDS", most)
        found = decontaminate.find_contamination(docs, benchmark, width=5).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
