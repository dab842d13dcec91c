"""The words around a possible credential are whole, however far away they are."""

from countylens.llm.secret_scan import find_candidates


def test_neighbour_words_are_whole(spark):
    key = "abc123def456ghi789"  # a made-up key
    texts = [f"the password{' ' * 76}{key}{' ' * 75}belongs to nobody at all",
             f"password{'.' * 500}= {key}", key, f"one {key} two {key} three"]
    docs = spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = sorted((r.doc_id, r.start, r.before, r.after) for r in find_candidates(docs).collect())
    assert [f[2:] for f in found[:3]] == [(["password", "the"], ["belongs", "to", "nobody", "at"]), (["=", "password"], []), ([], [])]
    assert found[3][2:] == (["one"], ["two", "abc", "def", "ghi"]) and found[4][2:] == (["two", "ghi", "def", "abc"], ["three"])
