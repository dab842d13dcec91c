"""Each operator on small rows, compared with a plain computation."""

import hashlib
import re
import zlib

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from countylens.llm import (decontaminate, exact_dedup, html_text, licenses, near_dedup, packing, private_data, secret_scan,
                            toxicity, url_filter)

DOCS = "doc_id long, text string, source string, kept string, n int"


def documents(spark, texts, first=1):
    """Rows with the given texts and columns whose names an operator may use itself."""
    return spark.createDataFrame([(i, t, "a", "x", 7) for i, t in enumerate(texts, first)], DOCS)


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, repeated, non-ASCII and very long texts."""
    return [None, "", "  \n\t ", "a", "A", "a", "é É ß", words(0, 60_000), "x" * 300_000, "12 " * 50_000, "\x00<@+"]


def test_every_operator_takes_odd_texts_and_empty_tables(spark, odd_texts, tokenizer_dir):
    benchmark = spark.createDataFrame([("q", words(10, 13)), (None, None)], "item_id string, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    findings = spark.createDataFrame([], f"{secret_scan.FINDING}, is_secret int")
    for texts in (odd_texts, []):
        docs = documents(spark, texts)
        model = toxicity.fit(docs, labels)
        assert decontaminate.find_contamination(docs, benchmark).count() == len(texts)
        assert exact_dedup.find_copies(docs).count() == len(texts)
        assert near_dedup.group_near_copies(docs).count() == len(texts)
        assert licenses.find_licenses(docs).count() == len(texts)
        assert private_data.find_personal_data(docs).count() == len(texts)
        assert secret_scan.scan_secrets(docs, findings).count() <= len(texts)
        assert packing.pack(docs, tokenizer_dir).select("doc_id").distinct().count() == len(texts)
        for kept in (toxicity.drop_toxic(docs, model), exact_dedup.drop_copies(docs), near_dedup.drop_near_copies(docs),
                     decontaminate.drop_contaminated(docs, benchmark)):
            assert kept.columns == docs.columns
            assert kept.count() <= len(texts)


def test_copies_differ_only_in_ascii_case(spark):
    texts = ["Same text", "same TEXT", None, "", "É", "é", "other"]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in exact_dedup.find_copies(docs).collect()}
    assert {i: r.keep_id for i, r in found.items()} == {1: 2, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6, 7: 7}
    assert [found[i].group_size for i in range(1, 8)] == [2, 2, 2, 2, 1, 1, 1]
    assert found[1].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs.union(docs)).collect()) == [2, 4, 5, 6, 7]


def plain_simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    if not found:
        return 0
    k = min(4, len(found))
    marks = [xxhash.xxh64_intdigest(" ".join(found[i:i + k]).encode(), 42) for i in range(len(found) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(m >> b & 1 for m in marks) > len(marks))


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    base = [words(1000 * i, 300) for i in range(6)]
    texts = base + [t + " end" for t in base] + [t.replace("w1", "v1", 1) for t in base] + ["", None, " "]
    marks = [plain_simhash(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    found = {r.doc_id: r for r in near_dedup.group_near_copies(documents(spark, texts, first=0)).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_benchmark_passages(spark):
    benchmark = spark.createDataFrame([("long", words(0, 20)), ("short", "only three words")], "item_id string, text string")
    texts = [words(0, 13), words(0, 12), "so ONLY, three words!", f"{words(100, 500)} {words(3, 13)}", "only three other words"]
    found = {r.doc_id: r for r in decontaminate.find_contamination(documents(spark, texts), benchmark).collect()}
    assert [found[i].n_hit for i in range(1, 6)] == [13, 0, 3, 13, 0]
    assert [found[i].contaminated for i in range(1, 6)] == [True, False, True, False, False]
    assert found[3]["items"] == ["short"]
    assert found[5]["near_items"] == ["short"]


def test_packing_places_every_token_once(spark, tokenizer_dir):
    texts = [words(i, 50 + 400 * (i % 7)) + "." for i in range(40)] + [None, "", "<|endoftext|>"]
    pieces = packing.pack(documents(spark, texts), tokenizer_dir).collect()
    encode, _ = packing.byte_bpe(tokenizer_dir)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in enumerate(texts, 1):
        ids, at = [*encode(text or ""), 1], 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            own = b"".join(i.to_bytes(4, "little") for i in ids[at:at + p.length])
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(own), len(ids))
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_articles_lose_what_stands_beside_them(spark):
    page = ("<head><title>t</title></head><body><nav>menu</nav><div class='share-bar'>x</div><article><h1>Head &amp; more</h1>"
            "<p>one<br>two <b>three<p>four 1 < 2<script>if (a<b) {}</script><footer>f</footer></article><div>late</div>")
    texts = [page, None, "", "<p>plain <aside>no</aside> text", "<p>cut off <a href='", "<b>" * 5000 + "deep"]
    pages = spark.createDataFrame([(i, "http://a.b/", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_articles(pages).collect()}
    assert found == {0: "Head & more\none two three\nfour 1 < 2", 1: "", 2: "", 3: "plain\ntext", 4: "cut off", 5: "deep"}


def test_class_names_do_not_hide_the_article():
    story = "<article><p>story</p></article>"
    pages = [f"<html class=menu><body class='single no-sidebar'>{story}", "<article class='post comments-open'><p>story</p></article>",
             "<body class='has-header'><p>story</p>", "<body class=header><p>story</p>", "<main class=widget><p>story</p></main>",
             f"<div class=widget><p>x</p>{story}</div>", "<div class=sidebar><div class=menu><main><p>story</p></main></div></div>",
             "<div class='with-sidebar'><p>story</p></div>", "<div class=header>x</div><p>story</p>",
             f"{story}<div id=comments><article class=comment-body>x</article></div><div class='related posts'><article>x</article></div>",
             f"<main>{story}<div class=comments><article>x</article></div></main>", f"<nav>{story.replace('story', 'x')}</nav><p>story</p>",
             "<p>story</p><div class='site-footer'>x</div>"]
    assert {p: html_text.article(p) for p in pages} == dict.fromkeys(pages, "story")


def test_styles_that_show_the_same_on_every_page_are_cut(spark):
    rows = [(i, "http://a.b/x", f"<div class=c9>Read us daily</div><div class=c3><p>story {i}</p></div>") for i in range(30)]
    found = html_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"story {i}" for i in range(30)}


def test_styles_are_judged_on_sites_of_few_pages(spark):
    sizes = {"two": 2, "five": 5, "nineteen": 19}
    rows = [(f"{h} {i}", f"http://{h}.b/{i}", f"<div class=c9>Read us daily</div><div class=c3><p>story {h} {i}</p></div>")
            for h, n in sizes.items() for i in range(n)]
    # Two pages of one site tell the same story, as other sites show that this style holds stories.
    same = [(f"same {i}", f"http://same.b/{i}", f"<div class=c3><p>one story</p></div><div class=c5>{i}</div>") for i in range(2)]
    found = html_text.extract_articles(spark.createDataFrame(rows + same, "page_id string, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {p: f"story {p}" for p, *_ in rows} | {f"same {i}": f"one story\n{i}" for i in range(2)}


def test_license_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.", "It is licensed, under the APACHE license version 2.0", "No licence here.",
             "before. " + licenses.TEXTS["MIT"] + "\nafter this come other words", None]
    found = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [found[i].licenses for i in range(1, 6)] == [["MIT"], ["Apache-2.0"], [], ["MIT"], []]
    notice = found[1].notices[0]
    assert texts[0][notice.start:notice.end] == "Released under the MIT License."


def test_licenses_within_sentences_and_file_headers():
    known = licenses.templates(0.8)
    gnu = ("# Tool is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {0} as published by\n"
           "# the Free Software Foundation; either version {1} of the License, or\n# (at your option) any later version.\n#\n"
           "# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied "
           "warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU {0} for more details.\nimport os\n")
    bsd = licenses.TEXTS["BSD-3-Clause"].replace("COPYRIGHT HOLDERS", "REGENTS").replace("copyright holder", "University")
    texts = {"This project is licensed under the MIT License": ["MIT"],
             "You may copy it, as it is licensed under the MIT License, and sell it if you like to do so.": ["MIT"],
             "Both are free: one is released under the ISC License and one distributed under CC BY-NC-SA 4.0": ["ISC", "CC-BY-NC-SA-4.0"],
             gnu.format("General Public License", "2"): ["GPL-2.0"], gnu.format("General Public License", "3"): ["GPL-3.0"],
             gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1"],
             gnu.format("Affero General Public License", "3"): ["AGPL-3.0"],
             "/* " + licenses.HEADERS[-1][1] + " */": ["MPL-2.0"],
             "Copyright (c) A. Author\n" + licenses.TEXTS["BSD-2-Clause"] + " int main": ["BSD-2-Clause"], bsd: ["BSD-3-Clause"],
             "The terms of the contract are under the licence of the city.": []}
    assert {t: [name for name, *_ in licenses.scan(t, known)] for t in texts} == texts
    assert len(licenses.scan("Licensed under the MIT License. " * 2000, known)) == 2000


def plain_verdict(url, rules):
    host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups(default="")
    fits = [r for r in rules if f".{host.lower()}".endswith("." + r[1].split("/")[0]) and path.startswith(r[1][r[1].index("/"):])]
    best = max(fits, key=lambda r: len(r[1]), default=("allow", None))
    return host.lower(), path, best[1], best[0]


def test_url_rules_equal_a_plain_search(spark):
    rules = url_filter.CRAWL_RULES + (("block", "a.net/x/y/"), ("allow", "a.net/x/y/z"))
    hosts = ["org", "a.org", "EXAMPLE.org", "www.example.org", "notexample.org", "b.com", "a.net", "q.a.net", ""]
    paths = ["", "/", "/es/1", "/en/1", "/en/21", "/fr/", "/de/9?x=/fr/", "/x/y/z", "/x/y/", "/x/y#z", "?a"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "a.org/x", "://", "x://a.org/://b.com/de/"]
    pages = spark.createDataFrame([(u, "old", i) for i, u in enumerate(urls)], "url string, rule string, page_id long")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
             url_filter.judge_urls(pages, url_filter.rules_table(spark, rules)).collect()}
    assert found == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


# Made-up personal data for the tests below.
PARTS = ["@", "a", "1", ".", "-", "+", " ", "(", "25", "192.168.", "4111 1111 1111 1111", "x@y", "300", "_", "é"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_personal_data_equals_plain_patterns(text):
    def digits(t):
        return re.sub(r"\D", "", t)

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
              if 13 <= len(digits(m[0])) <= 19 and private_data.passes_luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    assert private_data.personal_data(text) == found


def test_words_that_give_an_entity_away_are_removed(spark):
    texts = [f"{words(10 * i, 9)} zanzibar 4711 write to jo@mail.example soon {words(900 + 10 * i, 9)}" for i in range(4)]
    texts += [f"write to everyone soon {words(20 * i, 20)}" for i in range(400)]
    found = {r.doc_id: r for r in private_data.find_personal_data(documents(spark, texts)).collect()}
    assert "zanzibar" not in found[1].clean_text and "4000 write [email] soon" in found[1].clean_text.replace(" to ", " ")
    assert found[1].n_email == 1 and found[9].clean_text == texts[8]


def test_words_that_give_a_rare_entity_away_are_removed_everywhere(spark):
    # Made-up names and addresses.
    common = "we all go out to see this and that every day of the year"
    texts = [f"Quillfeather spoke. {common}. {common}. Please write to Quillfeather at jo@mail.example every day. {common}",
             f"{common} by way of jo@mail.example every day. {common}. {common}. So said QUILLFEATHER"]
    texts += [f"please write {common} {i}" for i in range(400)]
    found = {r.doc_id: r for r in private_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[1].clean_text == texts[0].replace("Quillfeather", "").replace("jo@mail.example", "[email]")
    assert found[2].clean_text == texts[1].replace("QUILLFEATHER", "").replace("jo@mail.example", "[email]").replace("way", "")
    assert found[3].clean_text == texts[2]


def test_candidates_leave_out_the_name_they_are_assigned_to(spark):
    # Made-up keys.
    key, padded = "abc123def456ghi789", "QUJDREVGR0hJSktMTU5P12=="
    texts = [f"API_KEY={key}", f"token={padded} x", f'"password": "{padded}"', f"?a=b&secret={key}&c=d", "token=abcdefghijkl12=="]
    found = {r.doc_id: r for r in secret_scan.find_candidates(documents(spark, texts)).collect()}
    assert [found[i].value for i in range(1, 6)] == [key, padded, padded, key, "abcdefghijkl12=="]
    assert found[1].before == ["=", "key", "api"] and found[3].before == [":", "password"]


def test_forest_tells_keys_from_checksums(spark):
    # Made-up keys: hashes of numbers.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(300)]
    texts = [f'set the {"token" if i % 2 else "checksum"} = "{k}" here' for i, k in enumerate(keys)]
    docs = documents(spark, texts, first=0)
    found = secret_scan.find_candidates(docs)
    labelled = found.selectExpr("*", "CAST(doc_id % 2 AS int) AS is_secret").filter("doc_id < 200")
    judged = secret_scan.scan_secrets(docs.filter("doc_id >= 200"), labelled).collect()
    assert len(judged) == 100
    assert sum(r.is_secret == bool(r.doc_id % 2) for r in judged) >= 95


def test_toxicity_sees_through_disguises(spark):
    insults = ["dreadful idiot", "total moron", "you clown"]
    texts = [f"{words(i, 30)} {insults[i % 3]} {insults[(i + 1) % 3]}" if i % 4 == 0 else words(i, 32) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts, first=0), labels)
    assert model.score(f"{words(5000, 20)} moron idiot") > 0.5
    assert model.score(f"{words(5000, 20)} m0ron id1ot") > 0.5
    assert model.score(words(5000, 22)) < 0.5
    assert model.score("") < 0.5


def test_restored_spelling():
    costs = [[[0.0 if c else 1.0 for c in range(28)]] * 28] * 28
    assert toxicity.restore("m0r0n", costs) == "moron"


def test_long_disguises_are_restored():
    costs = [[[0.0 if c else 1.0 for c in range(28)]] * 28] * 28
    assert toxicity.restore("m" + "0" * 56 + "ron", [[[5.0 if (b, c) == (15, 15) else a for c, a in enumerate(row)]
                                                      for b, row in enumerate(table)] for table in costs]) == "moron"
    assert toxicity.spellings("b" + "." * 60 + "ad", costs)[1:] == ["bad"]
    assert toxicity.spellings("1" * 200_000 + "ab" + "!@" * 100_000, costs)


def test_deeply_nested_notices_are_told_from_the_article(spark):
    rows = [(i, "http://a.b/x", "<div>" * 30 + f"<div class=c9>Read us daily</div><div class=c3><p>story {i}</p></div>") for i in range(30)]
    found = html_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"story {i}" for i in range(30)}
    assert html_text.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_form_around_the_page_keeps_the_article():
    search = "<form><label>Find</label><input><button>Go</button> it here</form>"
    pages = ["<body><form id=all><nav>menu</nav>{0}<div><p>story</p></div><footer>f</footer></form>",
             "<form><main><article><p>story</p></article></main></form>", "{0}<p>story</p>{0}", "<form><h1>story</h1><select><option>x</select></form>",
             "<article><p>story</p>{0}</article>"]
    assert [html_text.article(p.format(search if "id=all" not in p else "<button>Go</button>")) for p in pages] == ["story"] * len(pages)
