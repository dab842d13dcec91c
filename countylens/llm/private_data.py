"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  These
are the protected entities.  Removing them alone may not be enough: a rare
word that keeps company with one entity still tells a reader which one stood
there.  How much a word discloses is estimated from the whole corpus: the
pointwise mutual information of word and entity, as a share of the entity's
own information content, less a discount where few contexts speak for it.
Words above a threshold are generalised (numbers) or removed (all others)
wherever they stand in a text that names the entity.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import WORD, broadcast_if_small, table, with_text_key, word_counts
from countylens.session import checkpointed

#: Kinds of personal data in the order in which results list them; TERM marks disclosing words.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Words on each side of an entity that are its context.
CONTEXT_WORDS = 8
#: Doubt about what a word discloses, in contexts: c different ones count c / (c + DOUBT).
#: After a single one only words that hardly occur elsewhere, as names do, pass MOST_DISCLOSED.
DOUBT = 0.25
#: Share of an entity's information that a word may disclose.
MOST_DISCLOSED = 0.75

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses; the part before each ``@`` is read backwards from it,
    so that long runs of letters cost no more than their length."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            free = match.end()
        at = text.find("@", max(free, at + 1))


def passes_luhn(digits: str) -> bool:
    """The check that card numbers satisfy."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


#: For each kind but e-mail its pattern and what a match must satisfy.
_CHECKS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (_IP, lambda t: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in t.split("."))),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, lambda t: 9 <= len(_digits(t)) <= 15),
}


def personal_data(text: str) -> list[Span]:
    """Kind, start and end of all personal data, by kind and then by place."""
    found = [("email", a, b) for a, b in emails(text)]
    if _DIGIT.search(text):
        found += [(kind, *m.span()) for kind, (pattern, fits) in _CHECKS.items()
                  for m in pattern.finditer(text) if fits(m[0])]
    return found


def _contexts(text: str) -> Iterator[tuple[str, int, str, int]]:
    """Each word near an entity: the entity, a hash of the context, the word, and
    how often the text has it, which is told once for an entity and word."""
    spans = personal_data(text)
    if not spans:
        return
    held = Counter(WORD.findall(text.lower()))
    told: set[tuple[str, str]] = set()
    taken = sorted((a, b) for _, a, b in spans)
    for kind, start, end in spans:
        reach = 32 * CONTEXT_WORDS  # longer words than that are no words
        low = max(0, start - reach)
        before = [m for m in WORD.finditer(text, low, start) if m.start() > low or not low][-CONTEXT_WORDS:]
        after = [m for m in WORD.finditer(text, end, end + reach) if m.end() < end + reach or m.end() == len(text)][:CONTEXT_WORDS]
        words = [m[0].lower() for m in before + after if _is_free(taken, *m.span())]
        context = xxhash.xxh64_intdigest(" ".join(words)) >> 1
        entity = f"{kind}:{text[start:end].lower()}"
        for word in words:
            yield entity, context, word, 0 if (entity, word) in told else held[word]
            told.add((entity, word))


def _is_free(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether no span of a sorted list reaches into a stretch; spans of different kinds may overlap."""
    k = bisect_left(taken, (end, 0))
    return not any(a < end and start < b for a, b in taken[max(0, k - 2 * len(KINDS)):k])


def entity_contexts(docs: DataFrame) -> DataFrame:
    """A row for each word near each entity, with the key of its text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *found) for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text"))
                    for found in _contexts(text.as_py() or "")]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["text_key", "entity", "context", "word", "held"])

    return with_text_key(docs).select("text_key", "text").mapInArrow(
        each, "text_key long, entity string, context long, word string, held long")


def disclosing_words(contexts: DataFrame, words: DataFrame, most: float = MOST_DISCLOSED) -> DataFrame:
    """``entity``, ``word`` and ``disclosed`` where a word gives away more than ``most``.

    ``words`` counts each word of the corpus.  With p(e) the entity's share of
    all words and p(e|w) the share of the word's occurrences in texts where it is near e,
    the word discloses log(p(e|w) / p(e)) of the entity's -log p(e).  This is
    discounted by the number of different contexts that both share.  Copies of
    a text are one context, so they prove nothing.
    """
    # Counts per context come first, so an entity in very many texts is spread over all tasks.
    each = contexts.groupBy("entity", "word", "context").agg(F.count("*").alias("n"), F.sum("held").alias("held"))
    pairs = each.groupBy("entity", "word").agg(F.sum("held").alias("near"), F.count("*").alias("contexts"))
    mentions = each.groupBy("entity", "context").agg(F.max("n").alias("n")).groupBy("entity").agg(F.sum("n").alias("mentions"))
    total = words.agg(F.sum("n")).first()[0] or 1
    own = -F.log(F.least(F.col("mentions") / F.lit(float(total)), F.lit(0.5)))
    disclosed = (1 + F.log(F.least(F.col("near") / F.col("n"), F.lit(1.0))) / own) * F.col("contexts") / (F.col("contexts") + DOUBT)
    return (pairs.join(mentions, "entity").join(words, "word")
            .select("entity", "word", disclosed.alias("disclosed")).filter(F.col("disclosed") > most))


def words_to_hide(docs: DataFrame, contexts: DataFrame, telling: DataFrame) -> DataFrame:
    """``text_key`` and ``terms``: the words of a text that disclose an entity named in it."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words = [], []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                found = set(WORD.findall((text.as_py() or "").lower()))
                keys += [key] * len(found)
                words += found
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(words, pa.string())], ["text_key", "word"])

    naming = checkpointed(contexts.select("text_key", "entity").distinct())
    texts = with_text_key(docs).join(broadcast_if_small(checkpointed(naming.select("text_key").distinct())), "text_key", "left_semi")
    # Words come first: few entities belong to one word, but very many words can belong to one entity.
    found = texts.select("text_key", "text").mapInArrow(each, "text_key long, word string").join(telling, "word")
    return (found.join(naming, ["text_key", "entity"], "left_semi").groupBy("text_key")
            .agg(F.collect_set("word").alias("terms")))


def _term_spans(text: str, terms: set[str], base: list[Span]) -> list[Span]:
    """Where disclosing words stand outside the personal data."""
    taken = sorted((a, b) for _, a, b in base)
    return [(TERM, *m.span()) for m in WORD.finditer(text) if m[0].lower() in terms and _is_free(taken, *m.span())]


def spans_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def sanitised(text: str, spans: list[Span]) -> str:
    """``text`` with entities replaced by their kind, disclosing numbers by
    their magnitude and other disclosing words left out."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            word = text[start:end]
            parts += [text[at:start], f"[{kind}]" if kind != TERM else word[0] + "0" * (len(word) - 1) if word.isdigit() else ""]
            at = end
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data and disclosing words in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the number of each kind, ``base_sha256`` of the spans
    that patterns found, ``spans`` with disclosing words after them, and
    ``clean_text`` without either.  Places are in characters.  A null text
    counts as empty; rows that share a text have the same result.
    """
    keyed = with_text_key(docs)
    contexts = checkpointed(entity_contexts(docs))
    telling = broadcast_if_small(checkpointed(disclosing_words(contexts, checkpointed(word_counts(docs)))))
    added = checkpointed(words_to_hide(docs, contexts, telling)).withColumnRenamed("text_key", "key")
    rows = keyed.join(broadcast_if_small(added, most_rows=200_000), F.col("text_key") == F.col("key"), "left")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, terms in zip(batch.column("text"), batch.column("terms").to_pylist()):
                text = text.as_py() or ""
                base = personal_data(text)
                every = base + (_term_spans(text, set(terms), base) if terms else [])
                kinds = [k for k, *_ in base]
                found.append((*[kinds.count(k) for k in KINDS], hashlib.sha256(spans_text(base).encode()).hexdigest(),
                              spans_text(every), sanitised(text, every)))
            columns = list(zip(*found)) or [()] * (len(KINDS) + 3)
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                             ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans", "clean_text"])

    return rows.select("doc_id", "text", "terms").mapInArrow(
        each, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string, clean_text string")


def private_documents(spark: SparkSession, base: str) -> DataFrame:
    """Job: personal data and disclosing words of every document."""
    return find_personal_data(table(spark, base, "documents"))
