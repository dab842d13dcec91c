"""Main text of web pages by a style tree of each site.

All pages of a host are merged into one tree of styles: a node is a chain of
tags and class names, and gathers what the pages show there.  A node whose
content hardly varies while the pages themselves do carries no information,
so its branch is cut from every page; that is how unlabelled notices and share
bars are found.  Presentation alone already tells the role of many nodes
(``nav``, ``footer``, ``class="advert"``); these have no importance whatever
they show, since menus and adverts can differ from page to page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import broadcast_if_small, table
from countylens.session import checkpointed

#: Share of the pages' own information below which a style has no importance.
LEAST_IMPORTANCE = 0.2

#: A style, as the hash of its chain of tags and class names, and the one above it.
Style = tuple[int, "Style | None"]

#: Tags whose content is never text of the article.
NO_TEXT = frozenset("head script style noscript template svg math iframe object canvas nav aside footer button "
                    "select textarea input label dialog menu".split())
#: Tags that hold the article whatever their class names say.
_HOLDERS = frozenset("html body main article".split())
#: Whole names in a tag's class, id or role that tell of something beside the article.
ASIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
                        "cookies consent disqus footer masthead menu nav navbar navigation newsletter notice "
                        "pager pagination popup promo promotion related search share sharing sidebar skip social "
                        "sponsor sponsored subscribe toolbar widget contentinfo complementary "
                        "ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle comment-form comment-list "
                        "comment-respond comments-area comments-section cookie-banner cookie-bar cookie-consent "
                        "cookie-notice disqus_thread main-menu main-nav main-navigation nav-bar nav-links nav-menu "
                        "navbar-nav newsletter-signup page-footer post-navigation primary-menu related-articles "
                        "related-posts search-form share-bar share-buttons sharedaddy side-bar sidebar-left "
                        "sidebar-right site-footer site-navigation skip-link skip-links social-icons social-links "
                        "social-media social-share sub-menu top-bar widget-area".split())
#: The same outside the article, where a header holds no headline.
_OUTER_NAMES = ASIDE_NAMES | frozenset("header page-header site-header".split())
#: Why an element is left out: its names say so, which an article within it can refute, or its tag.
_BY_NAME, _BY_TAG = 1, 2
#: Where text stands: in an article that lies in an element left out by name, or in the page's article.
_DOUBTFUL, _WITHIN = 1, 2
#: Tags that never have an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that begin and end blocks of text; others stand within a block.
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav "
                    "ol optgroup option p pre section select summary table tbody td tfoot th thead title tr ul".split())
#: An open tag that a new one of the same kind ends.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",), "tbody": ("thead", "tbody", "tr", "td", "th")}
_HOLDS = frozenset("ul ol dl table select".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""", re.DOTALL)
_RAW_END = {t: re.compile(rf"</{t}(?=[\s/>]|\Z)", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "noscript", "iframe")}
_FORM_EDGE = re.compile(r"</?form(?=[\s/>]|\Z)", re.IGNORECASE)
#: What a form for input doesn't hold: a form around these wraps the page.
_PAGE_PART = re.compile(r"<(?:main|article|section|header|nav|aside|footer|h1)(?=[\s/>])", re.IGNORECASE)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _style(tag: str, attributes: str, within: int) -> tuple[str, int]:
    """A tag with its class names, and why it stands for something beside the article, if it does."""
    aside = ASIDE_NAMES if within else _OUTER_NAMES
    beside, label = _BY_TAG if tag in NO_TEXT or (tag == "header" and not within) else 0, tag
    if attributes and "=" in attributes:
        for kind, *values in _NAMED.findall(attributes):
            names = "".join(values).lower().split()
            if not beside and tag not in _HOLDERS and not aside.isdisjoint(names):
                beside = _BY_NAME
            if kind.lower() == "class":
                label += "." + ".".join(sorted(names))
    return label, beside


def _wraps_page(html: str, at: int) -> bool:
    """Whether the form that begins before ``at`` holds parts of a page."""
    end = _FORM_EDGE.search(html, at)  # forms don't nest
    return _PAGE_PART.search(html, at, end.start() if end else len(html)) is not None


def above(style: Style) -> Iterator[int]:
    """A style and those above it."""
    step: Style | None = style
    while step:
        yield step[0]
        step = step[1]


def blocks(html: str) -> Iterator[tuple[Style, int, str]]:
    """The blocks of text of a page beside nothing but its article.

    Yields each block's style, whether it lies in an ``article`` or ``main`` element, and its text with character
    references decoded and white space folded.  An article within an element
    that names leave out is doubtful: it can be a comment or a teaser, or the
    page's own article in a wrapper with a misleading name.  A form is left out
    unless it wraps the page; its controls always are.  Tags left open or cut off
    at the end of the page do no harm.
    """
    # Open elements: tag, style of the chain, why beside the article, where in it.
    opened: list[tuple[str, Style, int, int]] = [("", (0, None), 0, 0)]
    held: list[str] = []
    held_in = opened[0]
    at = 0

    def block() -> Iterator[tuple[Style, int, str]]:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            yield held_in[1], held_in[3], text

    while at < len(html):
        found = html.find("<", at)
        if found < 0:
            found = len(html)
        if found > at and not opened[-1][2]:
            if not held:
                held_in = opened[-1]
            held.append(html[at:found])
        if found == len(html):
            break
        match = _TAG.match(html, found)
        if not match:  # a bare "<" is text
            if not opened[-1][2]:
                held.append("<")
            at = found + 1
            continue
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            yield from block()
        if match[1]:
            for k in range(len(opened) - 1, 0, -1):
                if opened[k][0] == tag:
                    del opened[k:]
                    break
                if opened[k][0] in _HOLDS and tag not in _BLOCKS:
                    break
            continue
        if tag in _VOID:
            if tag == "br" and held:
                held.append(" ")
            continue
        if tag in _BLOCKS and opened[-1][0]:
            # A new block ends an open paragraph, and a list item the one before.
            ended = ("p", *_ENDS.get(tag, ()))
            for k in range(len(opened) - 1, 0, -1):
                if opened[k][0] in ended:
                    del opened[k:]
                elif opened[k][0] in _BLOCKS:
                    break
        _, style, outer_beside, within = opened[-1]
        label, beside = _style(tag, match[3], within)
        if tag == "form" and (within or not _wraps_page(html, at)):
            beside = _BY_TAG
        if tag == "main" or (tag == "article" and not within):
            within = _WITHIN
        if outer_beside == _BY_NAME and tag in _HOLDERS:
            within = _DOUBTFUL if tag == "article" else within
        else:
            beside = max(beside, outer_beside)
        if tag in _BLOCKS and not beside:
            style = (xxhash.xxh64_intdigest(f"{style[0]}>{label}") - (1 << 63), style)
        opened.append((tag, style, beside, within))
        if tag in _RAW_END:
            end = _RAW_END[tag].search(html, at)
            if tag == "title" or opened[-1][2]:
                at = end.start() if end else len(html)
    yield from block()


def article(html: str, cut: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line, without the styles in ``cut``.

    If the page marks its article, only blocks within it count; a doubtful
    article counts if there is no other.
    """
    every = list(blocks(html))
    marked = max((within for _, within, _ in every), default=0)
    return "\n".join(text for style, within, text in every if within == marked and not under(style, cut))


def under(style: Style, cut: frozenset[int]) -> bool:
    """Whether a style or one above it is cut."""
    return bool(cut) and not cut.isdisjoint(above(style))


def _styles_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page shows at every style of its tree, as a hash."""
    for batch in batches:
        hosts, styles, shown, pages = [], [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            content: dict[int, int] = {}
            whole = 0
            for style, _, text in blocks(html.as_py() or ""):
                mark = xxhash.xxh64_intdigest(text)
                whole = (whole * 31 + mark) % (1 << 63)
                for step in above(style):
                    content[step] = (content.get(step, 0) * 31 + mark) % (1 << 63)
            content.pop(0, None)  # the page as a whole
            hosts += [host] * len(content)
            styles += content.keys()
            shown += content.values()
            pages += [whole] * len(content)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(styles, pa.int64()), pa.array(shown, pa.int64()), pa.array(pages, pa.int64())],
            ["host", "style", "shown", "page"])


def style_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``style`` and ``importance`` over all ``pages`` (``host``, ``html``), where it is below LEAST_IMPORTANCE.

    Importance is the entropy of what the pages show at a style, as a share of
    the entropy of the same pages as a whole.  A few pages can show the same by
    chance, so the style's mean importance over all hosts counts as one page
    more; in that mean, one unseen host where the style is important is
    included.  The pages count by the exponential of their entropy, which is
    their number if all differ.  Where all pages are the same nothing can be
    told, so a site that repeats an article does not lose it.
    """
    seen = pages.mapInArrow(_styles_seen, "host string, style long, shown long, page long")
    # Counts of pairs come first, so a host with very many pages is spread over all tasks.
    pairs = seen.groupBy("host", "style", "shown", "page").agg(F.count("*").alias("n"))
    kinds = F.array(F.struct(F.lit("shown").alias("kind"), F.col("shown").alias("value")),
                    F.struct(F.lit("page").alias("kind"), F.col("page").alias("value")))
    counted = pairs.select("host", "style", "n", F.inline(kinds)).groupBy("host", "style", "kind", "value").agg(F.sum("n").alias("n"))
    n = F.sum("n")
    entropy = F.greatest(F.log(n) - F.sum(F.col("n") * F.log("n")) / n, F.lit(0.0))
    of_kind = counted.groupBy("host", "style", "kind").agg(entropy.alias("entropy"))
    own = F.max(F.when(F.col("kind") == "shown", F.col("entropy")))
    whole = F.max(F.when(F.col("kind") == "page", F.col("entropy")))
    judged = checkpointed(of_kind.groupBy("host", "style").agg(own.alias("own"), whole.alias("whole")).filter("whole > 1e-6")
                          .select("host", "style", (F.col("own") / F.col("whole")).alias("share"), F.exp("whole").alias("weight")))
    # The mean over all hosts only adds to a style's importance, so the others need no look at it.
    low = judged.filter(F.col("share") * F.col("weight") / (F.col("weight") + 1) < LEAST_IMPORTANCE)
    usual = judged.groupBy("style").agg(((F.sum("share") + 1) / (F.count("*") + 1)).alias("usual"))
    smoothed = (F.col("share") * F.col("weight") + F.col("usual")) / (F.col("weight") + 1)
    return (low.join(broadcast_if_small(checkpointed(usual.join(low.select("style").distinct(), "style", "left_semi"))), "style")
            .select("host", "style", smoothed.alias("importance")).filter(F.col("importance") < LEAST_IMPORTANCE))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each row of ``pages`` (``url``, ``html``).

    A column ``text`` is replaced; others stay.  A null or empty page, or one
    without an article, has an empty text.  Pages without a host are judged
    together.  Nothing is cut for its style on sites of one page.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    trees = style_importance(pages.select(host.alias("host"), "html"))
    cut = trees.groupBy("host").agg(F.collect_list("style").alias("cut"))
    cut = broadcast_if_small(checkpointed(cut.withColumnRenamed("host", "site")), most_rows=100_000)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, styles in batches:
            yield pa.array([article(h.as_py() or "", frozenset(s.as_py() or ())) for h, s in zip(html, styles)], pa.string())

    rows = pages.select(host.alias("site"), F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() != "text"]).alias("page"))
    return rows.join(cut, "site", "left").select("page.*", text_of("page.html", "cut").alias("text"))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """Job: the main text of every page."""
    found = extract_articles(table(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
