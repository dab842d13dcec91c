"""Allow and block rules for web addresses, looked up through a Bloom filter.

A rule names a host and the beginning of a path, and covers all subdomains.
Few addresses of a crawl fall under any rule, so a blocked Bloom filter of the
listed canonical URLs first passes on the possible hits; an exact hash join
then removes its false positives.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.common import broadcast_if_small, table
from countylens.session import checkpointed

#: Filter bits per listed URL; a block has four words of 64 bits and a URL sets one bit in each.
BITS_PER_URL = 12
WORDS = 4

#: Rules of the crawl: verdict, then host and path.
CRAWL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, lower-cased."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def parse_rules(rules: DataFrame) -> DataFrame:
    """``rule`` (host and path in one text) and ``verdict`` as ``host``, ``path`` and ``folder``.

    Of rules that are written twice, a blocking one counts.  Rules without a host or a path fit nothing.
    """
    parts = rules.select(
        "rule", "verdict", ascii_lower(F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 1)).alias("rule_host"),
        F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 2).alias("rule_path"))
    one = parts.filter("rule_host <> '' AND rule_path <> ''").groupBy("rule_host", "rule_path").agg(
        F.max(F.struct("verdict", "rule")).alias("best"))
    return one.select("rule_host", "rule_path", F.regexp_extract("rule_path", r"(?s)^.*/", 0).alias("folder"), "best.*")


def _key(host: Column | str, folder: Column | str) -> Column:
    return F.xxhash64(host, folder)


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.col(key), F.lit(blocks)).alias("block")


def _bit(word: int) -> Column:
    """The bit that a key sets in a word of its block."""
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(key), {6 * word}) & 63 AS int))")


def blocked_bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A row per block that holds any ``key``, with its words ``w0`` to ``w3``."""
    return keys.groupBy(_block("key", blocks)).agg(*[F.bit_or(_bit(w)).alias(f"w{w}") for w in range(WORDS)])


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``urls``.

    ``urls`` has a column ``url``; columns of the four names are replaced.  A
    rule (``rule``, ``verdict``) fits its host and all subdomains when the
    path starts with the rule's.  The longest fitting rule wins, and of
    several as long the one with the longest host.  A URL that no rule fits
    has a null ``rule`` and the verdict ``otherwise``; so have null URLs and
    texts without ``://``, whose host and path are empty.
    """
    listed = checkpointed(parse_rules(rules))
    folders = listed.groupBy("rule_host", "folder").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    n, labels, depth = listed.agg(
        F.count("*"), F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")) - 1)).first()
    pages = urls.select(*[F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")],
                        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not n:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})

    # Each address is looked up once for every listed length of host and depth of folder.
    parts, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                        lambda k: F.array_join(F.slice(parts, -k, k), "."))
    tops = F.transform(F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(depth))),
                       lambda k: F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/")))
    asked = (pages.select("host", "path").filter("host <> '' AND path LIKE '/%'").distinct()
             .withColumn("rule_host", F.explode(hosts)).withColumn("folder", F.explode(tops))
             .withColumn("key", _key("rule_host", "folder")))

    blocks = n * BITS_PER_URL // (64 * WORDS) + 1
    bloom = checkpointed(blocked_bloom_filter(folders.select(_key("rule_host", "folder").alias("key")), blocks))
    passed = asked.withColumn("block", _block("key", blocks)).join(broadcast_if_small(bloom), "block")
    for word in range(WORDS):
        passed = passed.filter(F.col(f"w{word}").bitwiseAND(_bit(word)) != 0)

    # The exact join: first the folder, then each length at which it lists a path.
    found = (passed.select("host", "path", "rule_host", "folder").join(folders, ["rule_host", "folder"])
             .withColumn("length", F.explode("lengths"))
             .withColumn("rule_path", F.expr("left(path, length)"))
             .join(listed, ["rule_host", "folder", "rule_path"])
             .groupBy("host", "path").agg(F.max(F.struct(
                 F.length("rule"), F.length("rule_host"), "rule", "verdict")).alias("best"))
             .select("host", "path", "best.rule", "best.verdict"))
    return (pages.join(broadcast_if_small(checkpointed(found)), ["host", "path"], "left")
            .select(*[F.col(f"`{c}`") for c in pages.columns], "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))


def rules_table(spark: SparkSession, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    """Rules given as pairs of verdict and rule, as a table."""
    rows = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules])
    return spark.range(1).select(F.inline(rows))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Job: the crawl rules' verdict on every page."""
    pages = table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, rules_table(spark, CRAWL_RULES)).select("page_id", "host", "path", "rule", "verdict")
