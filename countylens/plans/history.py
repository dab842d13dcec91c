"""What was known about the epidemic and when, and the waves it came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.operators.winners import winner_per_key
from countylens.plans.cases import PLACE, new_cases_per_county, with_average, with_place
from countylens.sources.readers import Tables, read_table
from countylens.sources.writers import stored, with_month

HISTORY_COLUMNS = ["fips", "state", "county", "date", "cases", "deaths", "known_from", "known_until"]


def report_history(reports: DataFrame) -> DataFrame:
    """Every version of each place and date, and from when until when it held.

    Reports of one moment count as one version, chosen as in the current
    table.  ``known_until`` is NULL for the version that holds now.
    """
    rows = with_place(reports.select("fips", "state", "county", "date", "cases", "deaths", F.col("reported_at").alias("known_from")))
    versions = winner_per_key(rows, [*PLACE, "date", "known_from"], ["cases", "deaths"])
    later = Window.partitionBy(*PLACE, "date").orderBy("known_from")
    return versions.withColumn("known_until", F.lead("known_from").over(later)).select(*HISTORY_COLUMNS)


def known_at(history: DataFrame, asked: DataFrame) -> DataFrame:
    """The counts that were known at given times.

    ``asked`` has ``fips`` (NULL for a state's unknown counties), ``state``,
    ``date`` and ``at``.  Each row gets ``cases``, ``deaths`` and
    ``known_from`` of the version that held then; NULL if there was none yet.
    """
    places = with_place(asked)
    versions = with_place(history).select(*[F.col(c).alias(f"of{c}") for c in PLACE], F.col("date").alias("of_date"),
                                          "cases", "deaths", "known_from", "known_until")
    same = F.col("date") == F.col("of_date")
    for c in PLACE:
        same = same & F.col(c).eqNullSafe(F.col(f"of{c}"))
    held = (F.col("known_from") <= F.col("at")) & (F.col("known_until").isNull() | (F.col("known_until") > F.col("at")))
    return places.join(versions, same & held, "left").select(*asked.columns, "cases", "deaths", "known_from")


def waves(reports: DataFrame, population: DataFrame, threshold: float = 10.0, gap: int = 14, year: int = 2020) -> DataFrame:
    """Each county's waves: high days at most ``gap`` days apart.

    A day is high when the seven-day average of new cases per 100,000
    residents reaches ``threshold``.  Days between two high days of a wave
    belong to it, whatever their rate; running totals give their new cases.
    """
    people = population.filter((F.col("year") == year) & (F.col("population") >= 1)).groupBy(F.col("county_fips").alias("fips")).agg(
        F.max("population").alias("population"))
    order = Window.partitionBy("fips").orderBy("date")
    days = with_average(new_cases_per_county(reports)).withColumn("total", F.sum("new_cases").over(order)).join(people, "fips")
    high = days.withColumn("rate", F.round(100_000 * F.col("avg_new_cases") / F.col("population"), 6)).filter(F.col("rate") >= threshold)
    begins = F.coalesce(F.datediff("date", F.lag("date").over(order)) > gap, F.lit(True))
    high = high.withColumn("begins", begins).withColumn("wave", F.count_if("begins").over(order).cast("int"))
    before = F.col("total") - F.coalesce("new_cases", F.lit(0))
    found = high.groupBy("fips", "wave").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("high_days"),
        F.max(F.struct("rate", (-F.unix_date("date")).alias("earliest"))).alias("peak"),
        (F.max_by("total", "date") - F.min_by(before, "date")).alias("new_cases"))
    return found.select("fips", "wave", "start_date", F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_date"), "end_date",
                        "high_days", F.col("peak.rate").alias("peak_rate"), "new_cases")


# Jobs: (spark, base) -> DataFrame


def cases_as_published(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The full history of the case reports; ``out`` keeps it, partitioned by month."""
    history = report_history(Tables(spark, base).case_reports)
    if out is None:
        return history
    return stored(with_month(history), out, ("month",)).drop("month")


def case_waves(spark: SparkSession, base: str) -> DataFrame:
    """When each county's waves began, peaked and ended, and what they brought."""
    return waves(Tables(spark, base).case_reports, read_table(spark, base, "county_population"))
