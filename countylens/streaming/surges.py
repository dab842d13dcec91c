"""Warnings of counties whose weekly new cases at least doubled.

Reports count up to 14 days after their date.  A watermark of as many days on
the date closes a week once no such report can come any more; Spark then hands
the week on, forgets it, and never reports it again.  The feed has to come in
order of publication, which a live feed does by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions import utc_date
from countylens.session import fresh_dir
from countylens.streaming.cases import read_report_stream, too_late
from countylens.streaming.files import StreamPaths, append_stream, read_rows

SURGE_SCHEMA = "fips long, week_start date, new_cases long, previous_new_cases long"
# Spark counts windows from 1970-01-01, a Thursday; four days later is a Monday.
MONDAY = "4 days"


def weekly_surges(stream: DataFrame, least: int = 20, growth: float = 2.0) -> DataFrame:
    """Weeks with at least ``least`` new cases and ``growth`` times those of the week before.

    A week's total is the county's largest cumulative count in it.  A week
    needs the totals of the two weeks before, so three totals meet in a
    second window that slides by a week.
    """
    midnight = F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400)
    timely = F.col("fips").isNotNull() & (F.col("reported_at") >= midnight) & ~too_late()
    days = stream.filter(timely).select("fips", midnight.alias("day"), "cases").withWatermark("day", "14 days")
    weeks = days.groupBy("fips", F.window("day", "7 days", startTime=MONDAY)).agg(F.max("cases").alias("total"))
    weeks = weeks.select("fips", "total", F.window_time("window").alias("last_moment"))
    totals = F.sort_array(F.collect_list(F.struct("last_moment", "total")))["total"]
    spans = weeks.groupBy("fips", F.window("last_moment", "21 days", "7 days", startTime=MONDAY)).agg(totals.alias("t"))
    changes = spans.filter(F.size("t") == 3).select(
        "fips",
        F.date_sub(utc_date("window.end"), 7).alias("week_start"),
        (F.col("t")[2] - F.col("t")[1]).alias("new_cases"),
        (F.col("t")[1] - F.col("t")[0]).alias("previous_new_cases"),
    )
    return changes.filter((F.col("new_cases") >= least) & (F.col("new_cases") >= growth * F.col("previous_new_cases")))


def warn_of_surges(stream: DataFrame, paths: StreamPaths, once: bool = True):
    """Append each surge once to ``surges``."""
    return append_stream(weekly_surges(stream), paths, "surges", once=once)


def stream_weekly_surges(spark: SparkSession, base: str) -> DataFrame:
    """Surges found in the report stream."""
    paths = StreamPaths(fresh_dir(spark, "stream_weekly_surges"))
    warn_of_surges(read_report_stream(spark, base), paths)
    return read_rows(spark, paths.table("surges"), SURGE_SCHEMA)
