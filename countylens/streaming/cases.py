"""Streaming jobs over the case report feed.

Reports arrive in any order and batch split, are revised and arrive again.
The streams therefore keep every report and never rewrite one; the table that
a job returns is read off the kept reports:

* the current table, timely new cases and late-report counts choose or count
  the kept reports when they are read;
* state totals are computed anew for just the dates that a batch touches and
  appended, the newest total of a state and date being the valid one;
* alerts of first cases come from a stream that remembers, in Spark's own
  state, the counties it has reported.

So results don't depend on arrival order, and neither a restart nor a
replayed batch changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from countylens.functions import lag_days, month_start, utc_date
from countylens.operators.winners import winner_per_key
from countylens.plans.cases import CURRENT_COLUMNS, current_reports, new_cases_per_county, state_totals
from countylens.session import fresh_dir
from countylens.sources.schemas import CASE_REPORTS
from countylens.sources.writers import append_table
from countylens.streaming.files import StreamPaths, append_stream, read_rows, read_table_stream, start

REPORT_SCHEMA = StructType([CASE_REPORTS[c] for c in CURRENT_COLUMNS])
COUNTY_SCHEMA = StructType([*REPORT_SCHEMA, StructField("too_late", BooleanType())])
TOTALS_SCHEMA = "state string, date date, cases long, deaths long, n_places long, batch long"
FIRST_CASES_SCHEMA = "fips long, state string, county string, first_date date, first_reported_at timestamp"
TOO_LATE_MICROS = 336 * 3600 * 1_000_000


def read_report_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                       table: str | None = "case_reports") -> DataFrame:
    """The case report feed: a table below ``source``, or with ``table=None``
    a folder whose files are report batches."""
    if table is None:
        reader = spark.readStream.schema(CASE_REPORTS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(source)
    return read_table_stream(spark, source, table, CASE_REPORTS, files_per_batch)


def keep_reports(stream: DataFrame, paths: StreamPaths, once: bool = True):
    """Append every report of the feed to ``reports``."""
    return append_stream(stream.select(*CURRENT_COLUMNS), paths, "reports", once=once)


def kept_reports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_rows(spark, paths.table("reports"), REPORT_SCHEMA)


def keep_state_totals(stream: DataFrame, paths: StreamPaths, once: bool = True):
    """Keep the reports by month and append new totals of the dates that each batch touches."""

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*CURRENT_COLUMNS).withColumn("month", month_start("date")).persist()
        earlier = read_rows(spark, paths.table("reports"), batch.schema)  # lists its files now, before the batch adds some
        append_table(batch, paths.table("reports"), ("month",))
        months = [r[0] for r in batch.select("month").distinct().collect()]  # bounded by the calendar
        reports = earlier.filter(F.col("month").isin(months)).unionByName(batch)
        touched = reports.join(batch.select("date").distinct(), "date", "left_semi")
        totals = state_totals(current_reports(touched)).withColumn("batch", F.lit(batch_id).cast("long"))
        append_table(totals, paths.table("state_totals"))
        batch.unpersist()

    return start(stream.writeStream.foreachBatch(each), paths.progress("state_totals"), once)


def newest_state_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The valid total of each state and date: that of the last batch that touched it."""
    totals = read_rows(spark, paths.table("state_totals"), TOTALS_SCHEMA)
    return winner_per_key(totals, ["state", "date"], ["batch"]).drop("batch")


def too_late(max_micros: int = TOO_LATE_MICROS) -> F.Column:
    """Report published more than ``max_micros`` after the start of its date (UTC)."""
    start_of_day = F.unix_date("date").cast("long") * F.lit(86_400_000_000)
    return (F.unix_micros("reported_at") - start_of_day) > F.lit(max_micros)


def keep_county_reports(stream: DataFrame, paths: StreamPaths, once: bool = True):
    """Append county reports, those that arrive within 14 days of their date apart from later ones."""
    rows = stream.filter(F.col("fips").isNotNull()).select(*CURRENT_COLUMNS, too_late().alias("too_late"))
    return append_stream(rows, paths, "county_reports", ("too_late",), once)


def county_reports(spark: SparkSession, paths: StreamPaths, late: bool = False) -> DataFrame:
    """Timely county reports, or with ``late`` those that came too late to count."""
    rows = read_rows(spark, paths.table("county_reports"), COUNTY_SCHEMA)
    return rows.filter(F.col("too_late") == late).drop("too_late")


def late_counts(reports: DataFrame) -> DataFrame:
    """Per state and publication day: distinct reports, late ones and the largest lag."""
    rows = reports.select(*CURRENT_COLUMNS).distinct().withColumn("lag_days", lag_days("reported_at", "date"))
    return rows.groupBy("state", utc_date("reported_at").alias("published")).agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count_if(F.col("lag_days") > 1).cast("long").alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def _with_cases(stream: DataFrame) -> DataFrame:
    rows = stream.filter(F.col("fips").isNotNull() & (F.col("cases") >= 1))
    return rows.select("fips", "state", "county", F.col("date").alias("first_date"),
                       F.col("reported_at").alias("first_reported_at"))


def alert_first_cases(stream: DataFrame, paths: StreamPaths, once: bool = True):
    """Append one alert per county to ``alerts`` when the feed first shows it with a case.

    The state holds one key per county; with it and the file sink no county is
    reported twice, also not after a restart.
    """
    return append_stream(_with_cases(stream).dropDuplicates(["fips"]), paths, "alerts", once=once)


def keep_first_cases(stream: DataFrame, paths: StreamPaths, once: bool = True):
    """Append a county's earliest date with a case whenever a batch may have changed it."""
    first = F.min(F.struct("first_date", "first_reported_at", "state", "county")).alias("first")
    groups = _with_cases(stream).groupBy("fips").agg(first)

    def each(batch: DataFrame, _batch_id: int) -> None:
        append_table(batch.select("fips", "first.*"), paths.table("first_cases"))

    return start(groups.writeStream.outputMode("update").foreachBatch(each), paths.progress("first_cases"), once)


def first_cases(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The earliest date with a case per county, whatever the order of arrival."""
    found = read_rows(spark, paths.table("first_cases"), FIRST_CASES_SCHEMA)
    return winner_per_key(found, ["fips"], ["first_date", "first_reported_at"], largest=False)


# Jobs: (spark, base) -> DataFrame.  Each run keeps its progress and tables in
# a new folder below the session's shared checkpoint folder.


def stream_case_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current case table maintained from the report stream."""
    paths = StreamPaths(fresh_dir(spark, "stream_case_upsert"))
    keep_reports(read_report_stream(spark, base), paths)
    return current_reports(kept_reports(spark, paths))


def stream_state_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-state daily totals maintained from the report stream."""
    paths = StreamPaths(fresh_dir(spark, "stream_state_daily_totals"))
    keep_state_totals(read_report_stream(spark, base), paths)
    return newest_state_totals(spark, paths)


def stream_daily_new_cases(spark: SparkSession, base: str) -> DataFrame:
    """Daily new cases per county from the timely reports of the stream."""
    paths = StreamPaths(fresh_dir(spark, "stream_daily_new_cases"))
    keep_county_reports(read_report_stream(spark, base), paths)
    return new_cases_per_county(county_reports(spark, paths)).select("fips", "date", "cases", "new_cases")


def stream_late_report_counts(spark: SparkSession, base: str) -> DataFrame:
    """Late-report counts per state and publication day from the stream."""
    paths = StreamPaths(fresh_dir(spark, "stream_late_report_counts"))
    keep_reports(read_report_stream(spark, base), paths)
    return late_counts(kept_reports(spark, paths))


def stream_first_case_alerts(spark: SparkSession, base: str) -> DataFrame:
    """First case date per county from the stream, each county alerted once on the way."""
    paths = StreamPaths(fresh_dir(spark, "stream_first_case_alerts"))
    alert_first_cases(read_report_stream(spark, base), paths)
    keep_first_cases(read_report_stream(spark, base), paths)
    return first_cases(spark, paths)
