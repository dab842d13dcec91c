"""Daily case reports: the current table, daily and weekly counts, snapshots
and report-quality audits.

A *place* is a county (its ``fips``) or, for rows whose county is
``Unknown``, the state.  Reports are revised and arrive late, so every
analysis starts from the current table: per place and date the report with
the latest ``reported_at`` wins, then the larger ``cases``, then the larger
``deaths`` (NULL lowest).  The choice is one ``max(struct)`` aggregation, so
it does not depend on row order or batch split and is safe to re-apply.

The winner choice is a partial aggregation: identical copies and older
versions of a place-day collapse inside each task before the shuffle, so a
place or a group of copies holding a large share of all rows never lands in
one task.  The per-place windows that follow (daily differences, rolling
sums) see at most one row per place and day.  Only the audit of revisions
brings all reports on one county day together, to compare them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.functions import lag_days, month_start, week_start
from countylens.operators.quantiles import grouped_quantiles
from countylens.operators.ranking import top_k_per_group
from countylens.operators.winners import winner_per_key
from countylens.sources.readers import Tables
from countylens.sources.writers import stored, with_month

PLACE = ["_place_fips", "_place_state"]
CURRENT_COLUMNS = ["fips", "state", "county", "date", "cases", "deaths", "reported_at"]
WINNER_ORDER = ["reported_at", "cases", "deaths"]


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of ``YYYY-MM`` and first day of the following month."""
    year, mon = (int(x) for x in month.split("-")[:2])
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def with_place(reports: DataFrame) -> DataFrame:
    """Add the place key columns (fips, or the state for Unknown rows)."""
    return reports.withColumn("_place_fips", F.col("fips")).withColumn(
        "_place_state", F.when(F.col("fips").isNull(), F.col("state"))
    )


def current_with_place(reports: DataFrame, counties_only: bool = False,
                       start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The current table: one winning row per place and date.

    With ``counties_only`` the place is the county code itself (``fips``);
    otherwise the place key columns (:data:`PLACE`) are added.  Filters on
    place and date commute with the per-(place, date) choice, so they are
    applied first and reach the parquet scan.
    """
    rows = reports.select(*CURRENT_COLUMNS)
    if counties_only:
        rows = rows.filter(F.col("fips").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("date") < F.lit(end))
    if counties_only:
        return winner_per_key(rows, ["fips", "date"], WINNER_ORDER)
    return winner_per_key(with_place(rows), PLACE + ["date"], WINNER_ORDER)


def place_columns(counties_only: bool) -> list[str]:
    """Partition columns of :func:`current_with_place` output."""
    return ["fips"] if counties_only else PLACE


def current_reports(reports: DataFrame) -> DataFrame:
    """One row per place and date, the latest published report winning."""
    return current_with_place(reports).select(*CURRENT_COLUMNS)


def _new_counts(current_placed: DataFrame, by: list[str] = PLACE) -> DataFrame:
    """Per place: differences to the place's latest earlier date."""
    w = Window.partitionBy(*by).orderBy("date")
    first = F.lag("date").over(w).isNull()
    prev_cases = F.lag("cases").over(w)
    prev_deaths = F.lag("deaths").over(w)
    return current_placed.select(
        *current_placed.columns,
        prev_cases.alias("previous_cases"),
        F.when(first, F.col("cases")).otherwise(F.col("cases") - prev_cases).cast("long").alias("new_cases"),
        F.when(first, F.col("deaths")).otherwise(F.col("deaths") - prev_deaths).cast("long").alias("new_deaths"),
    )


def daily_counts(reports: DataFrame, counties_only: bool = True) -> DataFrame:
    """Daily new cases and deaths per place from the current cumulative counts,
    with the place key, state and previous cumulative count kept."""
    return _new_counts(current_with_place(reports, counties_only=counties_only), place_columns(counties_only))


def new_cases_per_county(reports: DataFrame) -> DataFrame:
    """``fips, date, cases, new_cases, new_deaths``; corrections stay negative."""
    # Without the names of places, which don't decide between reports, there is less to sort and shuffle.
    rows = reports.filter(F.col("fips").isNotNull()).select("fips", "date", *WINNER_ORDER)
    current = winner_per_key(rows, ["fips", "date"], WINNER_ORDER)
    return _new_counts(current, ["fips"]).select("fips", "date", "cases", "new_cases", "new_deaths")


def with_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Add the trailing ``days``-day mean of new cases per county (missing days count as zero) and its number of rows."""
    # Only SQL takes a range of days over dates; so ordered, the rows are not sorted again.
    span = f"OVER (PARTITION BY fips ORDER BY date RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    return daily.withColumns({"avg_new_cases": F.expr(f"sum(new_cases) {span}") / F.lit(float(days)),
                              "n_days": F.expr(f"count(*) {span}").cast("int")})


def rolling_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of new cases per county."""
    return with_average(daily, days).select("fips", "date", "avg_new_cases", "n_days")


def weekly_by_state(reports: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per state, counties and Unknown rows together."""
    daily = daily_counts(reports, counties_only=False)
    return daily.groupBy("state", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").cast("long").alias("new_cases"),
        F.sum("new_deaths").cast("long").alias("new_deaths"),
    )


def state_totals(current: DataFrame) -> DataFrame:
    """Cumulative cases and deaths per state and date over its places' current reports."""
    return current.groupBy("state", "date").agg(
        F.sum("cases").cast("long").alias("cases"),
        F.sum("deaths").cast("long").alias("deaths"),
        F.count("*").cast("long").alias("n_places"),
    )


def snapshot_at(reports: DataFrame, at: dt.date | str | None = None) -> DataFrame:
    """Current county rows on date ``at`` (default: the largest date present).

    The default date is a scalar subquery, so only that day's reports are
    read, and nothing is collected.
    """
    if at is None:
        latest = reports.agg(F.max("date"))
        rows = current_with_place(reports.filter(F.col("date") == latest.scalar()), counties_only=True)
    else:
        day = dt.date.fromisoformat(at) if isinstance(at, str) else at
        rows = current_with_place(reports, counties_only=True, start=day, end=day + dt.timedelta(days=1))
    return rows.select("fips", "state", "county", "date", "cases", "deaths")


def month_snapshot(reports: DataFrame, month: str = "2020-10") -> DataFrame:
    """Per county, its latest current report within the calendar month."""
    start, end = month_bounds(month)
    current = current_with_place(reports, counties_only=True, start=start, end=end)
    last = current.groupBy("fips").agg(F.max(F.struct("date", "cases", "deaths")).alias("_r"))
    return last.select("fips", "_r.date", "_r.cases", "_r.deaths")


def first_cases(reports: DataFrame) -> DataFrame:
    """First date each county reports at least one case, with that count."""
    current = current_with_place(reports, counties_only=True).filter(F.col("cases") > 0)
    first = current.groupBy("fips").agg(F.min(F.struct("date", "cases")).alias("_r"))
    return first.select("fips", F.col("_r.date").alias("first_date"), F.col("_r.cases").alias("first_cases"))


def top_counties(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` counties with most cases per state; ties by smaller fips."""
    ranked = top_k_per_group(snapshot, ["state"], [F.col("cases").desc(), F.col("fips").asc()], k, salt="fips")
    return ranked.select("state", "rank", "fips", "county", "cases")


def dips(reports: DataFrame) -> DataFrame:
    """County days whose cumulative count falls below the previous day's."""
    daily = daily_counts(reports).filter(F.col("new_cases") < 0)
    return daily.select(
        "fips", "date", "cases", F.col("previous_cases").cast("long").alias("previous_cases"),
        (F.col("previous_cases") - F.col("cases")).cast("long").alias("drop"),
    )


def late_reports(reports: DataFrame) -> DataFrame:
    """Per state and month: rows, late rows (more than a day), share and max lag."""
    rows = reports.select(*CURRENT_COLUMNS).distinct().withColumn("lag_days", lag_days("reported_at", "date"))
    out = rows.groupBy("state", month_start("date").alias("month")).agg(
        F.count("*").cast("long").alias("n_rows"),
        F.count_if(F.col("lag_days") > 1).cast("long").alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
    return out.select("state", "month", "n_rows", "n_late",
                      (F.col("n_late") / F.col("n_rows")).alias("share_late"), "max_lag_days")


def revisions(reports: DataFrame) -> DataFrame:
    """County days with two or more distinct reports: first and final cases.

    Collapsing copies before the shuffle would hold all distinct rows of a
    file split in memory.  Instead the reports on each county day, as many as
    were published about it, are sorted once; equal ones get the same version
    number.
    """
    versions = Window.partitionBy("fips", "date").orderBy(*WINNER_ORDER, "state", "county")
    rows = reports.select(*CURRENT_COLUMNS).filter(F.col("fips").isNotNull())
    out = rows.withColumn("version", F.dense_rank().over(versions)).groupBy("fips", "date").agg(
        F.max("version").cast("long").alias("n_versions"),
        F.min(F.struct("reported_at", "cases")).alias("_first"),
        F.max(F.struct(*WINNER_ORDER)).alias("_final"),
    ).filter(F.col("n_versions") >= 2)
    return out.select(
        "fips", "date", "n_versions",
        F.col("_first.cases").alias("first_cases"),
        F.col("_final.cases").alias("final_cases"),
        (F.col("_final.cases") - F.col("_first.cases")).cast("long").alias("delta"),
    )


def new_case_quantiles(reports: DataFrame, qs: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Approximate quantiles of daily new cases per state and month."""
    daily = daily_counts(reports).withColumn("month", month_start("date"))
    out = grouped_quantiles(daily, "new_cases", qs, by=["state", "month"])
    return out.select("state", "month", "q", F.col("value").cast("long").alias("value"), F.col("n").cast("long").alias("n"))


def reporting_counties(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per date and the approximate number of distinct counties reporting."""
    return reports.groupBy("date").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.approx_count_distinct("fips", rsd).cast("long").alias("n_counties"),
    )


# Jobs: (spark, base) -> DataFrame


def case_reports_current(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current table of case reports: one row per place and date; ``out`` keeps it by month."""
    current = current_reports(Tables(spark, base).case_reports)
    return stored(with_month(current), out, ("month",)).select(*CURRENT_COLUMNS)


def daily_new_cases(spark: SparkSession, base: str) -> DataFrame:
    """Daily new cases and deaths per county."""
    return new_cases_per_county(Tables(spark, base).case_reports)


def rolling_seven_day_cases(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day trailing average of daily new cases per county."""
    return rolling_average(daily_counts(Tables(spark, base).case_reports))


def weekly_state_cases(spark: SparkSession, base: str) -> DataFrame:
    """Weekly new cases and deaths per state."""
    return weekly_by_state(Tables(spark, base).case_reports)


def state_case_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative cases and deaths per state and date."""
    return state_totals(current_reports(Tables(spark, base).case_reports))


def case_snapshot_latest(spark: SparkSession, base: str, at: str | None = None) -> DataFrame:
    """Current counts of every county on the latest date."""
    return snapshot_at(Tables(spark, base).case_reports, at)


def month_case_snapshot(spark: SparkSession, base: str, month: str = "2020-10") -> DataFrame:
    """Latest current report of each county within a month."""
    return month_snapshot(Tables(spark, base).case_reports, month)


def first_case_dates(spark: SparkSession, base: str) -> DataFrame:
    """First date with at least one case per county."""
    return first_cases(Tables(spark, base).case_reports)


def top_counties_by_cases(spark: SparkSession, base: str, at: str | None = None, k: int = 10) -> DataFrame:
    """Top counties by cumulative cases per state."""
    return top_counties(snapshot_at(Tables(spark, base).case_reports, at), k)


def case_dip_audit(spark: SparkSession, base: str) -> DataFrame:
    """County days where the cumulative count dips."""
    return dips(Tables(spark, base).case_reports)


def late_report_audit(spark: SparkSession, base: str) -> DataFrame:
    """Late reports per state and month."""
    return late_reports(Tables(spark, base).case_reports)


def revision_audit(spark: SparkSession, base: str) -> DataFrame:
    """Revised county days with first and final counts."""
    return revisions(Tables(spark, base).case_reports)


def approx_new_case_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per state and month."""
    return new_case_quantiles(Tables(spark, base).case_reports)


def approx_reporting_counties(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reporting counties per date."""
    return reporting_counties(Tables(spark, base).case_reports)
