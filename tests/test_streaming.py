"""Streaming jobs: results equal the batch jobs whatever the batch split,
and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from countylens.plans.cases import CURRENT_COLUMNS, current_reports, new_cases_per_county, state_totals
from countylens.sources.loaders import parse_observations
from countylens.sources.readers import Tables
from countylens.sources.schemas import CASE_REPORTS, LABOR_OBSERVATIONS
from countylens.streaming import cases as sc
from countylens.streaming.files import StreamPaths, read_rows
from countylens.streaming.labor import TYPED_SCHEMA, add_observations, keep_observations
from countylens.streaming.surges import SURGE_SCHEMA, stream_weekly_surges, warn_of_surges
from tests.compare import same_rows


def _split(df, folder, parts, seed):
    shuffled = df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    shuffled.repartition(parts).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    """The report table split by row hash into two halves fed one after the other."""
    reports = Tables(spark, sf0001).case_reports
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = F.abs(F.xxhash64(*CURRENT_COLUMNS)) % 2
    return reports, root, reports.filter(half == 0), reports.filter(half == 1)


def _restarted(spark, run, feeds, name):
    """Run a job on the first half, then add the second half and restart;
    a third run with nothing new must change nothing."""
    _reports, root, first, second = feeds
    src = f"{root}/{name}-feed"
    paths = StreamPaths(f"{root}/{name}")
    _split(first, src, 3, 1)
    run(sc.read_report_stream(spark, src, files_per_batch=1, table=None), paths)
    _split(second, src, 3, 2)
    run(sc.read_report_stream(spark, src, files_per_batch=1, table=None), paths)
    run(sc.read_report_stream(spark, src, files_per_batch=1, table=None), paths)
    return paths


def _assert_same(got, expected):
    assert got.columns == expected.columns
    ok, why = same_rows(got.collect(), expected.collect())
    assert ok, why


def test_state_totals_follow_revisions(spark, feeds):
    paths = _restarted(spark, sc.keep_state_totals, feeds, "totals")
    _assert_same(sc.newest_state_totals(spark, paths), state_totals(current_reports(feeds[0])))


class LostProgress(StreamPaths):
    """The same tables, but nothing is known of the batches already done."""

    def progress(self, name: str) -> str:
        return super().progress(f"again/{name}")


def test_replayed_batch_changes_no_total(spark, feeds):
    """A stop after the tables were written but before the batch was marked as done."""
    _reports, root, first, _second = feeds
    src, paths = f"{root}/replay-feed", StreamPaths(f"{root}/replay")
    _split(first, src, 1, 1)
    sc.keep_state_totals(sc.read_report_stream(spark, src, table=None), paths)
    sc.keep_state_totals(sc.read_report_stream(spark, src, table=None), LostProgress(paths.root))
    _assert_same(sc.newest_state_totals(spark, paths), state_totals(current_reports(first)))


def test_totals_read_only_reports_of_earlier_batches(spark, feeds, monkeypatch):
    _reports, root, first, _second = feeds
    src, paths, files = f"{root}/reading-feed", StreamPaths(f"{root}/reading"), []

    def append(rows, path, *partition_by):
        append_rows(rows, path, *partition_by)
        files.append(set(rows.inputFiles() if path == paths.table("state_totals") else spark.read.parquet(path).inputFiles()))

    append_rows = sc.append_table
    monkeypatch.setattr(sc, "append_table", append)
    _split(first, src, 2, 1)
    sc.keep_state_totals(sc.read_report_stream(spark, src, files_per_batch=1, table=None), paths)
    kept, read, _kept_later, read_later = files
    assert read == set()
    assert read_later == kept


def test_reports_without_a_date_count_in_no_total(spark):
    """Invented reports, one of them again in a later batch."""
    day = dt.date(2020, 6, 7)
    rows = [(fips, "Ohm", "Ash", date, 5, None, dt.datetime(2020, 6, 8)) for fips, date in ((1, day), (2, day), (3, None), (None, day))]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, paths = f"{root}/feed", StreamPaths(f"{root}/totals")
    for part in (rows[:3], rows[1:]):
        spark.createDataFrame(part, sc.REPORT_SCHEMA).select(*CASE_REPORTS.fieldNames()).coalesce(1).write.mode("append").parquet(src)
        sc.keep_state_totals(sc.read_report_stream(spark, src, table=None), paths)
    assert [tuple(r) for r in sc.newest_state_totals(spark, paths).collect()] == [("Ohm", day, 15, None, 3)]


def test_timely_new_cases_ignore_late_rows(spark, feeds):
    paths = _restarted(spark, sc.keep_county_reports, feeds, "timely")
    counties = feeds[0].filter(F.col("fips").isNotNull())
    _assert_same(new_cases_per_county(sc.county_reports(spark, paths)), new_cases_per_county(counties.filter(~sc.too_late())))
    assert sc.county_reports(spark, paths, late=True).count() == counties.filter(sc.too_late()).count() > 0


def test_first_cases_and_alerts(spark, feeds):
    paths = _restarted(spark, sc.keep_first_cases, feeds, "first")
    hits = feeds[0].filter(F.col("fips").isNotNull() & (F.col("cases") >= 1))
    first = hits.groupBy("fips").agg(F.min(F.struct("date", "reported_at")).alias("f"))
    expected = first.select("fips", F.col("f.date").alias("first_date"), F.col("f.reported_at").alias("first_reported_at"))
    _assert_same(sc.first_cases(spark, paths).select(*expected.columns), expected)

    paths = _restarted(spark, sc.alert_first_cases, feeds, "alerts")
    alerts = read_rows(spark, paths.table("alerts"), sc.FIRST_CASES_SCHEMA)
    assert alerts.count() == alerts.select("fips").distinct().count() == expected.count()


def test_observation_ingest_deduplicates_across_batches(spark, sf0001):
    obs = Tables(spark, sf0001).labor_observations
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/feed"
    paths = StreamPaths(f"{root}/ingest")

    def stream():
        return spark.readStream.schema(LABOR_OBSERVATIONS).option("maxFilesPerTrigger", 1).parquet(src)

    _split(obs, src, 3, 1)
    keep_observations(stream(), paths)
    _split(obs.sample(0.3, seed=5), src, 2, 2)  # keys seen before arrive again
    keep_observations(stream(), paths)
    add_observations(obs, paths.table("observations"))  # a replay
    got = read_rows(spark, paths.table("observations"), TYPED_SCHEMA)
    ok, why = same_rows(got.select(*parse_observations(obs).columns).collect(), parse_observations(obs).collect())
    assert ok, why


def test_surges_do_not_depend_on_batches(spark, sf0001):
    """The feed in order of publication, in three parts with a restart before each."""
    reports = Tables(spark, sf0001).case_reports
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, paths = f"{root}/feed", StreamPaths(f"{root}/surges")
    cuts = [dt.datetime(2020, 1, 1), dt.datetime(2020, 9, 2, 7), dt.datetime(2021, 6, 1), dt.datetime(2024, 1, 1)]
    for low, high in zip(cuts, cuts[1:]):
        part = reports.filter((F.col("reported_at") >= F.lit(low)) & (F.col("reported_at") < F.lit(high)))
        part.unionAll(part.limit(50)).coalesce(1).write.mode("append").parquet(src)
        warn_of_surges(sc.read_report_stream(spark, src, files_per_batch=1, table=None), paths)
    got = read_rows(spark, paths.table("surges"), SURGE_SCHEMA)
    assert got.count() > 0
    _assert_same(got, stream_weekly_surges(spark, sf0001))


def test_surge_waits_until_its_week_is_closed(spark):
    """Invented counts: 10, 20 and 60 cases at the end of three weeks from Monday, 1 June 2020."""
    def report(day, cases, fips=1):
        return fips, "Ohm", "Ash", day, cases, 0, dt.datetime.combine(day, dt.time(12))

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, paths = f"{root}/feed", StreamPaths(f"{root}/surges")
    weeks = [report(dt.date(2020, 6, 7), 10), report(dt.date(2020, 6, 14), 20), report(dt.date(2020, 6, 21), 60)]

    def feed(rows):
        frame = spark.createDataFrame(rows, sc.REPORT_SCHEMA).select(*CASE_REPORTS.fieldNames())
        frame.coalesce(1).write.mode("append").parquet(src)
        warn_of_surges(sc.read_report_stream(spark, src, table=None), paths)
        return [tuple(r) for r in read_rows(spark, paths.table("surges"), SURGE_SCHEMA).collect()]

    assert feed(weeks) == []
    assert feed([report(dt.date(2020, 7, 5), 1, fips=2)]) == []  # 20 days after the Monday of the third week
    assert feed([report(dt.date(2020, 7, 6), 1, fips=2)]) == [(1, dt.date(2020, 6, 15), 40, 10)]
    assert feed([report(dt.date(2020, 9, 6), 1, fips=2)]) == [(1, dt.date(2020, 6, 15), 40, 10)]


def test_single_file_tables_and_unwritten_tables(spark, sf0001):
    paths = StreamPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert sc.kept_reports(spark, paths).count() == 0
    sc.keep_reports(sc.read_report_stream(spark, sf0001), paths)
    assert sc.kept_reports(spark, paths).count() == Tables(spark, sf0001).case_reports.count()
