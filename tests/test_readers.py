"""Delimited-text readers round-trip the tables, and plans stay JVM-side."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from countylens.sources import schemas
from countylens.sources.readers import Tables, read_csv, read_tsv
from tests.compare import same_rows


def test_csv_round_trip(spark, sf0001):
    src = Tables(spark, sf0001).county_outcomes
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/outcomes"
    src.write.option("header", True).csv(folder)
    back = read_csv(spark, folder, schemas.COUNTY_OUTCOMES)
    ok, why = same_rows(back.collect(), src.collect())
    assert ok, why


def test_tsv_round_trip_trims_padding(spark, sf0001):
    src = Tables(spark, sf0001).labor_observations
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/observations.County"
    padded = src.select(F.concat(F.lit("  "), F.col("series_id"), F.lit(" ")).alias("series_id"), "year", "period", "value", "footnote_codes")
    padded.write.option("header", True).option("sep", "\t").option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(folder)
    back = read_tsv(spark, folder, schemas.LABOR_OBSERVATIONS)
    expected = src.select("series_id", "year", "period", F.trim("value").alias("value"), "footnote_codes")
    ok, why = same_rows(back.collect(), expected.collect())
    assert ok, why


PLANNED = [
    "case_reports_current", "daily_new_cases", "rolling_seven_day_cases", "weekly_state_cases", "state_case_totals",
    "case_snapshot_latest", "month_case_snapshot", "top_counties_by_cases", "revision_audit", "late_report_audit",
    "shock_table", "shock_correlations", "cases_by_shock_class", "county_profile", "link_coverage_audit",
    "state_unemployment_rollup", "monthly_rate_deltas", "weekly_cases_by_income_quartile", "mobility_map",
    "death_case_ratio_by_income_quartile",
]
