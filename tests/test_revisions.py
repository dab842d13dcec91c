"""Revised county days: versions counted once each, with first and final cases."""

import datetime as dt

from countylens.plans.cases import CURRENT_COLUMNS, revisions
from countylens.sources.readers import Tables
from countylens.sources.schemas import CASE_REPORTS

DAY = dt.date(2020, 6, 7)


def test_versions_of_a_county_day(spark):
    """Invented reports: copies, ties and missing values."""
    def report(fips, hour, cases, deaths=0, county="Ash", date=DAY):
        return date, county, "Ohm", fips, cases, deaths, None if hour is None else dt.datetime(2020, 6, 8, hour)

    rows = [
        report(1, 1, 5), report(1, 1, 5), report(1, 1, 5),  # copies are one version
        report(2, 1, 5), report(2, 2, 9), report(2, 2, 9), report(2, 3, 7),
        report(3, 1, 5), report(3, 1, 8),  # published together: fewest cases first, most cases final
        report(4, 1, 5, None), report(4, 1, 5, None), report(4, 1, 5, 0),  # only the deaths differ
        report(5, 1, 5, county="Ash"), report(5, 1, 5, county="Elm"), report(5, 1, 5, county=None),
        report(6, None, 4), report(6, 1, 6), report(6, None, None),  # unknown times and cases come first
        report(7, 1, 5, date=None), report(7, 2, 6, date=None),
        report(None, 1, 5), report(None, 2, 6),  # not a county
    ]
    found = revisions(spark.createDataFrame(rows, CASE_REPORTS))
    assert {tuple(r) for r in found.collect()} == {
        (2, DAY, 3, 5, 7, 2), (3, DAY, 2, 5, 8, 3), (4, DAY, 2, 5, 5, 0), (5, DAY, 3, 5, 5, 0),
        (6, DAY, 3, None, 6, None), (7, None, 2, 5, 6, 1),
    }


def test_reports_are_shuffled_and_sorted_once(spark, sf0001):
    """No table of whole reports is built in memory, neither before nor after the shuffle."""
    plan = revisions(Tables(spark, sf0001).case_reports.select(*CURRENT_COLUMNS))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("HashAggregate")) == (1, 1, 0)
