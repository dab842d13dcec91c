"""The history of case reports answers what was known at any time."""

import datetime as dt

from countylens.plans.cases import current_reports
from countylens.plans.history import case_waves, known_at, report_history, waves

COLUMNS = "fips long, state string, county string, date date, cases long, deaths long, reported_at timestamp"


def test_history_equals_replaying_the_reports(spark):
    day, first = dt.date(2020, 5, 1), dt.datetime(2020, 5, 2, 8)
    rows = [(f, "Tejara", "Unknown" if f is None else f"c{f}", day + dt.timedelta(d), 10 * d + v, None if v == 1 else v,
             first + dt.timedelta(days=d + (v * 3) % 5, microseconds=v))
            for f in (1, 2, None) for d in range(3) for v in range(4) if (d + v) % 4]
    # Two reports of one moment, and an identical copy.
    rows += [(1, "Tejara", "c1", day, 99, 3, first), (1, "Tejara", "c1", day, 98, 5, first), rows[0]]
    reports = spark.createDataFrame(rows, COLUMNS)
    history = report_history(reports).persist()
    for hours in (-1, 0, 30, 60, 100, 500):
        at = first + dt.timedelta(hours=hours)
        expected = {(r.fips, r.date): (r.cases, r.deaths, r.reported_at) for r in current_reports(reports.filter(reports.reported_at <= at)).collect()}
        asked = spark.createDataFrame([(f, "Tejara", day + dt.timedelta(d), at) for f in (1, 2, None) for d in range(4)],
                                      "fips long, state string, date date, at timestamp")
        found = {(r.fips, r.date): (r.cases, r.deaths, r.known_from) for r in known_at(history, asked).collect()}
        assert len(found) == 12
        assert {k: v for k, v in found.items() if v[2] is not None} == expected


def test_waves_equal_a_plain_loop(spark):
    start = dt.date(2020, 3, 1)
    people = {1: 100_000, 2: 50_000, 3: 0}
    rows, expected = [], []
    for fips, population in people.items():
        # Bursts of cases some weeks apart, with corrections and missing days.
        new = {d: (d * 7 + fips) % 40 * ((d // (9 + fips)) % 3 == 0) - 5 * (d % 11 == 0) for d in range(150) if (d * fips) % 13 != 5}
        total, found = 0, []
        for d, n in new.items():
            total += n
            rows.append((fips, "Tejara", f"c{fips}", start + dt.timedelta(d), total, 0, dt.datetime(2021, 1, 1)))
            rate = round(100_000 * (sum(new.get(e, 0) for e in range(d - 6, d + 1)) / 7) / population, 6) if population else 0
            if rate >= 10:
                if not found or d - found[-1][-1][0] > 14:
                    found.append([])
                found[-1].append((d, rate))
        for nth, days in enumerate(found, 1):
            first, last, peak = days[0][0], days[-1][0], max(days, key=lambda day: day[1])
            expected.append((fips, nth, *[start + dt.timedelta(d) for d in (first, peak[0], last)], len(days), peak[1],
                             sum(n for d, n in new.items() if first <= d <= last)))
    population = spark.createDataFrame([(f, 2020, n) for f, n in people.items()] * 2, "county_fips long, year int, population long")
    got = sorted(tuple(r) for r in waves(spark.createDataFrame(rows, COLUMNS), population).collect())
    assert len(expected) > 4 and got == expected


def test_waves_read_reports_once_and_never_look_ahead(spark, sf0001):
    plan = case_waves(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2 and "unboundedfollowing" not in plan
