"""Approximate aggregates stay within their stated error on the test tables."""

from __future__ import annotations

import math
from collections import defaultdict

from countylens.plans.cases import approx_new_case_quantiles, approx_reporting_counties, daily_counts
from countylens.plans.labor import area_shock_changes, county_change_deciles
from countylens.plans.places import approx_zip_counts, load_county_outcomes
from countylens.plans.profiles import indicator_quantiles_by_state
from countylens.sources.readers import Tables


def _rank_ok(values, value, q, n):
    ordered = sorted(values)
    target = max(1, math.ceil(q * n))
    tol = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and any(abs(rk - target) <= tol for rk in ranks)


def test_new_case_quantiles_rank_error(spark, sf001):
    daily = daily_counts(Tables(spark, sf001).case_reports).select("state", "date", "new_cases").collect()
    groups = defaultdict(list)
    for r in daily:
        groups[(r.state, r.date.replace(day=1))].append(r.new_cases)
    out = approx_new_case_quantiles(spark, sf001).collect()
    assert len(out) == 2 * len(groups)
    for r in out:
        values = groups[(r.state, r.month)]
        assert r.n == len(values)
        assert _rank_ok(values, r.value, r.q, r.n)


def test_change_deciles_rank_error(spark, sf001):
    changes = [r.change for r in area_shock_changes(spark, sf001).collect() if r.area_type_code == "F" and r.change is not None]
    out = county_change_deciles(spark, sf001).collect()
    assert sorted(r.q for r in out) == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in out:
        assert _rank_ok(changes, r.value, r.q, len(changes))


def test_indicator_quantiles_rank_error(spark, sf001):
    counties = load_county_outcomes(spark, sf001).collect()
    for r in indicator_quantiles_by_state(spark, sf001).collect():
        values = [c[r.indicator] for c in counties if c.state_abbr == r.state_abbr and c[r.indicator] is not None]
        assert r.n == len(values)
        assert _rank_ok(values, r.value, r.q, r.n)


def test_distinct_counts_within_five_percent(spark, sf001):
    reports = Tables(spark, sf001).case_reports.collect()
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in reports:
        rows[r.date] += 1
        if r.fips is not None:
            exact[r.date].add(r.fips)
    for r in approx_reporting_counties(spark, sf001).collect():
        assert r.n_rows == rows[r.date]
        assert abs(r.n_counties - len(exact[r.date])) <= 0.05 * max(1, len(exact[r.date]))
    geo = Tables(spark, sf001).geocodes.collect()
    zips = defaultdict(set)
    for g in geo:
        if g.zip is not None:
            zips[g.state].add(g.zip)
    for r in approx_zip_counts(spark, sf001).collect():
        assert abs(r.n_zip - len(zips[r.state])) <= 0.05 * max(1, len(zips[r.state]))
