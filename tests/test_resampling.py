"""Intervals of correlations and the test for spatial clustering."""

from __future__ import annotations

import math

import numpy as np
import pytest

from countylens.operators.resampling import correlation_intervals
from countylens.plans.regions import spatial_clustering
from tests.test_neighbours import km


def test_intervals_equal_plain_resampling(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=150)
    y = 0.6 * x + rng.exponential(size=150)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))] + [(200, None, 1.0), (201, 1e9, None)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    got = correlation_intervals(df, "id", ["y"], ["x"]).first()
    picks = rng.integers(0, 150, size=(20_000, 150))
    lower, upper = np.percentile([np.corrcoef(x[p], y[p])[0, 1] for p in picks], [2.5, 97.5])
    assert got.n == 150 and got.r == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert abs(got.lower - lower) < (upper - lower) / 10 and abs(got.upper - upper) < (upper - lower) / 10
    again = correlation_intervals(df.orderBy("y").repartition(5), "id", ["y"], ["x"]).first()
    assert (again.lower, again.upper) == pytest.approx((got.lower, got.upper))


def test_intervals_cover_the_true_correlation(spark):
    """Forty samples of a pair of quantities with a correlation of 0.5."""
    rng = np.random.default_rng(5)
    y = rng.normal(size=200)
    x = 0.5 * y[:, None] + math.sqrt(0.75) * rng.normal(size=(200, 40))
    features = [f"x{i}" for i in range(40)]
    df = spark.createDataFrame([(i, float(y[i]), *map(float, x[i])) for i in range(200)], ["id", "y", *features])
    found = correlation_intervals(df, "id", ["y"], features, draws=400).collect()
    assert sum(r.lower <= 0.5 <= r.upper for r in found) >= 34


def test_intervals_of_few_or_equal_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0), (2, 2.0, 1.0, 3.0)], ["id", "y", "x", "same"])
    found = {r.feature: r for r in correlation_intervals(df, "id", ["y"], ["x", "same"]).collect()}
    assert -1 <= found["x"].lower <= found["x"].upper <= 1
    assert found["same"].r is None and found["same"].lower is None and found["same"].upper is None
    none = correlation_intervals(df.limit(0), "id", ["y"], ["x"]).first()
    assert (none.n, none.r, none.lower) == (0, None, None)


def _counties(spark, changes, places):
    rows = [(i, float(c), *map(float, p)) for i, (c, p) in enumerate(zip(changes, places))]
    return spark.createDataFrame(rows, "county_fips long, change double, latitude double, longitude double")


def test_planted_region_clusters_and_shuffled_changes_do_not(spark):
    rng = np.random.default_rng(9)
    places = np.column_stack([rng.uniform(30, 45, 80), rng.uniform(-110, -80, 80)])
    changes = rng.normal(8, 1, 80) + np.where(places[:, 1] < -100, 5, 0)

    def moran(values):
        z = values - values.mean()
        near = [sorted((km(p, q), j) for j, q in enumerate(places) if j != i)[:5] for i, p in enumerate(places)]
        return sum(z[i] * np.mean([z[j] for _, j in n]) for i, n in enumerate(near)) / (z ** 2).sum()

    found = spatial_clustering(_counties(spark, changes, places)).first()
    assert found.morans_i == pytest.approx(moran(changes)) and found.morans_i > 0.4 and found.p_value < 0.01
    assert (found.n, found.expected) == (80, pytest.approx(-1 / 79))
    scaled = spatial_clustering(_counties(spark, 100 + 3 * changes, places)).first()
    assert (scaled.morans_i, scaled.p_value) == pytest.approx((found.morans_i, found.p_value))

    shuffled = rng.permutation(changes)
    near = [[j for _, j in sorted((km(p, q), j) for j, q in enumerate(places) if j != i)[:5]] for i, p in enumerate(places)]
    z = shuffled - shuffled.mean()
    chance = np.array([(d * d[near].mean(axis=1)).sum() for d in (rng.permutation(z) for _ in range(20_000))]) / (z ** 2).sum()
    found = spatial_clustering(_counties(spark, shuffled, places)).first()
    assert abs(found.morans_i) < 0.25
    assert found.p_value == pytest.approx((chance >= found.morans_i - 1e-9).mean(), abs=0.05)


def test_clustering_needs_two_differing_counties(spark):
    for changes in ([], [4.0], [4.1, 4.1, 4.1]):
        found = spatial_clustering(_counties(spark, changes, [(40.0, -90.0 + i) for i in range(3)])).collect()
        assert [tuple(r) for r in found] == [(len(changes), None, None, None)]
