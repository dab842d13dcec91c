"""Laws of the fitted classifiers and clusterings (fitted values are not pinned)."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countylens.plans.case_study import CLUSTER_FEATURES, cluster_count_agreement, cluster_input, clustered, recall_by_class
from countylens.plans.case_study import case_cluster_scatter
from countylens.operators.evaluation import cluster_agreement
from countylens.plans.classify import (
    band_classification, classify, holdout_accuracy, holdout_split, importances, labelled_rows, scheme_comparison,
)
from countylens.plans.places import clean_counties
from countylens.plans.shocks import shock_from_tables
from countylens.sources.readers import Tables


@pytest.fixture(scope="module")
def shocks(spark, sf001):
    return shock_from_tables(Tables(spark, sf001)).persist()


@pytest.fixture(scope="module")
def case_rows(spark, sf001):
    t = Tables(spark, sf001)
    return cluster_input(clean_counties(t), t.case_reports).persist()


def test_boosted_trees_beat_heavier_class(spark, shocks):
    preds, model = classify(shocks)
    rows = preds.collect()
    assert rows and {r.prediction for r in rows} <= {0, 1}
    total = sum(r.weight for r in rows)
    correct = sum(r.weight for r in rows if r.label == r.prediction)
    by_class = Counter()
    for r in rows:
        by_class[r.label] += r.weight
    assert correct / total >= max(by_class.values()) / total
    imp = importances(spark, model).collect()
    assert [r.rank for r in sorted(imp, key=lambda r: r.rank)] == [1, 2, 3, 4]
    assert all(r.importance >= 0 for r in imp)
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)


def test_forest_schemes_beat_majority(spark, shocks):
    three = band_classification(shocks, "three").collect()
    majority = max(Counter(r.label for r in three).values()) / len(three)
    assert sum(r.label == r.prediction for r in three) / len(three) >= majority
    assert {r.label for r in three} <= {0, 1, 2}
    schemes = {r.scheme: r for r in scheme_comparison(shocks).collect()}
    assert set(schemes) == {"two", "three", "four"}
    assert [schemes[s].n_classes for s in ("two", "three", "four")] == [2, 3, 4]
    for r in schemes.values():
        assert r.accuracy >= 1.0 / r.n_classes


def test_holdout_split_is_fixed_by_county(spark, shocks):
    rows = labelled_rows(shocks).select("county_fips", "label")
    first = {r.county_fips for r in holdout_split(rows).filter(F.col("split") == "test").collect()}
    shuffled = rows.repartition(5).orderBy(F.rand(3))
    second = {r.county_fips for r in holdout_split(shuffled).filter(F.col("split") == "test").collect()}
    assert first == second
    n = rows.count()
    assert abs(len(first) / n - 0.2) <= 0.02
    acc = {r.split: r for r in holdout_accuracy(shocks).collect()}
    assert set(acc) == {"train", "test"}
    assert acc["train"].n + acc["test"].n == n


def _nearest_own_mean(rows, features, tol=1e-6):
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster"], []).append([r[f] for f in features])
    means = {c: [sum(v[i] for v in pts) / len(pts) for i in range(len(features))] for c, pts in groups.items()}
    for r in rows:
        point = [r[f] for f in features]
        own = math.dist(point, means[r["cluster"]])
        assert all(own <= math.dist(point, m) * (1 + tol) + tol for m in means.values())


def test_kmeans_rows_sit_with_their_own_mean(spark, case_rows):
    assigned = clustered(case_rows).join(case_rows.select("county_fips", *CLUSTER_FEATURES), "county_fips").collect()
    assert {r.cluster for r in assigned} == {0, 1}
    _nearest_own_mean([r.asDict() for r in assigned], CLUSTER_FEATURES)


def test_standardized_kmeans_law(spark, case_rows):
    stats = case_rows.agg(*[F.stddev_samp(f).alias(f) for f in CLUSTER_FEATURES]).first()
    assigned = clustered(case_rows, standardize=True).join(case_rows.select("county_fips", *CLUSTER_FEATURES), "county_fips").collect()
    scaled = [{**{f: r[f] / stats[f] for f in CLUSTER_FEATURES}, "cluster": r.cluster} for r in assigned]
    _nearest_own_mean(scaled, CLUSTER_FEATURES)


def test_cluster_scores_laws(spark, sf001, case_rows):
    assigned = clustered(case_rows).persist()
    agree = {r.method: r for r in cluster_agreement(assigned, "case_class", "cluster").collect()}
    assert agree["aligned"].agreement >= agree["raw"].agreement
    assert agree["aligned"].agreement >= 0.5
    recall = recall_by_class(assigned).collect()
    assert sum(r.n for r in recall) == case_rows.count()
    for r in cluster_count_agreement(case_rows).collect():
        assert r.agreement >= 1.0 / r.k
    scatter = case_cluster_scatter(spark, sf001).collect()
    assert sum(r.n for r in scatter) == case_rows.count()
