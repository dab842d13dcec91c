"""Classifiers are compared on rows they haven't seen, and the best is kept."""

import random
import tempfile

import pytest
from pyspark.ml import PipelineModel

from countylens.operators.models import predict
from countylens.plans.classify import CLASSIFIERS, FEATURES, compare_classifiers

COLUMNS = "county_fips long, label int, weight double, " + ", ".join(f"{f} double" for f in FEATURES)


def rows(n, label):
    rng = random.Random(5)
    points = [[rng.random() for _ in FEATURES] for _ in range(n)]
    return [(i, label(p), 1.0, *p) for i, p in enumerate(points)]


def test_the_best_classifier_is_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows(300, lambda p: int(p[0] > 0.6)), COLUMNS)
    found = {r.classifier: r for r in compare_classifiers(df, f"{folder}/model").collect()}
    share = df.filter("label = 0").count() / 300
    assert set(found) == set(CLASSIFIERS)
    for r in found.values():
        assert r.n == 300 and r.accuracy == r.correct / 300 > r.majority_share == pytest.approx(share)
    model = PipelineModel.load(f"{folder}/model")
    again = predict(model, df, FEATURES)
    assert again.filter("label = prediction").count() >= 285


def test_one_label_and_few_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, label in ((12, 1), (12, 0), (4, 0), (0, 0)):
        df = spark.createDataFrame(rows(n, lambda p: label), COLUMNS)
        for r in compare_classifiers(df, f"{folder}/{n}-{label}").collect():
            assert (r.n, r.correct, r.accuracy, r.majority_share) == (n, *((n, 1.0) if n >= 5 else (None, None)), 1.0 if n else None)
