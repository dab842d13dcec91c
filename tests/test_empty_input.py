"""Fits and their reports when no county has any data."""

import tempfile

import pytest

from countylens.plans import case_study, classify
from countylens.sources import schemas


@pytest.fixture(scope="module")
def no_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    classify.shock_classification, classify.shock_feature_importances, classify.shock_holdout_accuracy,
    classify.shock_band_classification, classify.class_scheme_comparison, classify.shock_prediction_map,
    case_study.case_clustering, case_study.case_clustering_standardized, case_study.case_cluster_recall,
    case_study.case_cluster_agreement, case_study.cluster_count_comparison, case_study.case_cluster_scatter,
], ids=lambda job: job.__name__)
def test_reports_without_rows(spark, no_rows, job):
    for row in job(spark, no_rows).collect():
        found = row.asDict()
        assert not found.get("n")
        assert all(found[c] is None for c in found if c in ("accuracy", "agreement", "recall"))
