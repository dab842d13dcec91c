"""The case study: do inequality clusters line up with case counts?

Counties' October 2020 cumulative cases are joined to two income features
(interquartile income range, share between the 25th and 75th percentiles);
outliers above a cap are left out.  k-means groups the counties by the two
features, and the groups are scored against a case threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.operators.counts import conditional_counts
from countylens.operators.correlation import complete_rows
from countylens.operators.evaluation import aligned_clusters, class_recall, cluster_agreement
from countylens.operators.models import assign_clusters, fit_clusters, least_squares_two
from countylens.operators.plotdata import cluster_scatter
from countylens.plans.cases import month_snapshot
from countylens.plans.places import clean_counties
from countylens.session import checkpointed
from countylens.sources.readers import Tables

CLUSTER_FEATURES = ("interquartile_income_range", "share_p25_p75")
SCATTER_LEGEND = {0: "Predicted under 3k", 1: "Predicted more than 3k"}
SCATTER_COLORS = {0: "#FF0000", 1: "#0000FF"}


def cluster_input(counties: DataFrame, reports: DataFrame, month: str = "2020-10", cap: int = 20000,
                  threshold: int = 3000) -> DataFrame:
    """County rows with October cases, both features and the case class."""
    snap = month_snapshot(reports, month).select(F.col("fips").alias("county_fips"), "cases")
    rows = counties.select("county_fips", *CLUSTER_FEATURES).join(snap, "county_fips")
    rows = rows.filter((F.col("cases") <= cap) & complete_rows(list(CLUSTER_FEATURES)))
    return rows.select(
        "county_fips", "cases", *CLUSTER_FEATURES,
        F.when(F.col("cases") >= threshold, 1).otherwise(0).alias("case_class"),
    )


def clustered(rows: DataFrame, k: int = 2, standardize: bool = False) -> DataFrame:
    """k-means (seed 42, 20 iterations, tolerance 1e-4) on the two features."""
    rows = checkpointed(rows)
    model = fit_clusters(rows, CLUSTER_FEATURES, k=k, standardize=standardize, seed=42)
    return assign_clusters(model, rows, CLUSTER_FEATURES)


def recall_by_class(assigned: DataFrame) -> DataFrame:
    """Share of each case class landing in the cluster matched to it."""
    matched = aligned_clusters(assigned, "case_class", "cluster", 2)
    return class_recall(matched, "case_class", "matched_class").select("case_class", "n", "correct", "recall")


def cluster_count_agreement(rows: DataFrame, ks: tuple[int, ...] = (2, 3, 4, 5), step: int = 3000) -> DataFrame:
    """Agreement of k clusters with k case bands cut every ``step`` cases."""
    rows = checkpointed(rows)
    parts = []
    for k in ks:
        band = F.least(F.greatest(F.floor(F.col("cases") / step), F.lit(0)), F.lit(k - 1)).cast("int")
        assigned = clustered(rows.withColumn("band", band), k=k)
        matched = aligned_clusters(assigned, "band", "cluster", k)
        agg = matched.agg(
            F.count("*").cast("long").alias("n"),
            F.count_if(F.col("matched_class") == F.col("band")).cast("long").alias("correct"),
        )
        parts.append(agg.select(F.lit(k).alias("k"), "n", "correct",
                                F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("agreement")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def threshold_counts(rows: DataFrame, threshold: int = 3000) -> DataFrame:
    """Counties below and at-or-above the case threshold."""
    return conditional_counts(rows, {"n_below": F.col("cases") < threshold, "n_above": F.col("cases") >= threshold})


def _input(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cluster_input(clean_counties(t), t.case_reports)


# Jobs: (spark, base) -> DataFrame


def case_cluster_input(spark: SparkSession, base: str) -> DataFrame:
    """October 2020 county cases with the two income features."""
    return _input(spark, base)


def case_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Two income clusters with each county's cases and case class."""
    return clustered(_input(spark, base)).select("county_fips", "cases", "case_class", "cluster")


def case_clustering_standardized(spark: SparkSession, base: str) -> DataFrame:
    """Two income clusters on features scaled to unit variance."""
    return clustered(_input(spark, base), standardize=True).select("county_fips", "cases", "case_class", "cluster")


def case_cluster_recall(spark: SparkSession, base: str) -> DataFrame:
    """Recall of each case class in its matched cluster."""
    return recall_by_class(clustered(_input(spark, base)))


def case_cluster_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Overall cluster-class agreement, aligned and raw."""
    return cluster_agreement(clustered(_input(spark, base)), "case_class", "cluster", 2)


def cluster_count_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of two to five clusters with case bands."""
    return cluster_count_agreement(_input(spark, base))


def case_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of October cases on the two income features."""
    return least_squares_two(_input(spark, base), "cases", *CLUSTER_FEATURES)


def case_cluster_scatter(spark: SparkSession, base: str) -> DataFrame:
    """Counts per (cases, cluster) coloured by cluster."""
    assigned = clustered(_input(spark, base))
    return cluster_scatter(assigned, "cases", "cluster", SCATTER_LEGEND, SCATTER_COLORS)


def case_threshold_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counties below and above 3,000 cases."""
    return threshold_counts(_input(spark, base))
