"""The study's single entry point.

Loads every source, builds the change table, ranks the indicators by
correlation with the change, sets the change against case counts, fits and
scores the change classifier and builds both plot-ready maps.  The result is one long report table
(section, item, value); with ``out`` the change table and the maps are
also written as parquet tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.operators.counts import conditional_counts
from countylens.plans.cases import month_snapshot
from countylens.plans.classify import classify, importances, mobility_points, prediction_points, training_report
from countylens.plans.shocks import case_correlation, change_correlations, shock_from_tables, summary_counts
from countylens.session import checkpointed
from countylens.sources.readers import Tables
from countylens.sources.writers import write_table


def _long(df: DataFrame, section: str, items: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(i).alias("item"), F.col(i).cast("double").alias("value")) for i in items])
    return df.select(F.lit(section).alias("section"), F.inline(pairs))


def run_study(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the whole study and return its report."""
    t = Tables(spark, base)
    shocks = checkpointed(shock_from_tables(t))
    preds, model = classify(shocks)
    preds = checkpointed(preds)
    counts = _long(summary_counts(shocks), "change_table", ["n_rows", "n_null_change", "n_complete", "n_above"])
    corrs = change_correlations(shocks).select(F.lit("change_correlation").alias("section"),
                                               F.col("feature").alias("item"), F.col("r").alias("value"))
    reports = _long(conditional_counts(t.case_reports, {"n_without_county": F.col("fips").isNull()}, total="n_rows"),
                    "case_reports", ["n_rows", "n_without_county"])
    cases = case_correlation(shocks, month_snapshot(t.case_reports)).select(
        F.lit("case_correlation").alias("section"), F.col("measure").alias("item"), F.col("r").alias("value"))
    score = _long(training_report(preds), "training_score", ["n", "correct", "accuracy", "weighted_accuracy"])
    imp = importances(spark, model).select(F.lit("feature_importance").alias("section"),
                                           F.col("feature").alias("item"), F.col("importance").alias("value"))
    pred_map = prediction_points(shocks, preds)
    mob_map = mobility_points(shocks)
    maps = pred_map.groupBy("panel").agg(F.count("*").cast("double").alias("value")).select(
        F.lit("prediction_map_points").alias("section"), F.col("panel").alias("item"), "value"
    ).unionByName(mob_map.agg(F.count("*").cast("double").alias("value")).select(
        F.lit("mobility_map_points").alias("section"), F.lit("points").alias("item"), "value"))
    if out:
        write_table(shocks, f"{out}/change_table")
        write_table(pred_map, f"{out}/prediction_map")
        write_table(mob_map, f"{out}/mobility_map")
    return reduce(DataFrame.unionByName, [counts, corrs, reports, cases, score, imp, maps])


def study_run(spark: SparkSession, base: str) -> DataFrame:
    """The study report over the tables below ``base``."""
    return run_study(spark, base)
