"""Classifiers of the unemployment shock from four income indicators, their
scores, feature importances, a held-out evaluation and plot-ready maps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions import band_label, class_weight, threshold_label
from countylens.operators.correlation import complete_rows
from countylens.operators.evaluation import accuracy
from countylens.operators.models import (
    feature_importances, fit_boosted_trees, fit_decision_tree, fit_logistic_regression, fit_random_forest, predict,
)
from countylens.operators.plotdata import clip_viewport, indicator_map, prediction_map
from countylens.operators.positions import with_global_position
from countylens.operators.ranking import rank_within
from countylens.plans.shocks import shock_from_tables
from countylens.session import checkpointed, fresh_dir
from countylens.sources.readers import Tables

FEATURES = ("absolute_upward_mobility", "interquartile_income_range", "child_income_p25", "median_parent_income")
WEIGHTS = {1: 1.0, 0: 0.75}
SCHEMES = {
    # name: (cuts, whether a value equal to each cut stays in the class below)
    "two": ((10.0,), (True,)),
    "three": ((5.0, 15.0), (False, True)),
    "four": ((5.0, 10.0, 15.0), (False, True, True)),
}
#: Kinds of classifiers, in the order in which the first of equally accurate ones is chosen.
CLASSIFIERS = {
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "boosted_trees": fit_boosted_trees,
    "logistic_regression": fit_logistic_regression,
}
FOLDS = 5
CLASS_LEGEND = {0: "diff <= 10", 1: "diff > 10"}
CLASS_COLORS = {0: "#0000FF", 1: "#FF0000"}


def labelled_rows(shocks: DataFrame, threshold: float = 10.0, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with a change and all features present; binary label and class weight."""
    rows = shocks.filter(F.col("change").isNotNull() & complete_rows(list(features)))
    rows = rows.withColumn("label", threshold_label("change", threshold))
    return rows.withColumn("weight", class_weight("label", WEIGHTS))


def banded_rows(shocks: DataFrame, scheme: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows labelled by one of the class schemes, every weight 1."""
    cuts, closed = SCHEMES[scheme]
    rows = shocks.filter(F.col("change").isNotNull() & complete_rows(list(features)))
    return rows.withColumn("label", band_label("change", cuts, closed)).withColumn("weight", F.lit(1.0))


def fit_shock_classifier(rows: DataFrame, features: Sequence[str] = FEATURES):
    """Weighted gradient-boosted trees: 20 rounds, depth 5, seed 42."""
    return fit_boosted_trees(rows, features, "label", weight="weight", seed=42, max_iter=20, max_depth=5)


def classify(shocks: DataFrame) -> tuple[DataFrame, object]:
    """Predictions on the training rows and the fitted model."""
    rows = checkpointed(labelled_rows(shocks).select("county_fips", "change", "label", "weight", *FEATURES))
    model = fit_shock_classifier(rows)
    return predict(model, rows, FEATURES), model


def training_report(predictions: DataFrame) -> DataFrame:
    """Rows, correct rows and their ratio, plus the weighted accuracy."""
    hit = F.col("label") == F.col("prediction")
    out = predictions.agg(
        F.count("*").cast("long").alias("n"),
        F.count_if(hit).cast("long").alias("correct"),
        F.sum("weight").alias("_w"),
        F.sum(F.when(hit, F.col("weight")).otherwise(0.0)).alias("_wc"),
    )
    return out.select(
        "n", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
        F.try_divide(F.col("_wc"), F.col("_w")).alias("weighted_accuracy"),
    )


def importances(spark: SparkSession, model, features: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importance per feature, ranked descending, ties by name."""
    imp = feature_importances(spark, model, features)
    return rank_within(imp, [], [F.col("importance").desc(), F.col("feature").asc()]).select("feature", "importance", "rank")


def holdout_split(rows: DataFrame, share: float = 0.2, key: str = "county_fips") -> DataFrame:
    """Add ``split``: the ``round(share * n)`` rows with the smallest key hash
    form the test split.  Membership depends only on the key (hash seed is
    fixed), never on row order or partitioning; for a given set of keys the
    split is always the same."""
    hashed = rows.withColumn("_h", F.xxhash64(F.col(key)))
    out = with_global_position(hashed, ["_h", key], "_pos", total="_n")
    cut = F.floor(F.col("_n") * F.lit(share) + F.lit(0.5))
    return out.withColumn("split", F.when(F.col("_pos") <= cut, "test").otherwise("train")).drop("_h", "_pos", "_n")


def holdout_accuracy(shocks: DataFrame, share: float = 0.2) -> DataFrame:
    """Fit on the train split only; ``split, n, correct, accuracy`` for both."""
    rows = checkpointed(holdout_split(labelled_rows(shocks).select("county_fips", "label", "weight", *FEATURES), share))
    model = fit_shock_classifier(rows.filter(F.col("split") == "train"))
    scored = predict(model, rows, FEATURES)
    agg = scored.agg(*[
        expr
        for name in ("train", "test")
        for expr in (
            F.count_if(F.col("split") == name).cast("long").alias(f"n_{name}"),
            F.count_if((F.col("split") == name) & (F.col("label") == F.col("prediction"))).cast("long").alias(f"c_{name}"),
        )
    ])
    pairs = F.array(*[
        F.struct(F.lit(name).alias("split"), F.col(f"n_{name}").alias("n"), F.col(f"c_{name}").alias("correct"))
        for name in ("train", "test")
    ])
    out = agg.select(F.inline(pairs))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def _fit_kind(kind: str, rows: DataFrame, one_label: bool):
    # Trees need two labels; a regression on one label predicts that label.
    fit = fit_logistic_regression if one_label else CLASSIFIERS[kind]
    return fit(rows, FEATURES, "label", weight="weight")


def compare_classifiers(rows: DataFrame, model_path: str, key: str = "county_fips") -> DataFrame:
    """Score every kind of classifier on rows it hasn't seen; keep the best.

    ``rows`` are labelled and weighted.  Their keys' hashes deal them into
    equally large folds, and each fold is predicted by a model fitted on the
    others.  The most accurate kind, fitted on all rows, is saved to
    ``model_path`` (``PipelineModel.load`` reads it).  Returns ``classifier,
    n, correct, accuracy, majority_share``; with fewer rows than folds nothing
    is predicted or saved.
    """
    hashed = rows.select(key, "label", "weight", *FEATURES, F.xxhash64(key).alias("_h"))
    dealt = checkpointed(with_global_position(hashed, ["_h", key], "_pos").withColumn("fold", F.col("_pos") % FOLDS).drop("_h", "_pos"))
    sizes = {(r.fold, r.label): r["count"] for r in dealt.groupBy("fold", "label").count().collect()}
    labels = {label for _, label in sizes}
    n = sum(sizes.values())
    majority = max((sum(c for (_, own), c in sizes.items() if own == label) for label in labels), default=0)
    correct = dict.fromkeys(CLASSIFIERS)
    if n >= FOLDS:
        def predicted(fold: int) -> DataFrame:
            seen, unseen = dealt.filter(F.col("fold") != fold), dealt.filter(F.col("fold") == fold)
            one_label = len({label for own, label in sizes if own != fold}) == 1
            return reduce(DataFrame.union, [
                predict(_fit_kind(kind, seen, one_label), unseen, FEATURES).select(F.lit(kind).alias("kind"), "label", "prediction")
                for kind in CLASSIFIERS])

        # Folds are small and mostly wait for their turn.  The fits of one fold
        # cache the same rows, so they follow each other.
        with ThreadPool(FOLDS) as pool:
            parts = pool.map(predicted, range(FOLDS))
        hits = reduce(DataFrame.union, parts).groupBy("kind").agg(F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
        correct = {r.kind: r.correct for r in hits.collect()}
        best = max(CLASSIFIERS, key=correct.get)
        _fit_kind(best, dealt, len(labels) == 1).save(model_path)
    report = [(kind, n, correct[kind], None if correct[kind] is None else correct[kind] / n, majority / n if n else None)
              for kind in CLASSIFIERS]
    return rows.sparkSession.createDataFrame(report, "classifier string, n long, correct long, accuracy double, majority_share double")


def band_classification(shocks: DataFrame, scheme: str = "three") -> DataFrame:
    """Random forest (20 trees, depth 5, seed 42) on a class scheme, scored on its training rows."""
    rows = checkpointed(banded_rows(shocks, scheme).select("county_fips", "change", "label", *FEATURES))
    model = fit_random_forest(rows, FEATURES, "label", seed=42, num_trees=20, max_depth=5)
    return predict(model, rows, FEATURES)


def scheme_comparison(shocks: DataFrame) -> DataFrame:
    """Training accuracy of the forest under the two-, three- and four-class schemes."""
    shocks = checkpointed(shocks.select("county_fips", "change", *FEATURES))
    parts = []
    for scheme, (cuts, _closed) in SCHEMES.items():
        scored = band_classification(shocks, scheme)
        acc = accuracy(scored, "label", "prediction")
        parts.append(acc.select(F.lit(scheme).alias("scheme"), F.lit(len(cuts) + 1).alias("n_classes"), "n", "correct", "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prediction_points(shocks: DataFrame, predictions: DataFrame) -> DataFrame:
    """Actual and predicted classes at each county's coordinates, two panels."""
    located = predictions.join(shocks.select("county_fips", "longitude", "latitude"), "county_fips")
    clipped = clip_viewport(located, "longitude", "latitude", x_min=-130.0, y_min=25.0)
    return prediction_map(clipped, "county_fips", "longitude", "latitude", "label", "prediction", CLASS_LEGEND, CLASS_COLORS)


def mobility_points(shocks: DataFrame) -> DataFrame:
    """Upward mobility coloured red-magenta-blue at each county's coordinates."""
    rows = shocks.filter(F.col("absolute_upward_mobility").isNotNull())
    clipped = clip_viewport(rows, "longitude", "latitude", x_min=-135.0, y_min=22.0)
    return indicator_map(clipped, "county_fips", "longitude", "latitude", "absolute_upward_mobility")


# Jobs: (spark, base) -> DataFrame


def shock_classification(spark: SparkSession, base: str) -> DataFrame:
    """Weighted boosted-tree classification of the ten-point jump."""
    preds, _ = classify(shock_from_tables(Tables(spark, base)))
    return preds.select("county_fips", "change", "label", "weight", "prediction")


def shock_feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Importance of each income feature in the fitted classifier."""
    _, model = classify(shock_from_tables(Tables(spark, base)))
    return importances(spark, model)


def shock_holdout_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy on held-out counties and on the training counties."""
    return holdout_accuracy(shock_from_tables(Tables(spark, base)))


def shock_band_classification(spark: SparkSession, base: str) -> DataFrame:
    """Three-band random-forest classification of the change."""
    return band_classification(shock_from_tables(Tables(spark, base)), "three").select(
        "county_fips", "change", "label", "prediction"
    )


def class_scheme_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy under two-, three- and four-class labelings."""
    return scheme_comparison(shock_from_tables(Tables(spark, base)))


def shock_prediction_map(spark: SparkSession, base: str) -> DataFrame:
    """Plot rows of actual and predicted classes by coordinates."""
    shocks = shock_from_tables(Tables(spark, base))
    preds, _ = classify(shocks)
    return prediction_points(shocks, preds)


def mobility_map(spark: SparkSession, base: str) -> DataFrame:
    """Plot rows colouring upward mobility by coordinates."""
    return mobility_points(shock_from_tables(Tables(spark, base)))


def classifier_comparison(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Accuracy of four kinds of classifiers on unseen counties.

    The best one is saved to ``out``, a new folder, or below the shared folder.
    """
    rows = labelled_rows(shock_from_tables(Tables(spark, base)))
    return compare_classifiers(rows, out or fresh_dir(spark, "classifier"))
