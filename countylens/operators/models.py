"""Model fitting with MLlib, plus exact least-squares fits from one aggregation.

Fits run distributed in MLlib; the caller's DataFrame is persisted for the
duration of a fit (tree and k-means fits pass over it many times) and then
released.  Seeds are always explicit, since PySpark's default seed differs
between processes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from countylens.operators.correlation import complete_rows


def _safe(name: str) -> str:
    return "f_" + "".join(ch if ch.isalnum() else "_" for ch in name)


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack features into a vector, skipping rows with a NULL or NaN."""
    return VectorAssembler(inputCols=[_safe(f) for f in features], outputCol=output, handleInvalid="skip")


def _prepared(df: DataFrame, features: Sequence[str]) -> DataFrame:
    # Alias inputs to safe names: the assembler rejects names with dots.
    return df.select("*", *[F.col(f).cast("double").alias(_safe(f)) for f in features])


def _fit(df: DataFrame, features: Sequence[str], stages: list) -> PipelineModel | None:
    """A fitted pipeline; None if no row has all features."""
    prepared = _prepared(df, features).persist()
    try:
        if prepared.dropna(subset=[_safe(f) for f in features]).isEmpty():
            return None
        return Pipeline(stages=[assembler(features), *stages]).fit(prepared)
    finally:
        prepared.unpersist()


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    seed: int = 42,
    max_iter: int = 20,
    max_depth: int = 5,
) -> PipelineModel | None:
    """Weighted binary gradient-boosted trees (labels 0 and 1)."""
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=max_iter, maxDepth=max_depth, seed=seed)
    if weight:
        gbt.setWeightCol(weight)
    return _fit(df, features, [gbt])


def fit_random_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    seed: int = 42,
    num_trees: int = 20,
    max_depth: int = 5,
) -> PipelineModel | None:
    """Random forest for two or more classes."""
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees, maxDepth=max_depth, seed=seed)
    if weight:
        rf.setWeightCol(weight)
    return _fit(df, features, [rf])


def fit_decision_tree(df: DataFrame, features: Sequence[str], label: str, weight: str | None = None, seed: int = 42,
                      max_depth: int = 5) -> PipelineModel | None:
    """A single decision tree for two or more classes."""
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=max_depth, seed=seed)
    if weight:
        tree.setWeightCol(weight)
    return _fit(df, features, [tree])


def fit_logistic_regression(df: DataFrame, features: Sequence[str], label: str, weight: str | None = None,
                            max_iter: int = 100) -> PipelineModel | None:
    """Logistic regression on features scaled to unit variance."""
    regression = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter)
    if weight:
        regression.setWeightCol(weight)
    return _fit(df, features, [regression])


def predict(model: PipelineModel | None, df: DataFrame, features: Sequence[str], name: str = "prediction") -> DataFrame:
    """Append the predicted class (int) to each row the model can score: none without a model."""
    if model is None:
        return df.filter(F.lit(False)).withColumn(name, F.lit(None).cast("int"))
    out = model.transform(_prepared(df, features))
    return out.select(*df.columns, F.col("prediction").cast("int").alias(name))


def feature_importances(spark: SparkSession, model: PipelineModel | None, features: Sequence[str]) -> DataFrame:
    """``feature, importance`` of a fitted tree ensemble, named by input order; no rows without a model."""
    values = model.stages[-1].featureImportances.toArray().tolist() if model else []
    rows = [(f, float(v)) for f, v in zip(features, values)]
    schema = StructType([StructField("feature", StringType(), False), StructField("importance", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def fit_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int = 2,
    standardize: bool = False,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> PipelineModel | None:
    """k-means (Euclidean) on raw features, or on features divided by their
    sample standard deviation with ``standardize=True`` (not centred)."""
    stages = []
    input_col = "features"
    if standardize:
        stages.append(StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True))
        input_col = "scaled"
    stages.append(KMeans(featuresCol=input_col, predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=tol))
    return _fit(df, features, stages)


def assign_clusters(model: PipelineModel | None, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append the id of the nearest centre as ``cluster`` (int); no rows without a model."""
    if model is None:
        return df.filter(F.lit(False)).withColumn("cluster", F.lit(None).cast("int"))
    out = model.transform(_prepared(df, features))
    return out.select(*df.columns, F.col("cluster").cast(IntegerType()).alias("cluster"))


def least_squares_two(df: DataFrame, y: str, x1: str, x2: str, min_rows: int = 3, tol: float = 1e-10) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x1`` and ``x2`` with intercept.

    Solved from sample covariances gathered in one aggregation (stable
    streaming moments, partial per task), so the fit is one pass whatever
    the row count.  Returns ``term, coefficient, n``; coefficients are NULL
    with fewer than ``min_rows`` rows or collinear features.
    """
    a = df.select(F.col(y).cast("double").alias("y"), F.col(x1).cast("double").alias("a"), F.col(x2).cast("double").alias("b"))
    m = a.agg(
        F.count("*").cast("long").alias("n"),
        F.avg("y").alias("my"), F.avg("a").alias("ma"), F.avg("b").alias("mb"),
        F.var_samp("a").alias("vaa"), F.var_samp("b").alias("vbb"),
        F.covar_samp("a", "b").alias("vab"), F.covar_samp("a", "y").alias("vay"), F.covar_samp("b", "y").alias("vby"),
    )
    det = F.col("vaa") * F.col("vbb") - F.col("vab") * F.col("vab")
    ok = (F.col("n") >= min_rows) & (det > F.lit(tol) * F.col("vaa") * F.col("vbb"))
    ba = F.when(ok, (F.col("vbb") * F.col("vay") - F.col("vab") * F.col("vby")) / det)
    bb = F.when(ok, (F.col("vaa") * F.col("vby") - F.col("vab") * F.col("vay")) / det)
    coefs = m.select("n", ba.alias("ba"), bb.alias("bb"), "my", "ma", "mb")
    intercept = F.col("my") - F.col("ba") * F.col("ma") - F.col("bb") * F.col("mb")
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), intercept.alias("coefficient")),
        F.struct(F.lit(x1).alias("term"), F.col("ba").alias("coefficient")),
        F.struct(F.lit(x2).alias("term"), F.col("bb").alias("coefficient")),
    )
    return coefs.select(F.inline(terms), "n")


def standardized_least_squares(df: DataFrame, targets: Sequence[str], features: Sequence[str], tol: float = 1e-10) -> DataFrame:
    """Ordinary least squares of each target on all ``features``, in units of
    standard deviations.

    Complete rows have all targets and features non-NULL and not NaN.  One
    aggregation gathers the covariances of all columns; the equations left to
    solve are as many as there are features.  Returns ``target, feature, beta,
    std_error, r2, n``; the first three are NULL with fewer than two rows more
    than features, for a constant target, and when a feature is constant or
    follows from others.
    """
    names = list(dict.fromkeys([*targets, *features]))
    ok = complete_rows(names)
    rows = df.select(*[F.when(ok, F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(names)])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    found = rows.agg(F.count("c0"), *[F.covar_samp(f"c{i}", f"c{j}") for i, j in pairs]).first()
    n, p = found[0], len(features)
    covariance = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, found[1:]):
        covariance[i, j] = covariance[j, i] = value or 0.0
    deviation = np.sqrt(np.diag(covariance))
    own = [names.index(f) for f in features]
    results, solvable = [], n >= p + 2 and bool((deviation[own] > 0).all())
    if solvable:
        among = covariance[np.ix_(own, own)] / np.outer(deviation[own], deviation[own])
        solvable = np.linalg.eigvalsh(among)[0] > tol
    for target in targets:
        at = names.index(target)
        if solvable and deviation[at] > 0:
            inverse = np.linalg.inv(among)
            with_target = covariance[own, at] / (deviation[own] * deviation[at])
            beta = inverse @ with_target
            r2 = float(min(1.0, beta @ with_target))
            errors = np.sqrt((1 - r2) / (n - p - 1) * np.diag(inverse))
            results += [(target, f, float(b), float(e), r2, n) for f, b, e in zip(features, beta, errors)]
        else:
            results += [(target, f, None, None, None, n) for f in features]
    return df.sparkSession.createDataFrame(results, "target string, feature string, beta double, std_error double, r2 double, n long")
