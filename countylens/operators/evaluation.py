"""Scoring of predictions and cluster assignments.

Counts are computed by Spark aggregations.  Matching cluster ids to classes
needs only the k x k contingency table (at most a few dozen numbers), which
is the only thing brought to the driver; the chosen mapping is applied back
as a Spark map expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, correct, accuracy`` (unweighted); accuracy NULL when n is 0."""
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(
        F.count("*").cast("long").alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).cast("long").alias("correct"),
    )
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def weighted_accuracy(df: DataFrame, label: str, prediction: str, weight: str) -> DataFrame:
    """Weighted share of correct rows: ``total_weight, correct_weight, accuracy``."""
    out = df.agg(
        F.sum(weight).alias("total_weight"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col(weight)).otherwise(0.0)).alias("correct_weight"),
    )
    return out.withColumn("accuracy", F.try_divide(F.col("correct_weight"), F.col("total_weight")))


def class_recall(df: DataFrame, label: str, predicted_class: str | Column) -> DataFrame:
    """Per label present: ``label, n, correct, recall``."""
    pred = F.col(predicted_class) if isinstance(predicted_class, str) else predicted_class
    out = df.groupBy(F.col(label).alias(label)).agg(
        F.count("*").cast("long").alias("n"),
        F.count_if(F.col(label) == pred).cast("long").alias("correct"),
    )
    return out.withColumn("recall", F.try_divide(F.col("correct").cast("double"), F.col("n")))


def contingency(df: DataFrame, label: str, cluster: str) -> dict[tuple[int, int], int]:
    """Counts per (cluster, label) pair; a table of at most k x k entries."""
    rows = df.groupBy(cluster, label).count().collect()
    return {(int(r[cluster]), int(r[label])): int(r["count"]) for r in rows if r[cluster] is not None and r[label] is not None}


def best_matching(counts: Mapping[tuple[int, int], int], k: int) -> dict[int, int]:
    """One-to-one map cluster -> class maximising matched rows.

    Ties prefer the mapping that keeps the most ids unchanged, then the
    lexicographically smallest, so cluster 0 keeps class 0 on a tie.
    """
    best_key, best_map = None, None
    for perm in permutations(range(k)):
        matched = sum(counts.get((c, perm[c]), 0) for c in range(k))
        fixed = sum(1 for c in range(k) if perm[c] == c)
        key = (matched, fixed, tuple(-p for p in perm))
        if best_key is None or key > best_key:
            best_key, best_map = key, {c: perm[c] for c in range(k)}
    return best_map or {}


def mapped(cluster: str, mapping: Mapping[int, int]) -> Column:
    """The class matched to each cluster id, as a Spark map lookup."""
    if not mapping:
        return F.lit(None).cast("int")
    pairs = [x for c, lab in sorted(mapping.items()) for x in (F.lit(int(c)), F.lit(int(lab)))]
    return F.element_at(F.create_map(*pairs), F.col(cluster))


def aligned_clusters(df: DataFrame, label: str, cluster: str, k: int, name: str = "matched_class") -> DataFrame:
    """Add the class matched to each row's cluster by :func:`best_matching`."""
    mapping = best_matching(contingency(df, label, cluster), k)
    return df.withColumn(name, mapped(cluster, mapping))


def cluster_agreement(df: DataFrame, label: str, cluster: str, k: int = 2) -> DataFrame:
    """``method, n, correct, agreement`` for ``aligned`` (ids matched to
    classes first) and ``raw`` (cluster id compared with the class)."""
    matched = aligned_clusters(df, label, cluster, k)
    out = matched.agg(
        F.count("*").cast("long").alias("n"),
        F.count_if(F.col("matched_class") == F.col(label)).cast("long").alias("aligned"),
        F.count_if(F.col(cluster) == F.col(label)).cast("long").alias("raw"),
    )
    rows = out.select(
        "n",
        F.inline(
            F.array(
                F.struct(F.lit("aligned").alias("method"), F.col("aligned").alias("correct")),
                F.struct(F.lit("raw").alias("method"), F.col("raw").alias("correct")),
            )
        ),
    )
    return rows.select("method", "n", "correct", F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("agreement"))
