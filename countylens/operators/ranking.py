"""Ranks and top-k within groups of small result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` within ``by`` ordered by ``order``."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def rank_correlations(corrs: DataFrame, by: Sequence[str] = ("target",), descending: bool = False, value: str = "r", tie: str = "feature") -> DataFrame:
    """Rank correlations by signed value, NULL last, ties by feature name."""
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return rank_within(corrs, by, [v, F.col(tie).asc()])


def top_correlations(corrs: DataFrame, k: int = 5, by: Sequence[str] = ("target",), absolute: bool = False) -> DataFrame:
    """Keep the ``k`` largest coefficients per group (signed, or by absolute
    value with ``absolute=True``), NULL last, ties by feature name."""
    key = F.abs(F.col("r")) if absolute else F.col("r")
    ranked = rank_within(corrs, by, [key.desc_nulls_last(), F.col("feature").asc()])
    return ranked.filter(F.col("rank") <= k)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, salt: str,
                    buckets: int = 32, name: str = "rank") -> DataFrame:
    """Exact top ``k`` rows per group without sorting a hot group in one task.

    Rows are first ranked within (group, hash bucket of ``salt``) and only the
    ``k`` best of each bucket survive; the final ranking sees at most
    ``buckets * k`` rows per group.  The global top ``k`` is always among the
    bucket winners, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt)), F.lit(buckets))
    first = rank_within(df.withColumn("_bucket", bucket), [*by, "_bucket"], order, "_bucket_rank")
    survivors = first.filter(F.col("_bucket_rank") <= k).drop("_bucket", "_bucket_rank")
    return rank_within(survivors, by, order, name).filter(F.col(name) <= k)
