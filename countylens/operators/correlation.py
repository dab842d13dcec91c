"""Pearson correlations over complete rows, computed in one aggregation.

Instead of building a full p x p matrix and reading one column of it, each
requested (target, feature) pair becomes three aggregate expressions
(``covar_samp`` and two ``stddev_samp``) over columns masked to the complete
rows.  All pairs are computed in a single pass with map-side partial
aggregation, grouped or global, and the result is reshaped to long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _valid(c: str, drop_nan: bool) -> Column:
    col = F.col(c)
    ok = col.isNotNull()
    return (ok & ~F.isnan(col.cast("double"))) if drop_nan else ok


def complete_rows(columns: Sequence[str], drop_nan: bool = True) -> Column:
    """True where every listed column is non-NULL (and not NaN)."""
    cond = F.lit(True)
    for c in dict.fromkeys(columns):
        cond = cond & _valid(c, drop_nan)
    return cond


def pearson(x: Column, y: Column, n: Column, min_n: int = 2) -> Column:
    """Sample Pearson correlation; NULL when ``n < min_n`` or a variance is
    zero (never NaN, never a division error under ANSI mode)."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when((n >= min_n) & ~F.isnan(r), r)


def target_correlations(
    df: DataFrame,
    targets: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
    complete: Sequence[str] | None = None,
    min_n: int = 2,
    drop_nan: bool = True,
) -> DataFrame:
    """Correlate every target with every feature over complete rows.

    Complete rows have all of ``complete`` (default: targets and features)
    non-NULL.  Returns ``by..., target, feature, r, n`` with one row per
    group, target and feature; ``n`` is the number of complete rows.
    """
    complete = list(targets) + list(features) if complete is None else list(complete)
    ok = complete_rows(complete, drop_nan)
    names = list(dict.fromkeys(list(targets) + list(features)))
    masked = df.select(
        *by,
        ok.alias("_complete"),
        *[F.when(ok, F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(names)],
    )
    index = {c: i for i, c in enumerate(names)}
    n = F.count_if(F.col("_complete"))
    pairs = []
    for t in targets:
        for f in features:
            # Order each pair canonically so (a, b) and (b, a) share one
            # covariance aggregate; Spark de-duplicates identical aggregates.
            lo, hi = sorted((index[t], index[f]))
            r = pearson(F.col(f"_m{lo}"), F.col(f"_m{hi}"), n, min_n)
            pairs.append(F.struct(F.lit(t).alias("target"), F.lit(f).alias("feature"), r.alias("r")))
    grouped = masked.groupBy(*by) if by else masked
    agg = grouped.agg(n.cast("long").alias("n"), F.array(*pairs).alias("_pairs"))
    return agg.select(*by, F.inline("_pairs"), "n").select(*by, "target", "feature", "r", "n")


def correlation_matrix(df: DataFrame, cols: Sequence[str], drop_nan: bool = True) -> DataFrame:
    """Long-form Pearson matrix ``col_a, col_b, r, n`` over complete rows,
    including each column with itself."""
    out = target_correlations(df, cols, cols, complete=cols, drop_nan=drop_nan)
    return out.select(F.col("target").alias("col_a"), F.col("feature").alias("col_b"), "r", "n")
