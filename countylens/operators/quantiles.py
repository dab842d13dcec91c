"""Approximate quantiles per group.

``percentile_approx`` keeps a mergeable summary per group (partial
aggregation), so a group holding a third of all rows still spreads its work
over every task; with the default accuracy the returned value's rank is
within n/10000 of the exact rank, and it is always an input value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def grouped_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``by..., q, value, n`` for each group and probability, over non-NULL values."""
    rows = df.filter(F.col(value).isNotNull())
    grouped = rows.groupBy(*by) if by else rows
    agg = grouped.agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, list(qs), accuracy).alias("_vals"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))
    return agg.select(*by, F.inline(zipped), "n").select(*by, "q", "value", "n")
