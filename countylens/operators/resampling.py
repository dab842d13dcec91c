"""Intervals of correlations, found by drawing the rows again and again.

A draw takes each row a Poisson-distributed number of times, which for more
than a few rows comes to the same as drawing as many rows at random with
replacement, but needs no row to know of another.  All draws are therefore made in
one pass, and partial sums leave a task as one row per draw.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylens.operators.correlation import complete_rows, target_correlations


def times_drawn(*keys: str) -> Column:
    """A number from the Poisson distribution around 1, always the same for the same keys."""
    share = F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))
    below = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum(((share >= b).cast("int") for b in below), F.lit(0))


def correlation_intervals(df: DataFrame, key: str, targets: Sequence[str], features: Sequence[str],
                          level: float = 0.95, draws: int = 1000) -> DataFrame:
    """Correlations over complete rows, each with the interval that holds the middle ``level`` of all draws.

    Returns ``target, feature, r, n, lower, upper``.  Draws without a defined
    correlation are left out.  With 1,000 draws, chance moves a bound by about
    2 % of the interval's width.
    """
    found = target_correlations(df, targets, features)
    rows = df.filter(complete_rows([*targets, *features])).select(key, *targets, *features)
    drawn = rows.withColumn("_draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    drawn = drawn.withColumn("_again", F.explode(F.array_repeat(F.lit(True), times_drawn(key, "_draw"))))
    tail = (1 - level) / 2
    bounds = F.percentile("r", F.array(F.lit(tail), F.lit(1 - tail)))
    spread = target_correlations(drawn, targets, features, by=["_draw"]).groupBy("target", "feature").agg(bounds.alias("_b"))

    def bound(i: int) -> Column:
        within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_b")[i]))
        return F.when(F.col("r").isNotNull() & F.col("_b").isNotNull(), within)

    return found.join(spread, ["target", "feature"], "left").select(
        "target", "feature", "r", "n", bound(0).alias("lower"), bound(1).alias("upper"))
