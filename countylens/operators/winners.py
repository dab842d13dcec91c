"""One winning row per key, chosen by an ordering, as one aggregation.

``max(struct(order..., payload...))`` keeps the row with the largest
ordering tuple; struct comparison orders NULL lowest.  The aggregate is
partial (map-side combined), so hot keys never gather all their rows in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winner_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool = True) -> DataFrame:
    """Keep, per ``keys``, the row with the largest (or smallest) ``order``
    tuple; remaining columns ride along.  Column order is preserved."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    pick = F.max if largest else F.min
    best = pick(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + payload]).select(*df.columns)
