"""Pairing two periods of a long time series by conditional aggregation.

Rather than a self-join of the "before" rows to the "after" rows on every
other column, the rows of both periods are grouped once by the series key
with one ``max(when(period = p, value))`` per period.  The aggregation is
partial per task, identical repeated rows collapse for free, and there is no
join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_periods(df: DataFrame, keys: Sequence[str], period_col: str, value_col: str, before: str, after: str,
                 names: tuple[str, str] = ("value_before", "value_after")) -> DataFrame:
    """Per key with rows for both periods: ``keys..., <before name>, <after name>``.

    A key lacking either period's row is left out; a NULL value stays NULL.
    """
    p, v = F.col(period_col), F.col(value_col)
    rows = df.filter(p.isin(before, after))
    out = rows.groupBy(*keys).agg(
        F.max(p == before).alias("_has_before"),
        F.max(p == after).alias("_has_after"),
        F.max(F.when(p == before, v)).alias(names[0]),
        F.max(F.when(p == after, v)).alias(names[1]),
    )
    return out.filter(F.col("_has_before") & F.col("_has_after")).drop("_has_before", "_has_after")
