"""Counts of rows meeting several predicates, in one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column], total: str | None = "n",
                       by: Sequence[str] = ()) -> DataFrame:
    """Rows (as ``total``) and rows meeting each named predicate, per ``by``.

    Every count is a partial aggregate in the same pass, so a global count is
    one shuffle of one row per task.  A predicate that is NULL for a row does
    not count that row.
    """
    exprs = [F.count("*").cast("long").alias(total)] if total else []
    exprs += [F.count_if(cond).cast("long").alias(name) for name, cond in conditions.items()]
    return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)
