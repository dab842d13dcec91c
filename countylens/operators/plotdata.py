"""Plot-ready tables: points, classes and colours any plotting tool can read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.functions.colors import MOBILITY_STOPS, color_scale


def clip_viewport(df: DataFrame, x: str, y: str, x_min: float | None = None, y_min: float | None = None,
                  x_max: float | None = None, y_max: float | None = None) -> DataFrame:
    """Keep located points inside the axes limits (metrics are unaffected)."""
    cond = F.col(x).isNotNull() & F.col(y).isNotNull()
    for c, lo, hi in ((x, x_min, x_max), (y, y_min, y_max)):
        if lo is not None:
            cond = cond & (F.col(c) >= lo)
        if hi is not None:
            cond = cond & (F.col(c) <= hi)
    return df.filter(cond)


def _lookup(col: str, table: Mapping[int, str]):
    expr = None
    for key, val in table.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == key, F.lit(val))
    return expr


def prediction_map(df: DataFrame, key: str, x: str, y: str, label: str, prediction: str,
                   legend: Mapping[int, str], colors: Mapping[int, str]) -> DataFrame:
    """Two panels per point: ``actual`` (the label) and ``predicted``."""
    panels = F.array(
        F.struct(F.lit("actual").alias("panel"), F.col(label).cast("int").alias("class")),
        F.struct(F.lit("predicted").alias("panel"), F.col(prediction).cast("int").alias("class")),
    )
    out = df.select(key, x, y, F.inline(panels))
    return out.select("panel", key, x, y, "class", _lookup("class", legend).alias("legend"), _lookup("class", colors).alias("color"))


def indicator_map(df: DataFrame, key: str, x: str, y: str, value: str,
                  stops: Sequence[tuple[float, tuple[int, int, int]]] = MOBILITY_STOPS) -> DataFrame:
    """Points coloured by a value through ordered colour stops."""
    return df.select(key, x, y, F.col(value).alias("value"), color_scale(value, stops).alias("color"))


def cluster_scatter(df: DataFrame, value: str, cluster: str, legend: Mapping[int, str], colors: Mapping[int, str]) -> DataFrame:
    """Counts per (value, cluster) with legend text and colour."""
    counts = df.groupBy(value, cluster).agg(F.count("*").cast("long").alias("n"))
    return counts.select(value, cluster, _lookup(cluster, legend).alias("legend"), _lookup(cluster, colors).alias("color"), "n")
