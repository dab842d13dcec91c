"""Connected components of a graph given as a table of links.

The method alternates two star steps, each of which points neighbours at the
smallest node they know; the links end as one star around the smallest node
of each component.  Links live in Spark throughout: the Spark driver only
sees one checksum per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.session import checkpointed


def _point_to_smallest(links: DataFrame, by: str, other: str, with_self: bool) -> DataFrame:
    """Link each ``other`` of a node ``by`` to the smallest node around it."""
    least = links.groupBy(by).agg(F.min(other).alias("least"))
    least = least.select(by, F.least(by, "least").alias("least"))
    out = links.join(least, by).select(F.col(other).alias("a"), F.col("least").alias("b"))
    if with_self:
        out = out.union(least.select(F.col(by).alias("a"), F.col("least").alias("b")))
    return out.filter("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for linked nodes.

    ``links`` has the columns ``a`` and ``b`` in either order; repeated links,
    links to oneself and null ends change nothing.  Roots themselves and nodes
    without links are left out.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a <> b").distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: neighbours above a node move to its smallest neighbour.
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, F.col("a") == F.col("n")).select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        links = checkpointed(_point_to_smallest(large, "a", "b", with_self=True))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
