"""Exact 1-based positions in a global order, without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned and sorted by the ordering, tagged with
(partition, offset-in-partition) ids, and each partition's start is the sum
of the sizes of the partitions before it; only that list of partition sizes
(one row per partition) is combined in one place and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countylens.session import checkpointed

_LOCAL_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                         total: str | None = None) -> DataFrame:
    """Add the exact 1-based position of each row under ``order``, and with
    ``total`` the row count of the whole input as another column.

    ``order`` must be a total order (end it with a key).  The tagged rows are
    checkpointed so ids stay identical if a task is recomputed.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = checkpointed(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).cast("long").alias("_total"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
    if total:
        out = out.withColumnRenamed("_total", total)
    return out.drop("_rid", "_part", "_local", "_offset", "_total")
