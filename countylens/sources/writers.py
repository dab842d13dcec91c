"""Table writers.

Outputs are parquet tables; large facts are partitioned by a calendar column
so later readers prune whole folders.  A path that already exists is an error,
never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as parquet at ``path``, optionally partitioned.

    The rows of a partition are brought together first, so it gets a few files
    and not one from each task; adaptive execution splits large partitions.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Add the rows of ``df`` to the parquet table at ``path``, which need not exist yet."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def stored(df: DataFrame, path: str | None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` as it is or, with a ``path``, written there and read back."""
    if path is None:
        return df
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def with_month(df: DataFrame, date_col: str = "date", name: str = "month") -> DataFrame:
    """Add the first day of the calendar month of ``date_col`` as a partition column."""
    return df.withColumn(name, F.trunc(F.col(date_col), "month"))
