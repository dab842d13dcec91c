"""Where a stream keeps its tables and its progress, and how both are read.

Streams only ever append.  Most write through Spark's file sink, which takes
each micro-batch into the table once.  The others append inside
``foreachBatch``; a batch that is replayed after a stop may then add its rows
again, so readers choose one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StreamPaths:
    """The tables below ``root``, each with the progress of the stream that fills it."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def progress(self, name: str) -> str:
        return f"{self.root}/progress/{name}"


def _status(spark: SparkSession, path: str):
    """What the file system knows of ``path``; None if nothing is there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def read_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stream's table with the declared columns; no rows before any batch was written."""
    if _status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table_stream(spark: SparkSession, base: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` below ``base`` with a declared schema.

    ``<base>/<name>.parquet`` may be a folder of part files or a single file.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    status = _status(spark, path)
    if status is not None and status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def start(writer, progress: str, once: bool = True):
    """Start a stream; with ``once`` it takes what is there now and stops."""
    writer = writer.option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def append_stream(rows: DataFrame, paths: StreamPaths, name: str, partition_by: tuple[str, ...] = (), once: bool = True):
    """Append the rows of a stream to table ``name``, each micro-batch exactly once."""
    writer = rows.writeStream.format("parquet").option("path", paths.table(name)).partitionBy(*partition_by)
    return start(writer, paths.progress(name), once)
