"""Streaming ingest of labour observations into the typed table.

Each micro-batch is parsed and appended, but for keys that the table already
holds.  They are looked up in the years that the batch touches, so the stream
itself keeps no state that grows, and a batch that is replayed adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.session import fresh_dir
from countylens.sources.loaders import parse_observations
from countylens.sources.schemas import LABOR_OBSERVATIONS
from countylens.sources.writers import append_table
from countylens.streaming.files import StreamPaths, read_rows, read_table_stream, start

KEY = ["series_id", "year", "period"]
TYPED_SCHEMA = ("series_id string, year int, period string, month int, value double, footnote_codes string, "
                "preliminary boolean")


def add_observations(raw: DataFrame, path: str) -> None:
    """Parse raw observations and append those whose key the table at ``path`` lacks."""
    typed = parse_observations(raw).persist()
    years = [r[0] for r in typed.select("year").distinct().collect()]  # bounded by the calendar
    held = read_rows(raw.sparkSession, path, TYPED_SCHEMA).filter(F.col("year").isin(years))
    append_table(typed.join(held, KEY, "left_anti"), path, ("year",))
    typed.unpersist()


def keep_observations(stream: DataFrame, paths: StreamPaths, once: bool = True):
    """Append each new (series_id, year, period) once to ``observations``."""

    def each(batch: DataFrame, _batch_id: int) -> None:
        add_observations(batch, paths.table("observations"))

    return start(stream.writeStream.foreachBatch(each), paths.progress("observations"), once)


def stream_labor_observation_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed observations ingested from the observation stream."""
    paths = StreamPaths(fresh_dir(spark, "stream_labor_observation_ingest"))
    keep_observations(read_table_stream(spark, base, "labor_observations", LABOR_OBSERVATIONS), paths)
    return read_rows(spark, paths.table("observations"), TYPED_SCHEMA)
