"""Readers for the input tables.

Tables lie below one folder as ``<name>.parquet`` or as text with a header:
``<name>.csv`` (comma-separated) or ``<name>.tsv`` (tab-separated, as the labour
files are).  Every reader applies the declared schema from
:mod:`countylens.sources.schemas`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countylens.sources import schemas


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comma-separated text with a header; types come from ``schema`` or are inferred.

    A header that names other columns, or the same in another order, is an error.
    """
    reader = spark.read.option("header", True).option("enforceSchema", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | None = None, trim: bool = True) -> DataFrame:
    """Tab-separated text with a header, whatever the file extension.

    With ``trim`` the padding around every field is dropped while parsing,
    so right-aligned numbers and padded codes read cleanly.
    """
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("sep", "\t")
        .option("ignoreLeadingWhiteSpace", trim)
        .option("ignoreTrailingWhiteSpace", trim)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_text_table(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame | None:
    """Table ``name`` from its text file below ``base``; None if it has none."""
    for read, kind in ((read_csv, "csv"), (read_tsv, "tsv")):
        try:
            return read(spark, f"{base.rstrip('/')}/{name}.{kind}", schema)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
    return None


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table with its declared schema, from parquet or else from text."""
    schema = schemas.TABLES[name]
    path = f"{base.rstrip('/')}/{name}.parquet"
    try:
        if name in schemas.IMPORTED_NUMBERS:
            # The raw table holds text, an imported one numbers.
            return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema])
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        found = read_text_table(spark, base, name, schema) if _is_missing(error) else None
        if found is None:
            raise
        return found


class Tables:
    """Lazy access to every input table below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def state_codes(self) -> DataFrame:
        return self._read("state_codes")

    @cached_property
    def county_outcomes(self) -> DataFrame:
        return self._read("county_outcomes")

    @cached_property
    def geocodes(self) -> DataFrame:
        return self._read("geocodes")

    @cached_property
    def labor_areas(self) -> DataFrame:
        return self._read("labor_areas")

    @cached_property
    def labor_series(self) -> DataFrame:
        return self._read("labor_series")

    @cached_property
    def labor_observations(self) -> DataFrame:
        return self._read("labor_observations")

    @cached_property
    def case_reports(self) -> DataFrame:
        return self._read("case_reports")

    @cached_property
    def mask_survey(self) -> DataFrame:
        return self._read("mask_survey")

    @cached_property
    def sprawl_indices(self) -> DataFrame:
        return self._read("sprawl_indices")
