"""Data-quality reports: loader rejections and link coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from countylens.functions import digits_to_long
from countylens.plans.places import centroids, clean_counties, county_key, place_keys
from countylens.plans.shocks import shock_from_tables
from countylens.sources import schemas
from countylens.sources.loaders import (
    load_county_outcomes,
    load_labor_observations,
    load_mask_survey,
    load_sprawl_indices,
)
from countylens.sources.readers import Tables, read_text_table


def quarantine_summary(t: Tables) -> DataFrame:
    """Rows each loader rejected or could not parse, by source and reason."""
    parts = [
        load_county_outcomes(t.county_outcomes, t.state_codes).quarantine.select(F.lit("county_outcomes").alias("source"), "reason"),
        load_mask_survey(t.mask_survey).quarantine.select(F.lit("mask_survey").alias("source"), "reason"),
        load_sprawl_indices(t.sprawl_indices).quarantine.select(F.lit("sprawl_indices").alias("source"), "reason"),
        load_labor_observations(t.labor_observations).quarantine.select(F.lit("labor_observations").alias("source"), "reason"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("source", "reason").agg(F.count("*").cast("long").alias("rows"))


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(1))


def coverage(t: Tables) -> DataFrame:
    """Per state, how many cleaned counties each source reaches.

    Every source is reduced to its distinct county keys before the left
    joins, so the large case table contributes one small key set.
    """
    counties = clean_counties(t)
    keys = place_keys(counties, t.labor_areas)
    points = centroids(t.geocodes).select("county_key", "state_abbr").distinct().withColumn("_points", F.lit(1))
    rows = counties.select("county_fips", "state_abbr", county_key().alias("county_key"))
    rows = rows.join(_flag(keys.filter(F.col("area_code").isNotNull()).select("county_fips"), "_area"), "county_fips", "left")
    rows = rows.join(points, ["county_key", "state_abbr"], "left")
    rows = rows.join(_flag(shock_from_tables(t).select("county_fips"), "_shock"), "county_fips", "left")
    rows = rows.join(_flag(t.case_reports.select(F.col("fips").alias("county_fips")), "_cases"), "county_fips", "left")
    rows = rows.join(_flag(t.mask_survey.select(digits_to_long("county_fips").alias("county_fips")), "_mask"), "county_fips", "left")
    rows = rows.join(_flag(t.sprawl_indices.select(digits_to_long("county_fips").alias("county_fips")), "_sprawl"), "county_fips", "left")

    def n(flag: str) -> F.Column:
        return F.count(flag).cast("long")

    return rows.groupBy("state_abbr").agg(
        F.count("*").cast("long").alias("n_counties"),
        n("_area").alias("n_area"), n("_points").alias("n_points"), n("_shock").alias("n_shock"),
        n("_cases").alias("n_cases"), n("_mask").alias("n_mask"), n("_sprawl").alias("n_sprawl"),
    )


# Jobs: (spark, base) -> DataFrame


def ingest_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Loader rejections by source and reason."""
    return quarantine_summary(Tables(spark, base))


def unparsed_text_values(spark: SparkSession, base: str) -> DataFrame:
    """Values that don't fit their column's type, in the tables kept as text.

    Such a value is read as NULL.  Returns ``source``, ``column`` and ``rows``
    for each column that has any; tables in parquet have none.
    """
    found = spark.createDataFrame([], "source string, column string, rows long")
    for name, schema in schemas.TABLES.items():
        typed = [f for f in schema if f.dataType != StringType()]
        raw = read_text_table(spark, base, name, StructType([StructField(f.name, StringType()) for f in schema]))
        if raw is None or not typed:
            continue
        counts = [F.struct(F.lit(name).alias("source"), F.lit(f.name).alias("column"),
                           F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias("rows"))
                  for f in typed]
        found = found.union(raw.agg(F.array(*counts).alias("counts")).select(F.inline("counts")))
    return found.filter("rows > 0")


def link_coverage_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per-state reach of every source over the cleaned counties."""
    return coverage(Tables(spark, base))
