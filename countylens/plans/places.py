"""Linking counties to labour areas, geocode points and region codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions import fold_case, place_key, region_code, strip_ws
from countylens.operators.similar_names import most_similar_names
from countylens.sources.loaders import clean_table
from countylens.sources.loaders import load_county_outcomes as _load_counties
from countylens.sources.readers import Tables


def clean_counties(t: Tables) -> DataFrame:
    """Cleaned county indicators with canonical state name and abbreviation."""
    return _load_counties(t.county_outcomes, t.state_codes).clean


def centroids(geocodes: DataFrame) -> DataFrame:
    """One coordinate pair per (folded county name, state): the mean of the
    located points; point counts include repeats and unlocated rows."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    rows = geocodes.filter(F.col("county").isNotNull()).select(
        fold_case(strip_ws("county")).alias("county_key"), F.col("state").alias("state_abbr"),
        "latitude", "longitude", located.alias("_located"),
    )
    return rows.groupBy("county_key", "state_abbr").agg(
        F.count("*").cast("long").alias("n_points"),
        F.count_if("_located").cast("long").alias("n_located"),
        F.avg(F.when(F.col("_located"), F.col("latitude"))).alias("latitude"),
        F.avg(F.when(F.col("_located"), F.col("longitude"))).alias("longitude"),
    )


def county_key(name_col: str = "county_name") -> F.Column:
    """The folded, trimmed county name used to find a county's points."""
    return fold_case(strip_ws(name_col))


def place_keys(counties: DataFrame, areas: DataFrame) -> DataFrame:
    """Each named county's labour-area place key and its county area code.

    Area text is matched ignoring case and surrounding white space; if
    several areas match, the smallest code wins; unmatched counties keep a
    NULL code.
    """
    named = counties.filter(F.col("county_name").isNotNull()).select(
        "county_fips", place_key("county_name", "state_abbr").alias("place_key")
    ).withColumn("_k", fold_case("place_key"))
    area_keys = areas.filter(F.col("area_type_code") == "F").select(
        fold_case(strip_ws("area_text")).alias("_k"), "area_code"
    ).groupBy("_k").agg(F.min("area_code").alias("area_code"))
    return named.join(area_keys, "_k", "left").select("county_fips", "place_key", "area_code")


def unmatched(counties: DataFrame, keys: DataFrame, points: DataFrame) -> DataFrame:
    """Counties with no name, no labour area or no geocode point, by reason."""
    point_keys = points.select("county_key", "state_abbr").distinct().withColumn("_has_points", F.lit(True))
    rows = counties.select("county_fips", "county_name", "state_abbr", county_key().alias("county_key"))
    rows = rows.join(keys, "county_fips", "left").join(point_keys, ["county_key", "state_abbr"], "left")
    no_name = F.col("county_name").isNull()
    reasons = F.array(
        F.when(no_name, F.lit("no_name")),
        F.when(~no_name & F.col("area_code").isNull(), F.lit("no_area")),
        F.when(~no_name & F.col("_has_points").isNull(), F.lit("no_points")),
    )
    out = rows.select("county_fips", "state_abbr", "place_key", F.explode(reasons).alias("reason"))
    return out.filter(F.col("reason").isNotNull()).select("county_fips", "reason", "state_abbr", "place_key")


def suggested_areas(names: DataFrame, areas: DataFrame) -> DataFrame:
    """Up to three labour areas of the same state for each county name that may be misspelt.

    ``names`` holds ``county_fips``, ``name`` and ``state_abbr``.  An area is
    known by its text without the state and a final "County" or "Parish".
    """
    text = strip_ws("area_text")
    named = areas.filter((F.col("area_type_code") == "F") & text.contains(", ")).groupBy("area_code").agg(F.min(text).alias("text"))
    candidates = named.select(
        "area_code", fold_case(F.regexp_extract("text", r"(?s), ((?:(?!, ).)*)$", 1)).alias("_state"),
        F.regexp_replace("text", r"(?is)( County| Parish)?, (?:(?!, ).)*$", "").alias("name"))
    wanted = names.select("county_fips", "name", fold_case("state_abbr").alias("_state"))
    found = most_similar_names(wanted, candidates, "county_fips", "area_code", ["_state"])
    return found.join(names.select("county_fips", "name"), "county_fips").select(
        "county_fips", "rank", "name", "area_code", "similarity")


def region_codes(outcomes: DataFrame) -> DataFrame:
    """Five-digit region code text per county."""
    rows = outcomes.dropDuplicates(["county_fips"])
    return rows.select("county_fips", region_code("state_fips", "county").alias("region_code"))


def zip_counts(geocodes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct postal codes per state."""
    return geocodes.groupBy("state").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.approx_count_distinct("zip", rsd).cast("long").alias("n_zip"),
    )


# Jobs: (spark, base) -> DataFrame


def load_county_outcomes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cleaned county indicator table; ``out`` keeps it and the rejected rows."""
    t = Tables(spark, base)
    return clean_table(_load_counties(t.county_outcomes, t.state_codes), out)


def county_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Mean located geocode point per county name and state."""
    return centroids(Tables(spark, base).geocodes)


def county_place_keys(spark: SparkSession, base: str) -> DataFrame:
    """Place key and county area code of each named county."""
    t = Tables(spark, base)
    return place_keys(clean_counties(t), t.labor_areas)


def unmatched_places(spark: SparkSession, base: str) -> DataFrame:
    """Counties whose place key finds no area or no point."""
    t = Tables(spark, base)
    counties = clean_counties(t)
    return unmatched(counties, place_keys(counties, t.labor_areas), centroids(t.geocodes))


def unmatched_place_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Areas that the counties without a labour area may mean."""
    t = Tables(spark, base)
    counties = clean_counties(t)
    lost = place_keys(counties, t.labor_areas).filter(F.col("area_code").isNull()).select("county_fips")
    names = counties.join(lost, "county_fips", "left_semi").withColumnRenamed("county_name", "name")
    return suggested_areas(names, t.labor_areas)


def region_code_keys(spark: SparkSession, base: str) -> DataFrame:
    """Region code text per county."""
    return region_codes(Tables(spark, base).county_outcomes)


def approx_zip_counts(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct postal codes per state."""
    return zip_counts(Tables(spark, base).geocodes)
