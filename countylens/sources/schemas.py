"""Declared schemas for every input table.

Reading with a declared schema skips inference (one pass less over each
file), keeps codes with leading zeros as text and keeps a malformed value from
changing the type of its column: it is read as NULL.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


STATE_CODES = _schema(("state_name", StringType()), ("state_abbr", StringType()))

INDICATORS = (
    "absolute_upward_mobility",
    "interquartile_income_range",
    "child_income_p25",
    "median_parent_income",
    "share_p25_p75",
    "incarceration_rate",
    "gini",
    "kids_below_median",
)

COUNTY_OUTCOMES = _schema(
    ("county_fips", LongType()),
    ("county_name", StringType()),
    ("state", StringType()),
    ("state_fips", IntegerType()),
    ("county", IntegerType()),
    *[(name, DoubleType()) for name in INDICATORS],
)

GEOCODES = _schema(
    ("zip", StringType()),
    ("primary_city", StringType()),
    ("county", StringType()),
    ("state", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

LABOR_AREAS = _schema(
    ("area_type_code", StringType()),
    ("area_code", StringType()),
    ("area_text", StringType()),
    ("display_level", IntegerType()),
    ("selectable", StringType()),
    ("sort_sequence", LongType()),
)

LABOR_SERIES = _schema(
    ("series_id", StringType()),
    ("area_type_code", StringType()),
    ("area_code", StringType()),
    ("measure_code", IntegerType()),
    ("seasonal", StringType()),
    ("srd_code", StringType()),
    ("series_title", StringType()),
    ("footnote_codes", StringType()),
    ("begin_year", IntegerType()),
    ("begin_period", StringType()),
    ("end_year", IntegerType()),
    ("end_period", StringType()),
)

LABOR_OBSERVATIONS = _schema(
    ("series_id", StringType()),
    ("year", IntegerType()),
    ("period", StringType()),
    ("value", StringType()),
    ("footnote_codes", StringType()),
)

CASE_REPORTS = _schema(
    ("date", DateType()),
    ("county", StringType()),
    ("state", StringType()),
    ("fips", LongType()),
    ("cases", LongType()),
    ("deaths", LongType()),
    ("reported_at", TimestampType()),
)

MASK_SHARES = ("never", "rarely", "sometimes", "frequently", "always")

MASK_SURVEY = _schema(("county_fips", StringType()), *[(name, DoubleType()) for name in MASK_SHARES])

SPRAWL_INDICES = _schema(
    ("county_fips", StringType()),
    ("density_factor", DoubleType()),
    ("mix_factor", DoubleType()),
    ("centering_factor", DoubleType()),
    ("street_factor", DoubleType()),
    ("composite_index_2010", StringType()),
    ("population_2010", LongType()),
)

COUNTY_POPULATION = _schema(("county_fips", LongType()), ("year", IntegerType()), ("population", LongType()))

TABLES = {
    "state_codes": STATE_CODES,
    "county_outcomes": COUNTY_OUTCOMES,
    "geocodes": GEOCODES,
    "labor_areas": LABOR_AREAS,
    "labor_series": LABOR_SERIES,
    "labor_observations": LABOR_OBSERVATIONS,
    "case_reports": CASE_REPORTS,
    "mask_survey": MASK_SURVEY,
    "sprawl_indices": SPRAWL_INDICES,
    "county_population": COUNTY_POPULATION,
}


#: Columns that the import of text files reads as numbers, though the raw tables keep them as text.
IMPORTED_NUMBERS = {"labor_observations": ("value",)}


def imported(name: str) -> StructType:
    """The schema of table ``name`` as the import of text files writes it."""
    numbers = IMPORTED_NUMBERS.get(name, ())
    return StructType([StructField(f.name, DoubleType() if f.name in numbers else f.dataType) for f in TABLES[name]])
