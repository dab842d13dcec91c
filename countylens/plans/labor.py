"""Monthly labour statistics: series catalogs, typed observations, panels,
period changes and audits.

Observations are long rows (series, year, period, value text) decoded
through two catalogs: series (area and measure) and areas (type and text).
Measures: 3 unemployment rate, 4 unemployed, 5 employed, 6 labour force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.functions import parse_decimal, period_change, strip_ws
from countylens.operators.periods import pair_periods
from countylens.operators.quantiles import grouped_quantiles
from countylens.sources.loaders import clean_table, parse_observations
from countylens.sources.loaders import load_labor_observations as _load_observations
from countylens.sources.readers import Tables
from countylens.sources.writers import stored

MEASURES = {3: "rate", 4: "unemployed", 5: "employed", 6: "labor_force"}
MONTHLY = "^M(0[1-9]|1[0-2])$"


def area_catalog(areas: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """``area_code, area_type_code, area_text`` (trimmed), one row per area."""
    rows = areas if types is None else areas.filter(F.col("area_type_code").isin(*types))
    rows = rows.select("area_code", "area_type_code", strip_ws("area_text").alias("area_text"))
    return rows.dropDuplicates(["area_code"])


def series_of_areas(areas: DataFrame, series: DataFrame, area_type: str = "F") -> DataFrame:
    """Series belonging to areas of one type, with area text and measure."""
    catalog = area_catalog(areas, [area_type]).select("area_code", "area_text")
    return series.select("series_id", "area_code", "measure_code").join(catalog, "area_code").select(
        "series_id", "area_code", "area_text", "measure_code"
    )


def area_rate_changes(areas: DataFrame, series: DataFrame, observations: DataFrame, year: int = 2020,
                      measure: int = 3, before: str = "M03", after: str = "M04",
                      area_types: Sequence[str] | None = None) -> DataFrame:
    """Per area: the measure in two periods of a year and the change.

    ``area_code, area_type_code, area_text, rate_before, rate_after, change``.
    The year and period filters reach the observation scan.
    """
    obs = observations.filter((F.col("year") == year) & F.col("period").isin(before, after)).select(
        "series_id", "period", parse_decimal("value").alias("value")
    )
    pairs = pair_periods(obs, ["series_id"], "period", "value", before, after, ("rate_before", "rate_after"))
    measure_series = series.filter(F.col("measure_code") == measure).select("series_id", "area_code")
    catalog = area_catalog(areas, area_types)
    out = pairs.join(measure_series, "series_id").join(catalog, "area_code")
    return out.select(
        "area_code", "area_type_code", "area_text", "rate_before", "rate_after",
        period_change("rate_before", "rate_after").alias("change"),
    )


def measure_panel(areas: DataFrame, series: DataFrame, observations: DataFrame, area_types: Sequence[str] = ("F",),
                  years: Sequence[int] | None = None, measures: Sequence[int] = (3, 4, 5, 6)) -> DataFrame:
    """Monthly panel: one row per (area, year, month) with any observation row.

    The four measures are pivoted by conditional aggregation in one grouping
    (repeated identical rows collapse inside ``max``).  ``has_rate`` says
    whether the rate series had a row that month, even a missing value.

    The grouping key is only ``area_code, year, month``; area type and text
    are attached from the catalog afterwards.  So the shuffle carries no
    text, and a caller that splits the panel by area type gets one shared
    aggregation (the type filter lands on the catalog join, not below the
    grouping), i.e. one scan and one shuffle of the observations.
    """
    catalog = area_catalog(areas, area_types)
    cat_series = series.filter(F.col("measure_code").isin(*measures)).select("series_id", "area_code", "measure_code").join(
        catalog.select("area_code"), "area_code", "left_semi"
    )
    obs = observations.filter(F.col("period").rlike(MONTHLY))
    if years is not None:
        obs = obs.filter(F.col("year").isin(*years))
    obs = obs.select("series_id", "year", F.substring("period", 2, 2).cast("int").alias("month"), parse_decimal("value").alias("value"))
    joined = obs.join(cat_series, "series_id")
    m = F.col("measure_code")
    aggs = [F.max(F.when(m == code, F.col("value"))).alias(MEASURES[code]) for code in (3, 4, 5, 6)]
    out = joined.groupBy("area_code", "year", "month").agg(*aggs, F.max(m == 3).alias("has_rate"))
    return out.join(catalog, "area_code").select(
        "area_code", "area_type_code", "area_text", "year", "month", *MEASURES.values(), "has_rate"
    )


def unemployment_panel(areas: DataFrame, series: DataFrame, observations: DataFrame) -> DataFrame:
    """County panel ``area_code, year, month, rate, unemployed, employed, labor_force``."""
    return measure_panel(areas, series, observations, ("F",)).select(
        "area_code", "year", "month", "rate", "unemployed", "employed", "labor_force"
    )


def state_rollup(areas: DataFrame, series: DataFrame, observations: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Published state rate beside the rate recomputed from county counts.

    A county belongs to the state whose abbreviation follows the last comma
    of its area text; the state area is the type-A area named like the state.
    County and state rows of the panel feed one grouping by state and month
    (conditional aggregates), so the observations are scanned and shuffled
    once and every partial aggregate combines before the shuffle.
    """
    panel = measure_panel(areas, series, observations, ("F", "A"))
    is_state = F.col("area_type_code") == "A"
    states = state_codes.select(F.col("state_name").alias("_state_name"), F.col("state_abbr").alias("_state_abbr"))
    rows = panel.join(states, (F.col("area_text") == F.col("_state_name")) & is_state, "left")
    key = F.when(is_state, F.col("_state_abbr")).otherwise(strip_ws(F.substring_index("area_text", ",", -1)))
    published = is_state & F.col("has_rate") & F.col("_state_abbr").isNotNull()
    counted = (
        (F.col("area_type_code") == "F") & F.col("unemployed").isNotNull() & F.col("labor_force").isNotNull()
    )
    out = rows.groupBy(key.alias("state_abbr"), "year", "month").agg(
        F.count_if(published).alias("_n_state"),
        F.max(F.when(published, F.col("rate"))).alias("published_rate"),
        F.count_if(counted).cast("long").alias("n_counties"),
        F.sum(F.when(counted, F.col("unemployed"))).alias("_unemployed"),
        F.sum(F.when(counted, F.col("labor_force"))).alias("_labor_force"),
    )
    return out.filter(F.col("_n_state") > 0).select(
        "state_abbr", "year", "month", "published_rate",
        F.try_divide(F.lit(100.0) * F.col("_unemployed"), F.col("_labor_force")).alias("county_rate"),
        "n_counties",
    )


def rate_deltas(series: DataFrame, observations: DataFrame, measure: int = 3) -> DataFrame:
    """Month-over-month change of every series of a measure.

    Copies collapse in a partial aggregation before the shuffle; the lag
    window then sees one row per series and month.  The previous value
    counts only when it is the preceding calendar month.
    """
    ids = series.filter(F.col("measure_code") == measure).select("series_id")
    obs = observations.filter(F.col("period").rlike(MONTHLY)).join(ids, "series_id", "left_semi")
    obs = obs.dropDuplicates(["series_id", "year", "period"])
    rows = obs.select("series_id", "year", F.substring("period", 2, 2).cast("int").alias("month"), parse_decimal("value").alias("value"))
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("series_id").orderBy(idx)
    prev_idx, prev_val = F.lag(idx).over(w), F.lag("value").over(w)
    delta = F.when(prev_idx == idx - 1, F.round(F.col("value") - prev_val, 6))
    return rows.select("series_id", "year", "month", "value", delta.alias("delta"))


def peak_months(areas: DataFrame, series: DataFrame, observations: DataFrame, year: int = 2020) -> DataFrame:
    """Per county area, the month of ``year`` with the highest rate (earliest on ties)."""
    panel = measure_panel(areas, series, observations, ("F",), years=[year], measures=(3,))
    rated = panel.filter(F.col("rate").isNotNull())
    out = rated.groupBy("area_code").agg(
        F.max(F.struct(F.col("rate"), (-F.col("month")).alias("neg_month"))).alias("_peak"),
        F.count("*").cast("long").alias("n_months"),
    )
    return out.select("area_code", (-F.col("_peak.neg_month")).cast("int").alias("peak_month"),
                      F.col("_peak.rate").alias("peak_rate"), "n_months")


def missing_values(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Missing and preliminary values per year and measure."""
    typed = parse_observations(observations)
    joined = typed.join(series.select("series_id", "measure_code"), "series_id")
    return joined.groupBy("year", "measure_code").agg(
        F.count("*").cast("long").alias("n_obs"),
        F.count_if(F.col("value").isNull()).cast("long").alias("n_missing"),
        F.count_if(F.col("preliminary")).cast("long").alias("n_preliminary"),
    )


def change_deciles(changes: DataFrame) -> DataFrame:
    """Approximate deciles of the county changes."""
    rows = changes.filter((F.col("area_type_code") == "F") & F.col("change").isNotNull())
    out = grouped_quantiles(rows, "change", [round(0.1 * i, 1) for i in range(1, 10)])
    return out.select("q", "value")


# Jobs: (spark, base) -> DataFrame


def load_labor_observations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed labour observations, one row per series and period; ``out`` keeps them by year."""
    return clean_table(_load_observations(Tables(spark, base).labor_observations), out, ("year",))


def area_series(spark: SparkSession, base: str, area_type: str = "F") -> DataFrame:
    """Series of the areas of one type."""
    t = Tables(spark, base)
    return series_of_areas(t.labor_areas, t.labor_series, area_type)


def area_shock_changes(spark: SparkSession, base: str) -> DataFrame:
    """March-to-April 2020 unemployment-rate change of every area."""
    t = Tables(spark, base)
    return area_rate_changes(t.labor_areas, t.labor_series, t.labor_observations)


def county_unemployment_panel(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Monthly county panel of rate, unemployed, employed and labour force; ``out`` keeps it by year."""
    t = Tables(spark, base)
    return stored(unemployment_panel(t.labor_areas, t.labor_series, t.labor_observations), out, ("year",))


def state_unemployment_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Published versus recomputed state unemployment rate."""
    t = Tables(spark, base)
    return state_rollup(t.labor_areas, t.labor_series, t.labor_observations, t.state_codes)


def monthly_rate_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change of every unemployment-rate series."""
    t = Tables(spark, base)
    return rate_deltas(t.labor_series, t.labor_observations)


def unemployment_peak_month(spark: SparkSession, base: str, year: int = 2020) -> DataFrame:
    """Peak unemployment month of each county area."""
    t = Tables(spark, base)
    return peak_months(t.labor_areas, t.labor_series, t.labor_observations, year)


def labor_missing_value_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing and preliminary labour values by year and measure."""
    t = Tables(spark, base)
    return missing_values(t.labor_series, t.labor_observations)


def county_change_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of the county unemployment change."""
    t = Tables(spark, base)
    return change_deciles(area_rate_changes(t.labor_areas, t.labor_series, t.labor_observations))
