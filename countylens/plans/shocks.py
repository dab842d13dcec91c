"""The unemployment-shock study: counties with their indicators, coordinates,
March and April 2020 unemployment rates and the change between them, and
the analyses built on that table.

Build order: clean counties -> place keys (labour area) -> centroid (points)
-> the area's two rates.  The rate pairing reads only the two periods of one
year from the observation fact; every other input is a per-county or
per-area dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.operators.columns import exclude_columns, select_numeric
from countylens.operators.correlation import complete_rows, pearson, target_correlations
from countylens.operators.counts import conditional_counts
from countylens.operators.ranking import rank_correlations
from countylens.plans.cases import daily_counts
from countylens.plans.labor import area_rate_changes, measure_panel
from countylens.plans.places import centroids, clean_counties, county_key, place_keys
from countylens.functions import fold_case, month_start
from countylens.session import checkpointed
from countylens.sources.readers import Tables
from countylens.sources.schemas import INDICATORS
from countylens.sources.writers import stored

SHOCK_COLUMNS = [
    "county_fips", "county_name", "state", "state_abbr", "area_code", *INDICATORS,
    "latitude", "longitude", "rate_before", "rate_after", "change",
]
MOBILITY_BANDS = (("below_35", None, 35.0), ("35_to_42.5", 35.0, 42.5), ("42.5_to_50", 42.5, 50.0), ("50_plus", 50.0, None))


def shock_rows(counties: DataFrame, areas: DataFrame, series: DataFrame, observations: DataFrame, geocodes: DataFrame,
               year: int = 2020, measure: int = 3, before: str = "M03", after: str = "M04") -> DataFrame:
    """Counties with an area code, a centroid and both period rows."""
    keys = place_keys(counties, areas).filter(F.col("area_code").isNotNull()).select("county_fips", "area_code")
    points = centroids(geocodes).select("county_key", "state_abbr", "latitude", "longitude")
    rates = area_rate_changes(areas, series, observations, year, measure, before, after, area_types=("F",)).select(
        "area_code", "rate_before", "rate_after", "change"
    )
    rows = counties.withColumn("county_key", county_key()).join(keys, "county_fips")
    rows = rows.join(points, ["county_key", "state_abbr"]).join(rates, "area_code")
    return rows.select(*SHOCK_COLUMNS)


def shock_from_tables(t: Tables, **params) -> DataFrame:
    return shock_rows(clean_counties(t), t.labor_areas, t.labor_series, t.labor_observations, t.geocodes, **params)


def summary_counts(shocks: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Rows, NULL changes, complete rows and complete rows above the threshold."""
    complete = complete_rows(["change", *INDICATORS[:5]], drop_nan=False)
    return conditional_counts(shocks, {
        "n_null_change": F.col("change").isNull(),
        "n_complete": complete,
        "n_above": complete & (F.col("change") > threshold),
    }, total="n_rows")


def preview(shocks: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest county code (a distributed top-k)."""
    return shocks.orderBy("county_fips").limit(n).select(
        "county_fips", "county_name", "state_abbr", "rate_before", "rate_after", "change"
    )


def change_correlations(shocks: DataFrame) -> DataFrame:
    """Indicators ranked by correlation with the change (ascending, NULL last)."""
    corrs = target_correlations(shocks, ["change"], list(INDICATORS))
    return rank_correlations(corrs).select("feature", "r", "n", "rank")


def numeric_change_correlations(shocks: DataFrame, leave_out: Sequence[str] = ()) -> DataFrame:
    """The change against every other numeric column of the change table
    (codes, coordinates and both rates included), over rows where all of
    them are present, ranked ascending: the original study's screening of
    every numeric column.  Columns in ``leave_out`` aren't looked at."""
    cols = select_numeric(exclude_columns(shocks, ["change", *leave_out])).columns
    corrs = target_correlations(shocks, ["change"], cols)
    return rank_correlations(corrs).select("feature", "r", "n", "rank")


def by_period_correlations(shocks: DataFrame, before: str = "M03", after: str = "M04") -> DataFrame:
    """Each indicator against the rate, separately per period."""
    long = shocks.select(
        *INDICATORS,
        F.inline(F.array(
            F.struct(F.lit(before).alias("period"), F.col("rate_before").alias("rate")),
            F.struct(F.lit(after).alias("period"), F.col("rate_after").alias("rate")),
        )),
    )
    corrs = target_correlations(long, ["rate"], list(INDICATORS), by=["period"], drop_nan=False)
    return rank_correlations(corrs, by=("period",)).select("period", "feature", "r", "n", "rank")


def by_state_correlations(shocks: DataFrame, min_n: int = 3) -> DataFrame:
    """Per state, the change against each indicator; NULL below ``min_n`` rows."""
    corrs = target_correlations(shocks, ["change"], list(INDICATORS), by=["state_abbr"], min_n=min_n, drop_nan=False)
    return corrs.select("state_abbr", "feature", "r", "n")


def case_correlation(shocks: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Change against October cumulative cases and deaths, per measure.

    Each measure has its own complete rows (a NULL death count leaves the
    case pair intact); both pairs are aggregated in the same single pass.
    """
    rows = shocks.filter(F.col("change").isNotNull() & ~F.isnan("change")).select("county_fips", "change")
    joined = rows.join(snapshot.select(F.col("fips").alias("county_fips"), "cases", "deaths"), "county_fips")
    parts = []
    for measure in ("cases", "deaths"):
        ok = complete_rows([measure, "change"], drop_nan=False)
        n = F.count_if(ok)
        r = pearson(F.when(ok, F.col("change").cast("double")), F.when(ok, F.col(measure).cast("double")), n)
        parts.append(F.struct(F.lit(measure).alias("measure"), n.cast("long").alias("n"), r.alias("r")))
    return joined.agg(F.array(*parts).alias("_m")).select(F.inline("_m"))


def cases_by_class(shocks: DataFrame, reports: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Monthly new cases and deaths of counties above and at-or-below the
    threshold.  Daily counts are pre-aggregated per county and month before
    the join, so the join sees one row per county-month."""
    # One row per county, used twice (class sizes and the join): written once
    # to the shared checkpoint folder so the change table is built once.
    labels = checkpointed(shocks.filter(F.col("change").isNotNull()).select(
        F.col("county_fips").alias("fips"), F.when(F.col("change") <= threshold, 0).otherwise(1).alias("label")
    ))
    sizes = labels.groupBy("label").agg(F.count("*").cast("long").alias("counties"))
    monthly = daily_counts(reports).groupBy("fips", month_start("date").alias("month")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    joined = monthly.join(labels, "fips")
    out = joined.groupBy("label", "month").agg(
        F.count("*").cast("long").alias("reporting_counties"),
        F.sum("new_cases").cast("long").alias("new_cases"),
        F.coalesce(F.sum("new_deaths"), F.lit(0)).cast("long").alias("new_deaths"),
    )
    return out.join(sizes, "label").select("label", "month", "counties", "reporting_counties", "new_cases", "new_deaths")


def state_summary(shocks: DataFrame, areas: DataFrame, series: DataFrame, observations: DataFrame,
                  threshold: float = 10.0) -> DataFrame:
    """Per state: its counties' changes beside the change of the state's own series."""
    per_state = shocks.groupBy("state", "state_abbr").agg(
        F.count("*").cast("long").alias("counties"),
        F.count("change").cast("long").alias("with_change"),
        F.count_if(F.col("change") > threshold).cast("long").alias("above_10"),
        F.avg("change").alias("mean_change"),
        F.min("change").alias("min_change"),
        F.max("change").alias("max_change"),
    )
    state_areas = area_rate_changes(areas, series, observations, area_types=("A",))
    state_change = state_areas.groupBy(fold_case("area_text").alias("_k")).agg(
        F.min(F.struct("area_code", "change")).alias("_s")
    ).select("_k", F.col("_s.change").alias("state_change"))
    out = per_state.withColumn("_k", fold_case("state")).join(state_change, "_k", "left")
    return out.select("state", "state_abbr", "counties", "with_change", "above_10",
                      "mean_change", "min_change", "max_change", "state_change")


def mobility_band(col: str = "absolute_upward_mobility") -> F.Column:
    """Band of upward mobility using the mobility map's colour stops as edges."""
    x = F.col(col)
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
    for name, lo, hi in MOBILITY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= lo)
        if hi is not None:
            cond = cond & (x < hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def path_by_mobility_band(counties: DataFrame, areas: DataFrame, series: DataFrame, observations: DataFrame) -> DataFrame:
    """Monthly mean county unemployment rate per band of upward mobility."""
    keys = place_keys(counties, areas).filter(F.col("area_code").isNotNull()).select("county_fips", "area_code")
    banded = counties.select("county_fips", mobility_band().alias("band")).filter(F.col("band").isNotNull())
    members = banded.join(keys, "county_fips")
    panel = measure_panel(areas, series, observations, ("F",)).select("area_code", "year", "month", "rate")
    joined = members.join(panel, "area_code")
    return joined.groupBy("band", "year", "month").agg(
        F.count("rate").cast("long").alias("counties"),
        F.avg("rate").alias("mean_rate"),
    )


# Jobs: (spark, base) -> DataFrame


def shock_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Counties with indicators, coordinates, both rates and the change; ``out`` keeps the table."""
    return stored(shock_from_tables(Tables(spark, base)), out)


def shock_summary_counts(spark: SparkSession, base: str) -> DataFrame:
    """Headline counts of the change table."""
    return summary_counts(shock_from_tables(Tables(spark, base)))


def shock_preview(spark: SparkSession, base: str) -> DataFrame:
    """First twenty counties of the change table by county code."""
    return preview(shock_from_tables(Tables(spark, base)))


def shock_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Indicators ranked by correlation with the unemployment change."""
    return change_correlations(shock_from_tables(Tables(spark, base)))


def change_numeric_correlations(spark: SparkSession, base: str, leave_out: Sequence[str] = ()) -> DataFrame:
    """The change against every numeric column of the change table but those in ``leave_out``."""
    return numeric_change_correlations(shock_from_tables(Tables(spark, base)), leave_out)


def period_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Indicators against the March and the April rate."""
    return by_period_correlations(shock_from_tables(Tables(spark, base)))


def shock_correlations_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Per-state correlations of the change with each indicator."""
    return by_state_correlations(shock_from_tables(Tables(spark, base)))


def shock_case_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Change against October 2020 cumulative cases and deaths."""
    from countylens.plans.cases import month_snapshot

    t = Tables(spark, base)
    return case_correlation(shock_from_tables(t), month_snapshot(t.case_reports))


def cases_by_shock_class(spark: SparkSession, base: str) -> DataFrame:
    """Monthly new cases for counties above and below a ten-point jump."""
    t = Tables(spark, base)
    return cases_by_class(shock_from_tables(t), t.case_reports)


def state_shock_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-state change summary beside the state's own series."""
    t = Tables(spark, base)
    return state_summary(shock_from_tables(t), t.labor_areas, t.labor_series, t.labor_observations)


def unemployment_path_by_mobility_band(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean unemployment rate per mobility band."""
    t = Tables(spark, base)
    return path_by_mobility_band(clean_counties(t), t.labor_areas, t.labor_series, t.labor_observations)
