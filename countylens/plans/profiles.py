"""County profiles and correlations of indicators with cases, mask use and sprawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.functions import month_start, week_start
from countylens.operators.correlation import correlation_matrix, target_correlations
from countylens.operators.positions import with_global_position
from countylens.operators.quantiles import grouped_quantiles
from countylens.operators.ranking import rank_correlations, top_correlations
from countylens.plans.cases import current_with_place, daily_counts, month_snapshot
from countylens.plans.places import clean_counties
from countylens.plans.shocks import shock_from_tables
from countylens.sources.loaders import clean_table
from countylens.sources.loaders import load_mask_survey as _load_mask
from countylens.sources.loaders import load_sprawl_indices as _load_sprawl
from countylens.sources.readers import Tables
from countylens.sources.schemas import INDICATORS, MASK_SHARES
from countylens.sources.writers import stored

MASK_FEATURES = (*MASK_SHARES, "mask_score")


def _snapshot_keyed(reports: DataFrame, month: str = "2020-10") -> DataFrame:
    return month_snapshot(reports, month).withColumnRenamed("fips", "county_fips")


def profile(counties: DataFrame, shocks: DataFrame, snapshot: DataFrame, mask: DataFrame, sprawl: DataFrame) -> DataFrame:
    """One wide row per cleaned county; every other source is a left join on
    the county code, each side holding at most one row per county."""
    rows = counties.join(
        shocks.select("county_fips", "rate_before", "rate_after", "change", "latitude", "longitude"), "county_fips", "left"
    )
    rows = rows.join(snapshot.select("county_fips", F.col("date").alias("oct_date"), F.col("cases").alias("oct_cases"),
                                     F.col("deaths").alias("oct_deaths")), "county_fips", "left")
    rows = rows.join(mask.select("county_fips", "mask_score"), "county_fips", "left")
    rows = rows.join(sprawl.select("county_fips", "composite_index"), "county_fips", "left")
    return rows.select(
        "county_fips", "county_name", "state", "state_abbr", *INDICATORS,
        "rate_before", "rate_after", "change", "latitude", "longitude",
        "oct_date", "oct_cases", "oct_deaths", "mask_score", "composite_index",
    )


def mask_by_state(mask: DataFrame, counties: DataFrame) -> DataFrame:
    """Unweighted mean response shares per state over answering counties."""
    joined = mask.join(counties.select("county_fips", "state_abbr"), "county_fips")
    return joined.groupBy("state_abbr").agg(
        F.count("*").cast("long").alias("n_counties"), *[F.avg(c).alias(c) for c in MASK_FEATURES]
    )


def mask_correlations(mask: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each mask share against October cases and deaths."""
    joined = mask.join(snapshot.select("county_fips", "cases", "deaths"), "county_fips")
    return target_correlations(joined, ["cases", "deaths"], list(MASK_FEATURES), drop_nan=False)


def sprawl_top(counties: DataFrame, sprawl: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` signed correlations of the indicators with two sprawl indices."""
    keyed = counties.withColumn("_region", F.col("state_fips").cast("long") * 1000 + F.col("county").cast("long"))
    joined = keyed.join(sprawl.select(F.col("county_fips").alias("_region"), "density_factor", "composite_index"), "_region")
    corrs = target_correlations(joined, ["density_factor", "composite_index"], list(INDICATORS), drop_nan=False)
    return top_correlations(corrs, k).select("target", "rank", "feature", "r", "n")


def indicator_matrix(outcomes: DataFrame) -> DataFrame:
    """Pearson matrix over the eight indicators of distinct counties."""
    return correlation_matrix(outcomes.dropDuplicates(["county_fips"]), list(INDICATORS))


def case_indicator_corrs(counties: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Indicators against October cases and deaths, ranked descending per target."""
    joined = counties.join(snapshot.select("county_fips", "cases", "deaths"), "county_fips")
    corrs = target_correlations(joined, ["cases", "deaths"], list(INDICATORS), drop_nan=False)
    return rank_correlations(corrs, descending=True).select("target", "feature", "r", "n", "rank")


def indicator_quantiles(counties: DataFrame, indicators: tuple[str, ...] = ("absolute_upward_mobility", "interquartile_income_range"),
                        qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Approximate quartiles of chosen indicators within each state."""
    long = counties.select(
        "state_abbr",
        F.inline(F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value")) for c in indicators])),
    )
    out = grouped_quantiles(long, "value", qs, by=["state_abbr", "indicator"])
    return out.select("state_abbr", "indicator", "q", "value", F.col("n").cast("long").alias("n"))


def income_quartiles(counties: DataFrame) -> DataFrame:
    """``fips, quartile`` of the interquartile income range (1 = lowest).

    Counties are ordered by (income range, county code); position ``i`` of
    ``n`` falls in quartile ``floor(4 (i - 1) / n) + 1``.  Positions are exact
    and computed without moving all counties into one task.
    """
    x = F.col("interquartile_income_range")
    ranked = counties.filter(x.isNotNull() & ~F.isnan(x)).select("county_fips", "interquartile_income_range")
    ranked = with_global_position(ranked, ["interquartile_income_range", "county_fips"], "_pos", total="_n")
    return ranked.select(
        F.col("county_fips").alias("fips"),
        (F.floor(F.lit(4) * (F.col("_pos") - 1) / F.col("_n")) + 1).cast("int").alias("quartile"),
    )


def weekly_by_income_quartile(counties: DataFrame, reports: DataFrame) -> DataFrame:
    """Weekly new cases summed per quartile of the interquartile income range."""
    quartiles = income_quartiles(counties)
    sizes = quartiles.groupBy("quartile").agg(F.count("*").cast("long").alias("counties"))
    weekly = daily_counts(reports).groupBy("fips", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases")
    )
    joined = weekly.join(quartiles, "fips")
    out = joined.groupBy("quartile", "week_start").agg(
        F.count("*").cast("long").alias("reporting_counties"),
        F.sum("new_cases").cast("long").alias("new_cases"),
    )
    return out.join(sizes, "quartile").select("quartile", "week_start", "counties", "reporting_counties", "new_cases")


def death_case_ratio_by_quartile(counties: DataFrame, reports: DataFrame) -> DataFrame:
    """Cumulative deaths over cumulative cases per income-range quartile and month.

    Each county's figures for a month are those of its latest current report
    dated in that month.  Counties whose latest report has both counts count
    in ``counties_with_deaths`` and feed the sums; the ratio is
    ``deaths / cases`` over them, NULL when their cases sum to 0.  The
    per-county choice is a partial max-struct aggregate, and the final
    grouping (only four quartiles) combines map-side before its shuffle.
    """
    quartiles = income_quartiles(counties)
    sizes = quartiles.groupBy("quartile").agg(F.count("*").cast("long").alias("counties"))
    current = current_with_place(reports, counties_only=True)
    latest = current.groupBy("fips", month_start("date").alias("month")).agg(
        F.max(F.struct("date", "cases", "deaths")).alias("_r")
    ).select("fips", "month", F.col("_r.cases").alias("cases"), F.col("_r.deaths").alias("deaths"))
    both = F.col("cases").isNotNull() & F.col("deaths").isNotNull()
    out = latest.join(quartiles, "fips").groupBy("quartile", "month").agg(
        F.count("*").cast("long").alias("reporting_counties"),
        F.count_if(both).cast("long").alias("counties_with_deaths"),
        F.coalesce(F.sum(F.when(both, F.col("cases"))), F.lit(0)).cast("long").alias("cases"),
        F.coalesce(F.sum(F.when(both, F.col("deaths"))), F.lit(0)).cast("long").alias("deaths"),
    )
    ratio = F.try_divide(F.col("deaths").cast("double"), F.col("cases"))
    return out.join(sizes, "quartile").select(
        "quartile", "month", "counties", "reporting_counties", "counties_with_deaths", "cases", "deaths",
        F.when(F.col("cases") != 0, ratio).alias("death_case_ratio"),
    )


# Jobs: (spark, base) -> DataFrame


def load_mask_survey(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validated mask-use poll; ``out`` keeps it and the rejected rows."""
    return clean_table(_load_mask(Tables(spark, base).mask_survey), out)


def load_sprawl_indices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Normalised sprawl indices; ``out`` keeps them and the rejected rows."""
    return clean_table(_load_sprawl(Tables(spark, base).sprawl_indices), out)


def county_profile(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Wide county profile for downstream analysis; ``out`` keeps the table."""
    t = Tables(spark, base)
    return stored(profile(clean_counties(t), shock_from_tables(t), _snapshot_keyed(t.case_reports),
                          _load_mask(t.mask_survey).clean, _load_sprawl(t.sprawl_indices).clean), out)


def mask_use_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Mean mask-use shares per state."""
    t = Tables(spark, base)
    return mask_by_state(_load_mask(t.mask_survey).clean, clean_counties(t))


def mask_use_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Mask-use shares against October 2020 cases and deaths."""
    t = Tables(spark, base)
    return mask_correlations(_load_mask(t.mask_survey).clean, _snapshot_keyed(t.case_reports))


def sprawl_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Five strongest indicator correlations with each sprawl index."""
    t = Tables(spark, base)
    return sprawl_top(clean_counties(t), _load_sprawl(t.sprawl_indices).clean)


def outcome_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson matrix of the county indicators, long form."""
    return indicator_matrix(Tables(spark, base).county_outcomes)


def case_indicator_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Indicators against October 2020 cases and deaths."""
    t = Tables(spark, base)
    return case_indicator_corrs(clean_counties(t), _snapshot_keyed(t.case_reports))


def indicator_quantiles_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of mobility and income range per state."""
    return indicator_quantiles(clean_counties(Tables(spark, base)))


def weekly_cases_by_income_quartile(spark: SparkSession, base: str) -> DataFrame:
    """Weekly new cases per income-range quartile."""
    t = Tables(spark, base)
    return weekly_by_income_quartile(clean_counties(t), t.case_reports)


def death_case_ratio_by_income_quartile(spark: SparkSession, base: str) -> DataFrame:
    """Monthly deaths-to-cases ratio per income-range quartile."""
    t = Tables(spark, base)
    return death_case_ratio_by_quartile(clean_counties(t), t.case_reports)
