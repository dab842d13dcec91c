"""Cleaning loaders.

Each loader takes the raw table as read and returns the cleaned table plus a
quarantine table holding the rejected raw rows and a ``reason`` column, so
data-quality reports can count what was set aside and why.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.functions import digits_to_long, fold_case, parse_decimal, strip_ws
from countylens.operators.winners import winner_per_key
from countylens.sources.schemas import INDICATORS, MASK_SHARES
from countylens.sources.writers import stored, write_table

MASK_WEIGHTS = {"never": 0.0, "rarely": 0.25, "sometimes": 0.5, "frequently": 0.75, "always": 1.0}


@dataclass(frozen=True)
class Loaded:
    """A cleaned table and the raw rows set aside, each with a ``reason``."""

    clean: DataFrame
    quarantine: DataFrame


def state_lookup(state_codes: DataFrame) -> DataFrame:
    """State names keyed by their folded, trimmed text: ``_state_key, state_name, state_abbr``."""
    keyed = state_codes.select(fold_case(strip_ws("state_name")).alias("_state_key"), "state_name", "state_abbr")
    return winner_per_key(keyed, ["_state_key"], ["state_name", "state_abbr"], largest=False)


def load_county_outcomes(outcomes: DataFrame, state_codes: DataFrame) -> Loaded:
    """One row per county with its canonical state name and abbreviation.

    Repeated rows collapse by ``county_fips``; the state text is matched to
    a state name ignoring case and surrounding white space.  Rows with an
    unknown state go to quarantine (reason ``unknown_state``).
    """
    lookup = state_lookup(state_codes)
    raw = outcomes.withColumn("_state_key", fold_case(strip_ws("state")))
    unique = raw.dropDuplicates(["county_fips"])
    joined = unique.join(lookup, "_state_key")
    clean = joined.select(
        "county_fips",
        strip_ws("county_name").alias("county_name"),
        F.col("state_name").alias("state"),
        "state_abbr",
        "state_fips",
        "county",
        *INDICATORS,
    )
    rejected = raw.join(lookup.select("_state_key"), "_state_key", "left_anti")
    quarantine = rejected.select(*outcomes.columns, F.lit("unknown_state").alias("reason"))
    return Loaded(clean, quarantine)


def parse_observations(observations: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed labour observations, one row per (series_id, year, period).

    ``value`` is the trimmed text read as a decimal number (NULL for ``-``
    or anything unparsable, the row is kept); ``month`` is 1-12 for M01-M12
    and NULL for the annual M13; ``preliminary`` flags footnote ``P``.
    """
    rows = observations.dropDuplicates(["series_id", "year", "period"]) if dedupe else observations
    period = F.col("period")
    return rows.select(
        "series_id",
        "year",
        "period",
        F.when(period.rlike("^M(0[1-9]|1[0-2])$"), F.substring(period, 2, 2).cast("int")).alias("month"),
        parse_decimal("value").alias("value"),
        "footnote_codes",
        F.coalesce(F.instr(F.col("footnote_codes"), "P") > 0, F.lit(False)).alias("preliminary"),
    )


def load_labor_observations(observations: DataFrame) -> Loaded:
    """Typed observations; keys whose value does not parse are also listed in
    quarantine (reason ``value_missing``) while staying in the clean table."""
    clean = parse_observations(observations)
    quarantine = clean.filter(F.col("value").isNull()).withColumn("reason", F.lit("value_missing"))
    return Loaded(clean, quarantine)


def load_mask_survey(survey: DataFrame) -> Loaded:
    """Validated poll: integer county code, shares non-NULL, non-negative and
    summing to one within 0.01; adds ``share_sum`` and ``mask_score``.

    Rejected rows carry reason ``bad_code`` (code text not all digits) or
    ``bad_shares``.  If two texts give the same code, the smallest text wins.
    """
    code = digits_to_long("county_fips")
    share_sum = sum((F.col(s) for s in MASK_SHARES[1:]), F.col(MASK_SHARES[0]))
    shares_ok = F.lit(True)
    for s in MASK_SHARES:
        shares_ok = shares_ok & F.col(s).isNotNull() & (F.col(s) >= 0)
    shares_ok = shares_ok & (F.abs(share_sum - 1.0) <= 0.01)
    reason = F.when(code.isNull(), F.lit("bad_code")).when(~F.coalesce(shares_ok, F.lit(False)), F.lit("bad_shares"))
    tagged = survey.withColumn("reason", reason)
    score = sum((F.col(s) * w for s, w in MASK_WEIGHTS.items() if s != "never"), F.col("never") * MASK_WEIGHTS["never"])
    kept = tagged.filter(F.col("reason").isNull()).select(
        F.col("county_fips").alias("_text"),
        code.alias("county_fips"),
        *MASK_SHARES,
        share_sum.alias("share_sum"),
        score.alias("mask_score"),
    )
    clean = winner_per_key(kept, ["county_fips"], ["_text"], largest=False).drop("_text")
    return Loaded(clean, tagged.filter(F.col("reason").isNotNull()))


def load_sprawl_indices(sprawl: DataFrame) -> Loaded:
    """Sprawl indices keyed by the integer county code; ``composite_index`` is
    the composite text read as a number (``n/a`` gives NULL).  Codes that are
    not all digits go to quarantine (``bad_code``); for a repeated code the
    row with the smallest original text is kept."""
    code = digits_to_long("county_fips")
    tagged = sprawl.withColumn("reason", F.when(code.isNull(), F.lit("bad_code")))
    kept = tagged.filter(F.col("reason").isNull()).select(
        F.col("county_fips").alias("_text"),
        code.alias("county_fips"),
        "density_factor",
        "mix_factor",
        "centering_factor",
        "street_factor",
        parse_decimal("composite_index_2010").alias("composite_index"),
        "population_2010",
    )
    clean = winner_per_key(kept, ["county_fips"], ["_text"], largest=False).drop("_text")
    return Loaded(clean, tagged.filter(F.col("reason").isNotNull()))


def clean_table(loaded: Loaded, out: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The clean table; with ``out`` it is kept in ``<out>/clean`` and the
    rejected rows in ``<out>/quarantine``."""
    if out is None:
        return loaded.clean
    write_table(loaded.quarantine, f"{out}/quarantine")
    return stored(loaded.clean, f"{out}/clean", partition_by)
