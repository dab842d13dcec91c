"""Jobs read text tables like parquet ones and can keep their results."""

from __future__ import annotations

import os
import tempfile

import pytest

from countylens.plans.quality import unparsed_text_values
from countylens.sources.readers import Tables, read_csv, read_table
from countylens.sources.schemas import STATE_CODES

TAB_SEPARATED = ("labor_areas", "labor_series", "labor_observations")
OTHERS = ("state_codes", "county_outcomes", "geocodes")


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def as_text(spark, sf0001):
    """The change table's six inputs as text files."""
    root = new_folder()
    for name in TAB_SEPARATED + OTHERS:
        kind, sep = ("tsv", "\t") if name in TAB_SEPARATED else ("csv", ",")
        read_table(spark, sf0001, name).write.option("header", True).option("sep", sep).csv(f"{root}/{name}.{kind}")
    return root


def test_text_that_does_not_fit_is_counted_or_refused(spark):
    root = new_folder()
    with open(f"{root}/county_population.csv", "w") as out:
        out.write("county_fips,year,population\n1,2020,many\n2,2020,7\nx,2020,\n")
    found = {(r.source, r.column): r.rows for r in unparsed_text_values(spark, root).collect()}
    assert found == {("county_population", "population"): 1, ("county_population", "county_fips"): 1}
    with open(f"{root}/swapped.csv", "w") as out:
        out.write("state_abbr,state_name\nAL,Alabama\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, f"{root}/swapped.csv", STATE_CODES).collect()


def test_missing_table_is_an_error(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Tables(spark, new_folder()).state_codes
