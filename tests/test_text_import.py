"""Text files become typed tables, with a report of what they held."""

import csv
import os
import tempfile

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from countylens.sources.text_import import import_table

SCHEMA = StructType([StructField("name", StringType()), StructField("size", IntegerType()), StructField("rate", DoubleType()),
                     StructField("day", DateType()), StructField("at", TimestampType())])
# Made up for the test: separators, quotes and line breaks inside values, and values that don't parse.
ROWS = [
    ["plain", "1", "0.5", "2020-01-02", "2020-01-02 03:04:05.000006"],
    ['a "quoted", name\twith\nlines', " 7 ", " -1e3 ", "2020-1-2", "yesterday"],
    ["  ", "1.5", "-", "", "2020-01-02T03:04:05"],
    ["back\\slash", "99999999999", "NaN", "2020-02-30", ""],
    ["plain", "1", "0.5", "2020-01-02", "2020-01-02 03:04:05.000006"],
]


def written(header, separator):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table.txt")
    with open(path, "w", newline="") as file:
        csv.writer(file, delimiter=separator).writerows([header, *ROWS])
    return path


@pytest.mark.parametrize("separator", [",", "\t"])
def test_values_and_report(spark, separator):
    path = written(SCHEMA.names, separator)
    report = import_table(spark, path, f"{path}.parquet", SCHEMA, separator)
    assert report == [("name", 5, 4, 0), ("size", 5, 5, 2), ("rate", 5, 5, 1), ("day", 5, 4, 2), ("at", 5, 4, 1)]
    kept = spark.read.parquet(f"{path}.parquet")
    assert [f.dataType for f in kept.schema] == [f.dataType for f in SCHEMA]
    rows = {r.name: r for r in kept.collect()}
    assert set(rows) == {r[0] for r in ROWS}
    assert (rows["plain"].size, rows["plain"].rate, str(rows["plain"].day), rows["plain"]["at"].microsecond) == (1, 0.5, "2020-01-02", 6)
    assert (rows[ROWS[1][0]]["size"], rows[ROWS[1][0]].rate) == (7, -1000.0)


@pytest.mark.parametrize("header", [["size", "name", "rate", "day", "at"], ["name", "size", "rate", "day", "when"], ["name", "size", "rate", "day"]])
def test_a_wrong_header_is_refused(spark, header):
    path = written(header, ",")
    with pytest.raises(Exception):
        import_table(spark, path, f"{path}.parquet", SCHEMA)


def test_a_file_is_read_once(spark):
    """Writing the table and counting its values are one job."""
    path, context = written(SCHEMA.names, ","), spark.sparkContext
    context.setJobGroup(path, "import")
    try:
        import_table(spark, path, f"{path}.parquet", SCHEMA)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(context.statusTracker().getJobIdsForGroup(path)) == 1


def test_a_folder_without_files_gives_an_empty_table(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = import_table(spark, path, f"{path}/table.parquet", SCHEMA)
    assert report == [(name, 0, 0, 0) for name in SCHEMA.names]


def test_times_are_read_in_the_zone_of_the_session(spark):
    path, zone = written(SCHEMA.names, ","), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        import_table(spark, path, f"{path}.parquet", SCHEMA)
        found = spark.read.parquet(f"{path}.parquet").filter("name = 'plain'").selectExpr("unix_micros(at) at").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["at"] == 1_577_952_245_000_006  # 2020-01-02 08:04:05.000006 UTC


def test_classifiers_still_run_after_an_import(spark):
    path = written(SCHEMA.names, ",")
    import_table(spark, path, f"{path}.parquet", SCHEMA)
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame([(float(x), float(x > 4)) for x in range(10)], "x double, label double"))
    model = LogisticRegression(maxIter=2).fit(rows)
    assert [r.prediction for r in model.transform(rows).select("prediction").collect()] == [0.0] * 5 + [1.0] * 5
