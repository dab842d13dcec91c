"""Import of the study's delimited text files into typed tables.

A value that doesn't fit its column's type becomes NULL and its row stays, so
an import never fails for a stray marker; the report says how many there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, StringType, StructField, StructType, TimestampType

from countylens.functions import strip_ws
from countylens.session import sibling_session
from countylens.sources import schemas
from countylens.sources.writers import write_table

#: The files of the study and what separates their columns.
SEPARATORS = {
    "state_codes": ",", "geocodes": ",", "county_outcomes": ",", "case_reports": ",",
    "labor_areas": "\t", "labor_series": "\t", "labor_observations": "\t",
}

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i:nan|[+-]?inf(inity)?)$"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def read_values(spark: SparkSession, path: str, names: list[str], separator: str = ",") -> DataFrame:
    """Every column of a delimited text file with a header, as text.

    Values in double quotes may hold separators, line breaks and doubled
    quotes.  A header with other names, or the same in another order, is an
    error.  Since line breaks can lie inside values, a file is read by one
    task: deliver large tables as a folder of several files.
    """
    return (spark.read.schema(StructType([StructField(n, StringType()) for n in names]))
            .options(header=True, enforceSchema=False, sep=separator, quote='"', escape='"', multiLine=True).csv(path))


def typed(name: str, kind: DataType) -> Column:
    """The text column ``name`` as ``kind``; NULL where it isn't valid."""
    if isinstance(kind, StringType):
        return F.col(name)
    text = strip_ws(name)
    if isinstance(kind, DoubleType):
        valid = text.rlike(_NUMBER)
    elif isinstance(kind, DateType):
        valid = text.rlike(f"^{_DAY}$")
    elif isinstance(kind, TimestampType):
        valid = text.rlike(f"^{_DAY}([ T].*)?$")
    else:
        valid = text.rlike("^[+-]?[0-9]+$")
    return F.when(valid, text.try_cast(kind))


def import_table(spark: SparkSession, path: str, out: str, schema: StructType, separator: str = ",") -> list[tuple[str, int, int, int]]:
    """Write the text file at ``path`` as a typed table to ``out``.

    Returns for each column its name, the rows of the file, the values that
    are more than white space and, of these, the ones that aren't valid, all
    counted while the table is written.
    """
    values = read_values(sibling_session(spark), path, schema.names, separator)
    both = values.select(*[F.struct(F.coalesce(strip_ws(f.name) != "", F.lit(False)).alias("filled"),
                                    typed(f.name, f.dataType).alias("value")).alias(f.name) for f in schema])
    counts = [F.count("*").alias("rows")]
    for number, name in enumerate(schema.names):
        filled = F.col(f"{name}.filled")
        counts += [F.count_if(filled).alias(f"filled{number}"),
                   F.count_if(filled & F.col(f"{name}.value").isNull()).alias(f"unparsed{number}")]
    observed = Observation()
    write_table(both.observe(observed, *counts).select(*[F.col(f"{n}.value").alias(n) for n in schema.names]), out)
    found = observed.get
    return [(name, found["rows"], found[f"filled{i}"], found[f"unparsed{i}"]) for i, name in enumerate(schema.names)]


def import_text_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the study's seven tables to ``<out>/<table>.parquet`` from text.

    The files are ``<folder>/<table>.csv``, for the labour statistics
    ``<table>.tsv``.  Jobs can run on ``out``.  Returns ``source,
    column_name, rows, filled, unparsed`` for every column.
    """
    report = []
    for name, separator in SEPARATORS.items():
        path = f"{folder.rstrip('/')}/{name}.{'tsv' if separator == '\t' else 'csv'}"
        kept = import_table(spark, path, f"{out.rstrip('/')}/{name}.parquet", schemas.imported(name), separator)
        report += [(name, *counts) for counts in kept]
    return spark.createDataFrame(report, "source string, column_name string, rows long, filled long, unparsed long")
