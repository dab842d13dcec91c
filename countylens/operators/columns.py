"""Column selection by type and name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType


def numeric_columns(df: DataFrame, include_boolean: bool = True) -> list[str]:
    """Names of the numeric (and optionally boolean) columns, in schema order."""
    kinds = (NumericType, BooleanType) if include_boolean else (NumericType,)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def select_numeric(df: DataFrame, include_boolean: bool = True) -> DataFrame:
    """Keep only numeric columns; dates and text are never correlated."""
    return df.select(*numeric_columns(df, include_boolean))


def exclude_columns(df: DataFrame, names: Sequence[str] = (), suffixes: Sequence[str] = ()) -> DataFrame:
    """Drop columns by exact name or by name suffix; absent names are ignored."""
    keep = [c for c in df.columns if c not in set(names) and not any(c.endswith(s) for s in suffixes)]
    return df.select(*keep)
