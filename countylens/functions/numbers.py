"""Numeric parsing and period change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from countylens.functions.text import ColumnOrName, _col, strip_ws

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: ColumnOrName) -> Column:
    """Trimmed text read as a decimal number; markers such as ``-`` or
    ``n/a``, empty or otherwise malformed text give NULL instead of failing
    under ANSI mode."""
    text = strip_ws(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def digits_to_long(c: ColumnOrName) -> Column:
    """Integer value of a code given as text (leading zeros ignored); NULL
    unless the trimmed text is all digits and fits in a long."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))


def period_change(before: ColumnOrName, after: ColumnOrName, scale: int | None = 6) -> Column:
    """``after - before``, rounded to ``scale`` places so that 16.1 - 6.1 is
    exactly 10; ``scale=None`` keeps the raw double difference."""
    diff = _col(after) - _col(before)
    return diff if scale is None else F.round(diff, scale)
