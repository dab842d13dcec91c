"""Class labels and weights for the classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from countylens.functions.text import ColumnOrName, _col


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def threshold_label(c: ColumnOrName, threshold: float, boundary: str = "lower") -> Column:
    """Binary label at ``threshold``.

    ``boundary='lower'``: 0 when ``c <= threshold``, else 1 (the boundary
    value belongs to the lower class).  ``boundary='upper'``: 1 when
    ``c >= threshold``.  NULL or NaN gives a NULL label.
    """
    x = _col(c)
    above = (x > threshold) if boundary == "lower" else (x >= threshold)
    return F.when(_missing(x), F.lit(None).cast("int")).when(above, 1).otherwise(0)


def band_label(c: ColumnOrName, cuts: Sequence[float], upper_closed: Sequence[bool] | None = None) -> Column:
    """Label ``0..len(cuts)`` by ascending cut points.

    ``upper_closed[i]`` says whether a value equal to ``cuts[i]`` stays in the
    class below (True) or goes above (False, the default).  With cuts (5, 15)
    and ``upper_closed=(False, True)``, 5 and 15 both land in the middle
    class.  NULL or NaN gives NULL.
    """
    x = _col(c)
    closed = list(upper_closed) if upper_closed is not None else [False] * len(cuts)
    expr = F.when(_missing(x), F.lit(None).cast("int"))
    for i, (cut, stays_below) in enumerate(zip(cuts, closed)):
        expr = expr.when((x <= cut) if stays_below else (x < cut), i)
    return expr.otherwise(len(cuts))


def class_weight(label: ColumnOrName, weights: Mapping[int, float], default: float = 1.0) -> Column:
    """Weight per class label, ``default`` for unlisted labels."""
    lab = _col(label)
    expr = None
    for value, weight in weights.items():
        expr = (F.when if expr is None else expr.when)(lab == value, F.lit(float(weight)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))
