"""Colour scales for plot-ready tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from countylens.functions.text import ColumnOrName, _col

# Colour stops of the upward-mobility map: value, then (red, green, blue).
MOBILITY_STOPS = ((35.0, (255, 0, 0)), (42.5, (255, 0, 255)), (50.0, (0, 0, 255)))


def _channel(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("int")


def color_scale(c: ColumnOrName, stops: Sequence[tuple[float, tuple[int, int, int]]] = MOBILITY_STOPS) -> Column:
    """Hex colour ``#RRGGBB`` of a linear RGB blend between ordered stops.

    Values outside the stops are clamped to the end colours; each channel is
    rounded to the nearest integer, halves up.  NULL gives NULL.
    """
    x = _col(c)
    stops = sorted(stops, key=lambda s: s[0])
    channels = []
    for i in range(3):
        expr = F.when(x <= stops[0][0], F.lit(float(stops[0][1][i])))
        for (lo, lo_rgb), (hi, hi_rgb) in zip(stops, stops[1:]):
            t = (x - F.lit(lo)) / F.lit(hi - lo)
            expr = expr.when(x <= hi, F.lit(float(lo_rgb[i])) + t * F.lit(float(hi_rgb[i] - lo_rgb[i])))
        expr = expr.otherwise(F.lit(float(stops[-1][1][i])))
        channels.append(_channel(expr))
    return F.when(x.isNotNull() & ~F.isnan(x), F.format_string("#%02X%02X%02X", *channels))
