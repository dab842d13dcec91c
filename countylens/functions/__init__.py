"""Column expressions used by the operators and jobs.

Every function returns a :class:`pyspark.sql.Column` built from built-in
Spark functions, so expressions stay inside whole-stage code generation.
"""
from countylens.functions.colors import color_scale
from countylens.functions.labels import band_label, class_weight, threshold_label
from countylens.functions.numbers import digits_to_long, parse_decimal, period_change
from countylens.functions.text import fold_case, place_key, region_code, strip_ws

__all__ = [
    "band_label",
    "class_weight",
    "color_scale",
    "digits_to_long",
    "fold_case",
    "parse_decimal",
    "period_change",
    "place_key",
    "region_code",
    "strip_ws",
    "threshold_label",
]
