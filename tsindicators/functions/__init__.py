"""Scalar column expressions: rounding, ratios, calendar columns and parsers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from tsindicators.functions.calendar import (
    MONTH_NAMES,
    month_name,
    month_start,
    utc_date,
    year_month_columns,
)
from tsindicators.functions.numeric import (
    exact_total,
    ieee_ratio,
    is_clean_value,
    percent_change,
    round_half_even,
)
from tsindicators.functions.parsing import parse_day_first_date, parse_decimal_text

__all__ = [
    "MONTH_NAMES",
    "exact_total",
    "ieee_ratio",
    "is_clean_value",
    "month_name",
    "month_start",
    "parse_day_first_date",
    "parse_decimal_text",
    "percent_change",
    "round_half_even",
    "utc_date",
    "year_month_columns",
]
