"""Parsers for the provider's text fields; bad text becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date with '-' separators: day and month of one or two digits and a
# four-digit year, e.g. '2-1-2024' or '02-01-2024'.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"

# Number after ',' has been replaced by '.': optional sign, digits, and at most
# one '.' followed by digits.
NUMBER_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(text: str | Column) -> Column:
    """Parse 'd-M-yyyy' text; impossible dates such as 31-02-2024 give null."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "d-M-yyyy"))


def parse_decimal_text(text: str | Column) -> Column:
    """Parse a number written with a ',' or '.' decimal mark; anything else gives null.

    Thousands separators, 'NaN', empty text and exponents are rejected.
    """
    normalized = F.regexp_replace(_col(text), ",", ".")
    return F.when(normalized.rlike(NUMBER_TEXT_PATTERN), normalized.cast("double"))
