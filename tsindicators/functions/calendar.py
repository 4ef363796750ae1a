"""Calendar expressions: UTC dates of instants, year, month and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January to December, written independently of
# any JVM or session locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: str | Column) -> Column:
    """First day of the month of a date (a date, not a timestamp)."""
    return F.trunc(_col(d), "MM")


def month_number(d: str | Column) -> Column:
    """Months since year 0, so that consecutive months have consecutive numbers."""
    return F.year(_col(d)) * 12 + F.month(_col(d)) - 1


def month_date(number: str | Column) -> Column:
    """First day of the month with this number."""
    n = _col(number)
    return F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))


def month_name(d: str | Column) -> Column:
    """Full English month name of a date, e.g. 'September'."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(_col(d)))


def year_month_columns(d: str | Column = "fecha") -> dict[str, Column]:
    """``anio`` and ``mes`` as 64-bit integers, as the curated tables store them."""
    return {"anio": F.year(_col(d)).cast("long"), "mes": F.month(_col(d)).cast("long")}
