"""Numeric expressions with the exact semantics the curated tables need."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal type used for exact sums: 20 digits before the point and 18 after it.
# Values that it cannot hold exactly are summed as doubles.
EXACT_TYPE = T.DecimalType(38, 18)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(
    c: str | Column, over: WindowSpec | None = None, places: int | None = None
) -> Column:
    """Sum of a double column, per group or over a window frame, optionally rounded half up.

    The sum is exact, in decimals, and rounded to a double once. If a value or
    the total does not fit the decimal (infinite, very large or very small
    values), the values are added as doubles, so none is left out.
    """
    x = _col(c)
    number = x.try_cast(EXACT_TYPE)
    fits = F.coalesce(number.cast("double") == x, x.isNull())
    spread = (lambda agg: agg.over(over)) if over is not None else (lambda agg: agg)
    exact, plain = spread(F.try_sum(number)), spread(F.sum(x))
    if places is not None:
        exact, plain = F.round(exact, places), F.round(plain, places)
    return F.coalesce(F.when(spread(F.bool_and(fits)), exact.cast("double")), plain)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round in binary floating point, halves to even, writing -0 as 0.

    The value is scaled by 10^places in double precision, rounded to the
    nearest integer with ties to even (``rint``) and scaled back. Infinity and
    NaN pass through. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ieee_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with IEEE results for a zero divisor.

    A zero divisor gives +Infinity or -Infinity by the sign of the numerator
    and NaN when the numerator is zero too; a null on either side gives null.
    ANSI division would raise instead.
    """
    n, d = _col(num), _col(den)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def percent_change(value: str | Column, base: str | Column, places: int) -> Column:
    """``(value / base - 1) * 100`` rounded half to even; IEEE on a zero base."""
    return round_half_even((ieee_ratio(value, base) - F.lit(1.0)) * F.lit(100.0), places)


def is_clean_value(fecha: str | Column = "fecha", valor: str | Column = "valor") -> Column:
    """True for an observation with a date and a value that is neither null nor NaN."""
    v = _col(valor)
    return _col(fecha).isNotNull() & v.isNotNull() & ~F.isnan(v)
