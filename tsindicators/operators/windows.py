"""Keyed window operators over a panel of series.

A panel holds many series in one long DataFrame; ``keys`` names the columns
that identify one series (by default one download of the provider). Rows are
ordered by ``fecha`` then by the value, so repeated dates give the same result
whatever the input order or partitioning. Every operator counts rows, not
calendar time, and shares one window specification, so adding metrics to a
transform adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tsindicators.functions.calendar import month_name, month_start, year_month_columns
from tsindicators.functions.numeric import (
    exact_total,
    is_clean_value,
    percent_change,
    round_half_even,
)
from tsindicators.schemas import DOWNLOAD_KEYS


def series_window(keys: Sequence[str] = DOWNLOAD_KEYS, value: str = "valor") -> WindowSpec:
    """Window over one series in date order, ties broken by the value."""
    return Window.partitionBy(*keys).orderBy(F.col("fecha").asc(), F.col(value).asc())


def clean_observations(obs: DataFrame, value: str = "valor") -> DataFrame:
    """Drop rows without a date or with a null or NaN value."""
    return obs.where(is_clean_value("fecha", value))


def with_exact_rolling_sum(
    df: DataFrame, w: WindowSpec, n: int, value: str, out: str
) -> DataFrame:
    """Add ``out``: exact sum of ``value`` over this row and the ``n - 1`` before it.

    Null while fewer than ``n`` rows are available.
    """
    frame = w.rowsBetween(1 - n, Window.currentRow)
    full = F.row_number().over(w) >= n
    return df.withColumn(out, F.when(full, exact_total(value, frame)))


def change_column(value: str, w: WindowSpec, k: int, places: int) -> Column:
    """Percent change against the row ``k`` places earlier, rounded half to even."""
    return percent_change(F.col(value), F.lag(value, k).over(w), places)


def month_end_column(w: WindowSpec) -> Column:
    """True on the last row of each calendar month in the window order."""
    nxt = F.lead("fecha").over(w)
    return nxt.isNull() | (month_start(nxt) != month_start("fecha"))


def rolling_sum(
    obs: DataFrame,
    n: int = 12,
    places: int = 2,
    keys: Sequence[str] = DOWNLOAD_KEYS,
    value: str = "valor",
) -> DataFrame:
    """Rolling sum of the last ``n`` rows of every series, with warm-up nulls."""
    w = series_window(keys, value)
    df = with_exact_rolling_sum(clean_observations(obs, value), w, n, value, "rolling_sum")
    return df.select(
        *keys, "fecha", value, round_half_even("rolling_sum", places).alias("rolling_sum")
    )


def rolling_mean(
    obs: DataFrame,
    n: int = 30,
    places: int = 2,
    keys: Sequence[str] = DOWNLOAD_KEYS,
    value: str = "valor",
) -> DataFrame:
    """Moving average of the last ``n`` rows of every series, with warm-up nulls."""
    w = series_window(keys, value)
    df = with_exact_rolling_sum(clean_observations(obs, value), w, n, value, "__sum")
    return df.select(
        *keys,
        "fecha",
        value,
        round_half_even(F.col("__sum") / F.lit(float(n)), places).alias("rolling_mean"),
    )


def pct_change(
    obs: DataFrame,
    k: int = 1,
    places: int = 4,
    keys: Sequence[str] = DOWNLOAD_KEYS,
    value: str = "valor",
) -> DataFrame:
    """Percent change against ``k`` rows back; IEEE infinities after a zero base."""
    w = series_window(keys, value)
    return clean_observations(obs, value).select(
        *keys, "fecha", value, change_column(value, w, k, places).alias("pct_change")
    )


def month_end_flag(
    obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS, value: str = "valor"
) -> DataFrame:
    """Flag exactly one row per series and calendar month: its last observed row."""
    w = series_window(keys, value)
    return clean_observations(obs, value).select(
        *keys, "fecha", value, month_end_column(w).alias("es_fin_de_mes")
    )


def last_per_month(
    obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS, value: str = "valor"
) -> DataFrame:
    """Last observation of each calendar month of every series.

    A grouped ``max`` over (date, value) structs: aggregated partially before
    the shuffle and never sorted, unlike ranking with ``row_number``.
    """
    last = F.max(F.struct("fecha", value)).alias("last")
    return (
        clean_observations(obs, value)
        .groupBy(*keys, *[c.alias(n) for n, c in year_month_columns("fecha").items()])
        .agg(last)
        .select(*keys, "anio", "mes", "last.fecha", F.col(f"last.{value}").alias(value))
    )


def calendar_columns(obs: DataFrame) -> DataFrame:
    """Year, month, month start and English month name of every dated observation."""
    ym = year_month_columns("fecha")
    return obs.where(F.col("fecha").isNotNull()).select(
        "serie_id",
        "run_id",
        "fecha",
        "valor",
        ym["anio"].alias("anio"),
        ym["mes"].alias("mes"),
        month_start("fecha").alias("mes_inicio"),
        month_name("fecha").alias("mes_nombre"),
    )
