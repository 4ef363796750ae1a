"""Indicator presets: each routes a series to its transform and curated table.

The four presets carry the constants of the monthly consumer-price rate, the
daily UF, the daily observed dollar and the monthly activity index. A
transform turns every series of a panel (by default every download) into
curated rows in one ``select`` over one shared window, so it costs one shuffle
and one sort whatever the number of series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsindicators import schemas
from tsindicators.functions.calendar import month_name, utc_date, year_month_columns
from tsindicators.functions.numeric import is_clean_value, round_half_even
from tsindicators.operators.windows import (
    change_column,
    clean_observations,
    month_end_column,
    series_window,
    with_exact_rolling_sum,
)
from tsindicators.schemas import DOWNLOAD_KEYS

Transform = Callable[[DataFrame, Sequence[str]], DataFrame]


def _calendar(with_name: bool) -> list[Column]:
    ym = year_month_columns("fecha")
    cols = [ym["anio"].alias("anio"), ym["mes"].alias("mes")]
    if with_name:
        cols.append(month_name("fecha").alias("mes_nombre"))
    return cols


def transform_ipc(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Monthly rate: the value, its exact 12-row sum (2 places), year, month, month name."""
    w = series_window(keys)
    df = with_exact_rolling_sum(clean_observations(obs), w, 12, "valor", "__sum12")
    return df.select(
        *keys,
        "fecha",
        *_calendar(True),
        F.col("valor").alias("variacion_mensual"),
        round_half_even("__sum12", 2).alias("variacion_anual"),
    )


def transform_uf(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Daily level: percent change from the previous row (4 places) and month-end flag."""
    w = series_window(keys)
    return clean_observations(obs).select(
        *keys,
        "fecha",
        *_calendar(False),
        F.col("valor").alias("valor_uf"),
        change_column("valor", w, 1, 4).alias("variacion_diaria_pct"),
        month_end_column(w).alias("es_fin_de_mes"),
    )


def transform_dolar(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Daily level: percent change (4 places) and exact 30-row moving average (2 places)."""
    w = series_window(keys)
    df = with_exact_rolling_sum(clean_observations(obs), w, 30, "valor", "__sum30")
    return df.select(
        *keys,
        "fecha",
        *_calendar(False),
        F.col("valor").alias("valor_dolar"),
        change_column("valor", w, 1, 4).alias("variacion_diaria_pct"),
        round_half_even(F.col("__sum30") / F.lit(30.0), 2).alias("promedio_30d"),
    )


def transform_imacec(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Monthly index: change against 12 rows back (2 places), year, month, month name."""
    w = series_window(keys)
    return clean_observations(obs).select(
        *keys,
        "fecha",
        *_calendar(True),
        F.col("valor").alias("indice_imacec"),
        change_column("valor", w, 12, 2).alias("variacion_anual_pct"),
    )


@dataclass(frozen=True)
class IndicatorSpec:
    """How one indicator is transformed and where its curated rows are stored."""

    indicador: str
    table: str
    transform: Transform
    schema: T.StructType
    value_column: str
    # Rows of stored history a transform needs to continue a series: the
    # longest look-back of its windows.
    lookback: int

    @property
    def columns(self) -> list[str]:
        """Stored columns of the curated table, in order."""
        return self.schema.fieldNames()


INDICATORS: dict[str, IndicatorSpec] = {
    spec.indicador: spec
    for spec in (
        IndicatorSpec(
            "ipc_variacion_mensual",
            "ipc_mensual",
            transform_ipc,
            schemas.IPC_MENSUAL,
            "variacion_mensual",
            11,
        ),
        IndicatorSpec("uf_diario", "uf_diario", transform_uf, schemas.UF_DIARIO, "valor_uf", 1),
        IndicatorSpec(
            "dolar_observado",
            "dolar_diario",
            transform_dolar,
            schemas.DOLAR_DIARIO,
            "valor_dolar",
            29,
        ),
        IndicatorSpec(
            "imacec_mensual",
            "imacec_mensual",
            transform_imacec,
            schemas.IMACEC_MENSUAL,
            "indice_imacec",
            12,
        ),
    )
}

SPECS_BY_TABLE: dict[str, IndicatorSpec] = {s.table: s for s in INDICATORS.values()}


def table_of(indicador: str | Column) -> Column:
    """Curated table of an indicator name (exact match), null when unrouted."""
    c = F.col(indicador) if isinstance(indicador, str) else indicador
    expr = F.lit(None).cast("string")
    for spec in INDICATORS.values():
        expr = F.when(c == spec.indicador, F.lit(spec.table)).otherwise(expr)
    return expr


def download_gate(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """One row per download with its routing and gate decision.

    ``n_rows`` counts clean rows; ``as_of`` is the UTC date of the download.
    A download is ``rejected`` when it has no clean row or holds a date after
    ``as_of`` (one future date rejects all of it); unrouted indicators are
    ``unrouted``; the rest ``passed``. One partial aggregation, no sort.
    """
    clean = is_clean_value("fecha", "valor")
    summary = obs.groupBy(*keys).agg(
        F.max("indicador").alias("indicador"),
        F.count_if(clean).alias("n_rows"),
        F.max(F.when(clean, F.col("fecha"))).alias("max_fecha"),
    )
    tabla = table_of("indicador")
    as_of = utc_date("descargado_en")
    status = (
        F.when(tabla.isNull(), F.lit("unrouted"))
        .when((F.col("n_rows") == 0) | (F.col("max_fecha") > as_of), F.lit("rejected"))
        .otherwise(F.lit("passed"))
    )
    return summary.select(
        *keys,
        "indicador",
        tabla.alias("tabla"),
        "n_rows",
        "max_fecha",
        status.alias("status"),
    )


def indicator_rows(obs: DataFrame, indicador: str) -> DataFrame:
    """Observations of exactly one indicator name."""
    return obs.where(F.col("indicador") == F.lit(indicador))


def transform_indicator(obs: DataFrame, indicador: str) -> DataFrame:
    """Apply an indicator's transform to its rows of a panel, per download."""
    spec = INDICATORS[indicador]
    return spec.transform(indicator_rows(obs, indicador), DOWNLOAD_KEYS)


def dispatch(obs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Route every download: the gate table, and the curated rows of passed downloads per table.

    Unrouted and rejected downloads never stop the others: they are rows of
    the gate table, and the transforms only see downloads that passed.
    """
    gate = download_gate(obs)
    passed = gate.where(F.col("status") == "passed").select(*DOWNLOAD_KEYS)
    curated = {
        spec.table: spec.transform(
            indicator_rows(obs, spec.indicador).join(passed, list(DOWNLOAD_KEYS), "left_semi"),
            DOWNLOAD_KEYS,
        )
        for spec in INDICATORS.values()
    }
    return gate, curated
