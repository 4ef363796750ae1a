"""Per-download metric and transform jobs over the landed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsindicators.operators import indicators, windows
from tsindicators.plans.sqlparts import CLEAN, DOWNLOAD, month_name, pct, round_even
from tsindicators.sources.tables import read_table


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def table_ipc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated consumer-price rows of every monthly download."""
    return indicators.transform_indicator(_obs(spark, base_dir), "ipc_variacion_mensual")


def table_uf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated UF rows of every daily download, with change and month-end flag."""
    return indicators.transform_indicator(_obs(spark, base_dir), "uf_diario")


def table_dolar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated dollar rows of every daily download, with change and 30-row average."""
    return indicators.transform_indicator(_obs(spark, base_dir), "dolar_observado")


def table_imacec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated activity-index rows of every monthly download, with 12-row change."""
    return indicators.transform_indicator(_obs(spark, base_dir), "imacec_mensual")


def rolling_sum(spark: SparkSession, base_dir: str, n: int = 12, places: int = 2) -> DataFrame:
    """Rolling sum of the last n rows of every download of every indicator."""
    return windows.rolling_sum(_obs(spark, base_dir), n, places)


def rolling_mean(spark: SparkSession, base_dir: str, n: int = 30, places: int = 2) -> DataFrame:
    """Moving average of the last n rows of every download of every indicator."""
    return windows.rolling_mean(_obs(spark, base_dir), n, places)


def pct_change(spark: SparkSession, base_dir: str, k: int = 1, places: int = 4) -> DataFrame:
    """Percent change against k rows back in every download of every indicator."""
    return windows.pct_change(_obs(spark, base_dir), k, places)


def month_end_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end flag of every download of every indicator."""
    return windows.month_end_flag(_obs(spark, base_dir))


def last_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last observation of each month in every download of every indicator."""
    return windows.last_per_month(_obs(spark, base_dir))


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar columns of every dated observation."""
    return windows.calendar_columns(_obs(spark, base_dir))


def transform_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routing and gate decision of every download."""
    return indicators.download_gate(_obs(spark, base_dir))


_WIN = f"PARTITION BY {DOWNLOAD} ORDER BY fecha, valor"


def _exact_sum(n: int) -> str:
    return (
        f"CAST(sum(CAST(valor::VARCHAR AS DECIMAL(38,18))) OVER (w ROWS BETWEEN {n - 1} PRECEDING "
        "AND CURRENT ROW) AS DOUBLE)"
    )


def _clean(indicador: str | None = None, source: str = "observations") -> str:
    where = CLEAN if indicador is None else f"indicador = '{indicador}' AND {CLEAN}"
    return f"SELECT {DOWNLOAD}, fecha, valor FROM {source} WHERE {where}"


_YM = "CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes"

def curated_rows_sql(indicador: str, source: str = "observations") -> str:
    """SQL of an indicator's transform over every download of a source relation."""
    if indicador == "ipc_variacion_mensual":
        return f"""
WITH w AS (
  SELECT *, {_exact_sum(12)} AS s, row_number() OVER w AS rn
  FROM ({_clean(indicador, source)}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, {_YM}, {month_name('fecha')} AS mes_nombre,
  valor AS variacion_mensual,
  CASE WHEN rn >= 12 THEN {round_even('s', 2)} END AS variacion_anual
FROM w
"""
    if indicador == "uf_diario":
        return f"""
WITH w AS (
  SELECT *, lag(valor) OVER w AS prev, lead(fecha) OVER w AS nxt
  FROM ({_clean(indicador, source)}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, {_YM}, valor AS valor_uf,
  {pct('valor', 'prev', 4)} AS variacion_diaria_pct,
  (nxt IS NULL OR date_trunc('month', nxt) <> date_trunc('month', fecha)) AS es_fin_de_mes
FROM w
"""
    if indicador == "dolar_observado":
        return f"""
WITH w AS (
  SELECT *, lag(valor) OVER w AS prev, {_exact_sum(30)} AS s, row_number() OVER w AS rn
  FROM ({_clean(indicador, source)}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, {_YM}, valor AS valor_dolar,
  {pct('valor', 'prev', 4)} AS variacion_diaria_pct,
  CASE WHEN rn >= 30 THEN {round_even('s / 30.0', 2)} END AS promedio_30d
FROM w
"""
    return f"""
WITH w AS (
  SELECT *, lag(valor, 12) OVER w AS prev
  FROM ({_clean(indicador, source)}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, {_YM}, {month_name('fecha')} AS mes_nombre,
  valor AS indice_imacec, {pct('valor', 'prev', 2)} AS variacion_anual_pct
FROM w
"""


TABLE_IPC_SQL = curated_rows_sql("ipc_variacion_mensual")
TABLE_UF_SQL = curated_rows_sql("uf_diario")
TABLE_DOLAR_SQL = curated_rows_sql("dolar_observado")
TABLE_IMACEC_SQL = curated_rows_sql("imacec_mensual")

ROLLING_SUM_SQL = f"""
WITH w AS (
  SELECT *, {_exact_sum(12)} AS s, row_number() OVER w AS rn
  FROM ({_clean()}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, valor, CASE WHEN rn >= 12 THEN {round_even('s', 2)} END AS rolling_sum
FROM w
"""

ROLLING_MEAN_SQL = f"""
WITH w AS (
  SELECT *, {_exact_sum(30)} AS s, row_number() OVER w AS rn
  FROM ({_clean()}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, valor,
  CASE WHEN rn >= 30 THEN {round_even('s / 30.0', 2)} END AS rolling_mean
FROM w
"""

PCT_CHANGE_SQL = f"""
WITH w AS (
  SELECT *, lag(valor) OVER w AS prev FROM ({_clean()}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, valor, {pct('valor', 'prev', 4)} AS pct_change FROM w
"""

MONTH_END_FLAG_SQL = f"""
WITH w AS (
  SELECT *, lead(fecha) OVER w AS nxt FROM ({_clean()}) WINDOW w AS ({_WIN}))
SELECT {DOWNLOAD}, fecha, valor,
  (nxt IS NULL OR date_trunc('month', nxt) <> date_trunc('month', fecha)) AS es_fin_de_mes
FROM w
"""

LAST_PER_MONTH_SQL = f"""
SELECT {DOWNLOAD}, CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes,
  max(fecha) AS fecha, arg_max(valor, (fecha, valor)) AS valor
FROM ({_clean()}) GROUP BY ALL
"""

CALENDAR_COLUMNS_SQL = f"""
SELECT serie_id, run_id, fecha, valor, {_YM},
  CAST(date_trunc('month', fecha) AS DATE) AS mes_inicio, {month_name('fecha')} AS mes_nombre
FROM observations WHERE fecha IS NOT NULL
"""

TRANSFORM_DISPATCH_SQL = f"""
WITH s AS (
  SELECT {DOWNLOAD}, max(indicador) AS indicador,
    count(*) FILTER (WHERE {CLEAN}) AS n_rows,
    max(fecha) FILTER (WHERE {CLEAN}) AS max_fecha
  FROM observations GROUP BY ALL),
r AS (
  SELECT *, CASE indicador WHEN 'ipc_variacion_mensual' THEN 'ipc_mensual'
    WHEN 'uf_diario' THEN 'uf_diario' WHEN 'dolar_observado' THEN 'dolar_diario'
    WHEN 'imacec_mensual' THEN 'imacec_mensual' END AS tabla
  FROM s)
SELECT {DOWNLOAD}, indicador, tabla, n_rows, max_fecha,
  CASE WHEN tabla IS NULL THEN 'unrouted'
       WHEN n_rows = 0 OR max_fecha > CAST(timezone('UTC', descargado_en) AS DATE) THEN 'rejected'
       ELSE 'passed' END AS status
FROM r
"""
