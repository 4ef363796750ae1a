"""Reporting jobs over the four curated tables, published as session views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.operators import views
from tsindicators.schemas import CURATED_TABLES
from tsindicators.sources import sinks
from tsindicators.sources.tables import read_table


def curated(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four curated tables; a table not written yet reads as empty."""
    return {name: read_table(spark, base_dir, name, missing_ok=True) for name in CURATED_TABLES}


def _summary(spark: SparkSession, base_dir: str, sort: bool = True) -> DataFrame:
    t = curated(spark, base_dir)
    return views.monthly_summary(
        t["ipc_mensual"], t["imacec_mensual"], t["uf_diario"], t["dolar_diario"], sort=sort
    )


def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly reporting view: consumer-price months with activity, UF and dollar."""
    return views.publish(_summary(spark, base_dir), "vw_resumen_mensual")


def latest_report_month(spark: SparkSession, base_dir: str) -> Column:
    """Greatest stored consumer-price date, as a scalar subquery: the default 'as of'."""
    return read_table(spark, base_dir, "ipc_mensual", missing_ok=True).agg(F.max("fecha")).scalar()


def trailing_13_months(
    spark: SparkSession, base_dir: str, as_of: dt.date | str | Column | None = None
) -> DataFrame:
    """The monthly summary of the last 13 calendar months before ``as_of``, newest first.

    ``as_of`` defaults to the latest stored consumer-price month, never the
    machine clock, so a report is reproducible from the tables alone; the
    default is a scalar subquery, so building the report runs no job.
    """
    if as_of is None:
        as_of = latest_report_month(spark, base_dir)
    out = views.trailing_months(_summary(spark, base_dir, sort=False), as_of)
    return views.publish(out, "vw_ultimos_13_meses")


def uf_monthly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """UF mean, minimum, maximum and range per territory and month."""
    uf = read_table(spark, base_dir, "uf_diario", missing_ok=True)
    return views.publish(views.uf_monthly_stats(uf), "vw_uf_anual")


def ipc_yearly_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly inflation per territory as the simple sum of monthly rates."""
    ipc = read_table(spark, base_dir, "ipc_mensual", missing_ok=True)
    return views.publish(views.ipc_yearly_inflation(ipc), "vw_ipc_acumulado_anual")


def dolar_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly dollar mean, minimum and maximum per territory."""
    dolar = read_table(spark, base_dir, "dolar_diario", missing_ok=True)
    return views.publish(views.dolar_monthly(dolar), "vw_dolar_mensual")


def uf_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """UF on the last stored day of each month per territory."""
    uf = read_table(spark, base_dir, "uf_diario", missing_ok=True)
    return views.publish(views.uf_month_end(uf), "vw_uf_mensual")


def latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stored value of every indicator of every territory."""
    return views.publish(views.latest_values(curated(spark, base_dir)), "vw_kpis_actuales")


def daily_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """UF and dollar value of every calendar day per territory, weekends and holidays included."""
    t = curated(spark, base_dir)
    return views.daily_conversion_rates(t["uf_diario"], t["dolar_diario"])


def write_conversion_rates(spark: SparkSession, base_dir: str, target_dir: str) -> str:
    """Write the daily conversion rates, clustered by territory and sorted by day."""
    rates = daily_conversion_rates(spark, base_dir)
    return sinks.write_table(rates, target_dir, "conversion_rates", ("territorio",), ("territorio", "fecha"))


def dolar_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the monthly dollar mean against the previous calendar month."""
    dolar = read_table(spark, base_dir, "dolar_diario", missing_ok=True)
    return views.month_over_month(views.dolar_monthly(dolar))


def cross_territory_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per indicator and month, the spread of month-end values across territories."""
    return views.cross_territory_spread(curated(spark, base_dir))


def kpi_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One KPI row per territory with its latest values."""
    return views.publish(views.kpi_cards(curated(spark, base_dir)), "vw_kpi_cards")


def publish_reporting_views(
    spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None
) -> list[str]:
    """Publish every reporting view over the curated tables as session views.

    A SQL client of the session (a dashboard connector, a notebook) then
    queries them by name; each view replaces any earlier one.
    """
    jobs = [
        monthly_summary,
        uf_monthly_stats,
        ipc_yearly_inflation,
        dolar_monthly,
        uf_month_end,
        latest_values,
        kpi_cards,
    ]
    for job in jobs:
        job(spark, base_dir)
    trailing_13_months(spark, base_dir, as_of)
    names = [
        "vw_resumen_mensual",
        "vw_uf_anual",
        "vw_ipc_acumulado_anual",
        "vw_dolar_mensual",
        "vw_uf_mensual",
        "vw_kpis_actuales",
        "vw_kpi_cards",
        "vw_ultimos_13_meses",
    ]
    return names


UF_MONTHLY_STATS_SQL = """
SELECT territorio, anio, mes,
  CAST(sum(CAST(valor_uf::VARCHAR AS DECIMAL(38,18))) AS DOUBLE) / count(*) AS uf_promedio_mes,
  min(valor_uf) AS uf_min_mes, max(valor_uf) AS uf_max_mes,
  max(valor_uf) - min(valor_uf) AS uf_rango_mes
FROM uf_diario GROUP BY ALL ORDER BY ALL
"""

IPC_YEARLY_INFLATION_SQL = """
SELECT territorio, anio,
  CAST(round(sum(CAST(variacion_mensual::VARCHAR AS DECIMAL(38,18))), 2) AS DOUBLE) AS inflacion_anual_pct,
  count(*) AS meses_con_dato
FROM ipc_mensual GROUP BY ALL ORDER BY ALL
"""

DOLAR_MONTHLY_SQL = """
SELECT territorio, CAST(date_trunc('month', fecha) AS DATE) AS fecha,
  CAST(sum(CAST(valor_dolar::VARCHAR AS DECIMAL(38,18))) AS DOUBLE) / count(*) AS dolar_promedio,
  min(valor_dolar) AS dolar_min, max(valor_dolar) AS dolar_max
FROM dolar_diario GROUP BY ALL
"""

UF_MONTH_END_SQL = """
SELECT territorio, max(fecha) AS fecha, arg_max(valor_uf, (fecha, valor_uf)) AS uf_fin_mes
FROM uf_diario GROUP BY territorio, date_trunc('month', fecha)
"""

LATEST_VALUES_SQL = """
WITH u AS (
  SELECT territorio, 'ipc_variacion_mensual' AS indicador, fecha, variacion_mensual AS valor
  FROM ipc_mensual
  UNION ALL SELECT territorio, 'uf_diario', fecha, valor_uf FROM uf_diario
  UNION ALL SELECT territorio, 'dolar_observado', fecha, valor_dolar FROM dolar_diario
  UNION ALL SELECT territorio, 'imacec_mensual', fecha, indice_imacec FROM imacec_mensual)
SELECT territorio, indicador, max(fecha) AS fecha, arg_max(valor, (fecha, valor)) AS valor
FROM u GROUP BY ALL
"""

DOLAR_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({DOLAR_MONTHLY_SQL})
SELECT m.territorio, m.fecha, m.dolar_promedio,
  CASE WHEN p.dolar_promedio <> 0
    THEN (m.dolar_promedio - p.dolar_promedio) / p.dolar_promedio * 100.0 END
    AS dolar_variacion_mom_pct
FROM m LEFT JOIN m p ON p.territorio = m.territorio
  AND p.fecha = CAST(m.fecha - INTERVAL 1 MONTH AS DATE)
"""

KPI_CARDS_SQL = f"""
WITH t AS (
  SELECT territorio FROM ipc_mensual UNION SELECT territorio FROM uf_diario
  UNION SELECT territorio FROM dolar_diario UNION SELECT territorio FROM imacec_mensual),
uf AS (SELECT territorio, max(fecha) AS f,
  arg_max(valor_uf, (fecha, valor_uf, variacion_diaria_pct, es_fin_de_mes)) AS v
  FROM uf_diario GROUP BY ALL),
d AS (SELECT territorio, max(fecha) AS f,
  arg_max(valor_dolar, (fecha, valor_dolar, variacion_diaria_pct, promedio_30d)) AS v
  FROM dolar_diario GROUP BY ALL),
im AS (SELECT territorio, max(fecha) AS f,
  arg_max(indice_imacec, (fecha, indice_imacec, variacion_anual_pct)) AS v,
  arg_max(variacion_anual_pct, (fecha, indice_imacec, variacion_anual_pct)) AS c
  FROM imacec_mensual GROUP BY ALL),
ip AS (SELECT territorio, max(fecha) AS f,
  arg_max(variacion_anual, (fecha, variacion_mensual, variacion_anual)) AS c
  FROM ipc_mensual GROUP BY ALL),
mom AS (SELECT territorio, arg_max(dolar_variacion_mom_pct, fecha) AS c
  FROM ({DOLAR_MONTH_OVER_MONTH_SQL}) GROUP BY ALL)
SELECT t.territorio, uf.f AS uf_fecha, uf.v AS uf_valor, d.f AS dolar_fecha, d.v AS dolar_valor,
  im.f AS imacec_fecha, im.v AS imacec_valor, im.c AS imacec_variacion_anual_pct,
  ip.f AS ipc_fecha, ip.c AS ipc_variacion_anual, mom.c AS dolar_variacion_mom_pct
FROM t LEFT JOIN uf USING (territorio) LEFT JOIN d USING (territorio)
  LEFT JOIN im USING (territorio) LEFT JOIN ip USING (territorio) LEFT JOIN mom USING (territorio)
"""

CROSS_TERRITORY_SPREAD_SQL = """
WITH u AS (
  SELECT territorio, 'ipc_variacion_mensual' AS indicador, fecha, variacion_mensual AS valor
  FROM ipc_mensual
  UNION ALL SELECT territorio, 'uf_diario', fecha, valor_uf FROM uf_diario
  UNION ALL SELECT territorio, 'dolar_observado', fecha, valor_dolar FROM dolar_diario
  UNION ALL SELECT territorio, 'imacec_mensual', fecha, indice_imacec FROM imacec_mensual),
l AS (
  SELECT indicador, CAST(date_trunc('month', fecha) AS DATE) AS mes_inicio, territorio,
    arg_max(valor, (fecha, valor)) AS v
  FROM u GROUP BY ALL)
SELECT indicador, mes_inicio, count(*) AS n_territorios, min(v) AS min_valor,
  max(v) AS max_valor, max(v) - min(v) AS spread
FROM l GROUP BY ALL
"""

DAILY_CONVERSION_RATES_SQL = """
WITH u AS (SELECT territorio, fecha, max(valor_uf) AS valor_uf FROM uf_diario WHERE NOT isnan(valor_uf) GROUP BY ALL),
d AS (SELECT territorio, fecha, max(valor_dolar) AS valor_dolar FROM dolar_diario WHERE NOT isnan(valor_dolar) GROUP BY ALL),
r AS (
  SELECT territorio, min(fecha) AS a, max(fecha) AS b
  FROM (SELECT territorio, fecha FROM u UNION ALL SELECT territorio, fecha FROM d) GROUP BY ALL),
c AS (SELECT territorio, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS fecha FROM r)
SELECT c.territorio, c.fecha, u.valor_uf, u.fecha AS fecha_uf, d.valor_dolar, d.fecha AS fecha_dolar,
  CASE WHEN d.valor_dolar <> 0 THEN u.valor_uf / d.valor_dolar END AS uf_en_dolares
FROM c ASOF LEFT JOIN u ON c.territorio = u.territorio AND c.fecha >= u.fecha
ASOF LEFT JOIN d ON c.territorio = d.territorio AND c.fecha >= d.fecha
"""
