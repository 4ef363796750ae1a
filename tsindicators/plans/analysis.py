"""Analysis jobs: real prices, seasonal adjustment, co-movement and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsindicators.operators import analysis
from tsindicators.plans.sqlparts import month_values
from tsindicators.plans.views import DOLAR_MONTHLY_SQL, UF_MONTH_END_SQL, curated
from tsindicators.plans.vintage import CURRENT_VALUES_SQL
from tsindicators.sources.tables import read_table


def constant_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every territory's dollar and UF in money of 2018."""
    t = curated(spark, base_dir)
    return analysis.constant_prices(t["ipc_mensual"], t["uf_diario"], t["dolar_diario"])


def seasonally_adjusted_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every territory's activity index without its yearly pattern."""
    return analysis.seasonally_adjusted_activity(curated(spark, base_dir)["imacec_mensual"])


def lead_lag_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the monthly changes of a territory's indicators go together up to a year apart."""
    changes = analysis.monthly_changes(
        read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "series_catalog")
    )
    return analysis.lead_lag_correlations(changes)


def forecast_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """12-month forecasts of every stored indicator, now and as of a year earlier."""
    return analysis.forecast_indicators(curated(spark, base_dir))


CONSTANT_PRICES_SQL = f"""
WITH r AS ({month_values("ipc_mensual", "variacion_mensual", "variacion_mensual > -100")}),
s AS (SELECT *, k - row_number() OVER (PARTITION BY territorio ORDER BY k) AS run FROM r),
l AS (SELECT *, exp(sum(ln(1 + v / 100)) OVER (PARTITION BY territorio, run ORDER BY k)) AS level FROM s),
b AS (
  SELECT territorio, run, avg(level) AS base FROM l WHERE k // 12 = 2018
  GROUP BY ALL HAVING count(*) = 12),
i AS (
  SELECT territorio, make_date(k // 12, k % 12 + 1, 1) AS fecha, level / base * 100 AS indice_precios
  FROM l LEFT JOIN b USING (territorio, run))
SELECT territorio, fecha, indice_precios, dolar_promedio / indice_precios * 100 AS dolar_real,
  uf_fin_mes / indice_precios * 100 AS uf_real
FROM i
LEFT JOIN (SELECT territorio, fecha, dolar_promedio FROM ({DOLAR_MONTHLY_SQL})) USING (territorio, fecha)
LEFT JOIN (
  SELECT territorio, CAST(date_trunc('month', fecha) AS DATE) AS fecha, uf_fin_mes
  FROM ({UF_MONTH_END_SQL})) USING (territorio, fecha)
"""

SEASONALLY_ADJUSTED_ACTIVITY_SQL = f"""
WITH m AS ({month_values("imacec_mensual", "indice_imacec")}),
t AS (
  SELECT a.territorio, a.k, a.v,
    CASE WHEN count(*) = 13 THEN sum(b.v * CASE WHEN abs(b.k - a.k) = 6 THEN 0.5 ELSE 1 END) / 12 END AS t
  FROM m a JOIN m b ON a.territorio = b.territorio AND b.k BETWEEN a.k - 6 AND a.k + 6
  GROUP BY ALL),
n AS (SELECT territorio, k % 12 AS name, avg(v / t) AS mean FROM t WHERE t <> 0 GROUP BY ALL),
f AS (
  SELECT territorio, name, mean / nullif(avg(mean) OVER p, 0) AS f FROM n
  WINDOW p AS (PARTITION BY territorio) QUALIFY count(*) OVER p = 12),
a AS (
  SELECT t.*, f, v / nullif(f, 0) AS adjusted
  FROM t LEFT JOIN f ON t.territorio = f.territorio AND t.k % 12 = f.name)
SELECT a.territorio, make_date(a.k // 12, a.k % 12 + 1, 1) AS fecha, a.v AS indice_imacec, a.t AS tendencia,
  a.f AS factor_estacional, a.adjusted AS indice_desestacionalizado,
  (a.adjusted - b.adjusted) / nullif(b.adjusted, 0) * 100 AS variacion_mensual_pct
FROM a LEFT JOIN a b ON a.territorio = b.territorio AND a.k = b.k + 1
"""

LEAD_LAG_CORRELATIONS_SQL = f"""
WITH o AS (
  SELECT territorio, c.indicador, fecha, valor
  FROM ({CURRENT_VALUES_SQL}) v JOIN series_catalog c USING (serie_id)),
m AS ({month_values("o", "valor", keys="territorio, indicador")}),
x AS (
  SELECT a.territorio, a.indicador, a.k,
    CASE WHEN a.indicador = 'ipc_variacion_mensual' THEN a.v ELSE a.v - b.v END AS x
  FROM m a LEFT JOIN m b ON a.territorio = b.territorio AND a.indicador = b.indicador AND a.k = b.k + 1)
SELECT a.territorio, a.indicador AS guia, b.indicador AS seguidor, CAST(b.k - a.k AS INTEGER) AS rezago,
  count(*) AS n_meses,
  CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlacion
FROM x a JOIN x b ON a.territorio = b.territorio AND a.indicador <> b.indicador AND b.k BETWEEN a.k AND a.k + 12
WHERE a.x IS NOT NULL AND b.x IS NOT NULL
GROUP BY ALL HAVING count(*) >= 24
"""
