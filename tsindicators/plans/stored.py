"""Jobs that check the curated tables, or rebuild them from current downloaded values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.functions.calendar import utc_date
from tsindicators.operators import stored, vintage
from tsindicators.operators.dealing import grouping_tasks
from tsindicators.operators.indicators import SPECS_BY_TABLE
from tsindicators.plans.ingest import PARSE_OBSERVATIONS_SQL
from tsindicators.plans.sqlparts import CLEAN, pct, round_even, utc_day
from tsindicators.plans.vintage import CURRENT_VALUES_SQL
from tsindicators.plans.views import curated
from tsindicators.schemas import UF_DIARIO
from tsindicators.session import shared_dir
from tsindicators.sources import sinks
from tsindicators.sources.responses import parse_observations
from tsindicators.sources.tables import read_table


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintage.current_values(read_table(spark, base_dir, "observations"))


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series_catalog")


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest stored date of every territory in every curated table."""
    return stored.high_water_mark(curated(spark, base_dir))


def duplicate_stored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates stored more than once for a territory in any curated table."""
    return stored.duplicate_stored_rows(curated(spark, base_dir))


def stale_month_end_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored UF months flagged as month end on more than one date."""
    return stored.stale_month_end_flags(read_table(spark, base_dir, "uf_diario", missing_ok=True))


def late_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current values at or before the stored mark that never reached the stored table."""
    return stored.late_observations(
        _current(spark, base_dir), _catalog(spark, base_dir), curated(spark, base_dir)
    )


def stored_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values that differ from the current downloaded values."""
    return stored.stored_revisions(
        _current(spark, base_dir), _catalog(spark, base_dir), curated(spark, base_dir)
    )


def latest_download_day(spark: SparkSession, base_dir: str) -> Column:
    """UTC date of the newest download, as a scalar subquery: the default 'as of' of rebuilds."""
    obs = read_table(spark, base_dir, "observations")
    return obs.agg(utc_date(F.max("descargado_en"))).scalar()


def rebuild_uf_from_vintage(
    spark: SparkSession, base_dir: str, as_of: dt.date | str | Column | None = None
) -> DataFrame:
    """Each territory's UF table restated from current values up to ``as_of``."""
    if as_of is None:
        as_of = latest_download_day(spark, base_dir)
    return stored.rebuild_uf(_current(spark, base_dir), _catalog(spark, base_dir), as_of)


def replace_uf_from_vintage(
    spark: SparkSession, base_dir: str, target_dir: str, as_of: dt.date | str | Column | None = None
) -> None:
    """Replace the stored UF rows of each rebuilt territory; stopped at any step, no row is lost."""
    rebuilt = rebuild_uf_from_vintage(spark, base_dir, as_of)
    uf = read_table(spark, target_dir, "uf_diario", missing_ok=True)
    sinks.replace_table(stored.with_rebuilt_territories(uf, rebuilt), target_dir, "uf_diario", UF_DIARIO)


def _everything_landed(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """Newest value of each date in all downloads, landed answers and stored tables."""
    columns = ("serie_id", "run_id", "descargado_en", "fecha", "valor")
    obs, responses = read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "responses")
    answers = parse_observations(read_table(spark, base_dir, "fetch_requests"), responses)
    downloads = obs.select(*columns).unionByName(answers.select(*columns))
    tables = curated(spark, target_dir)
    tasks = grouping_tasks(obs, responses)
    return stored.rebuilt_values(downloads, _catalog(spark, base_dir), tables, tasks)


def rebuild_stored_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that all four curated tables have once everything landed is processed again."""
    return stored.rebuild_report(_everything_landed(spark, base_dir, base_dir))


def replace_stored_tables(spark: SparkSession, base_dir: str, target_dir: str) -> None:
    """Rebuild the curated tables under ``target_dir`` from everything landed in ``base_dir``.

    Each table is switched to its new rows once these are complete. A run that was stopped
    leaves every table whole, old or new, and the next run changes nothing that is done.
    """
    shared_dir(spark)
    values = _everything_landed(spark, base_dir, target_dir).checkpoint()
    for table, spec in SPECS_BY_TABLE.items():
        sinks.replace_table(stored.rebuilt_table(values, spec), target_dir, table, spec.schema)


def monthly_summary_from_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cross-indicator summary straight from current downloaded values."""
    return stored.summary_from_current(_current(spark, base_dir), _catalog(spark, base_dir))


_STACKED = """
  SELECT 'ipc_mensual' AS tabla, territorio, fecha, variacion_mensual AS valor FROM ipc_mensual
  UNION ALL SELECT 'uf_diario', territorio, fecha, valor_uf FROM uf_diario
  UNION ALL SELECT 'dolar_diario', territorio, fecha, valor_dolar FROM dolar_diario
  UNION ALL SELECT 'imacec_mensual', territorio, fecha, indice_imacec FROM imacec_mensual
"""

_ROUTED = f"""
  SELECT v.serie_id, v.fecha, v.valor, c.territorio, c.indicador,
    CASE c.indicador WHEN 'ipc_variacion_mensual' THEN 'ipc_mensual'
      WHEN 'uf_diario' THEN 'uf_diario' WHEN 'dolar_observado' THEN 'dolar_diario'
      WHEN 'imacec_mensual' THEN 'imacec_mensual' END AS tabla
  FROM ({CURRENT_VALUES_SQL}) v JOIN series_catalog c USING (serie_id)
"""

HIGH_WATER_MARK_SQL = f"""
SELECT tabla, territorio, max(fecha) AS hwm, count(*) AS n_rows FROM ({_STACKED}) GROUP BY ALL
"""


def _dups(table: str) -> str:
    return (
        f"SELECT '{table}' AS tabla, territorio, fecha, count(*) AS n_rows, "
        f"count(DISTINCT t) AS n_distinct FROM (SELECT *, {table} AS t FROM {table}) "
        "GROUP BY ALL HAVING count(*) >= 2"
    )


DUPLICATE_STORED_ROWS_SQL = " UNION ALL ".join(
    _dups(t) for t in ("ipc_mensual", "uf_diario", "dolar_diario", "imacec_mensual")
)

STALE_MONTH_END_FLAGS_SQL = """
SELECT territorio, anio, mes,
  count(DISTINCT fecha) FILTER (WHERE es_fin_de_mes) AS n_flagged_dates,
  min(fecha) FILTER (WHERE es_fin_de_mes) AS first_flagged,
  max(fecha) FILTER (WHERE es_fin_de_mes) AS last_flagged,
  max(fecha) AS last_fecha
FROM uf_diario GROUP BY ALL
HAVING count(DISTINCT fecha) FILTER (WHERE es_fin_de_mes) >= 2
"""

LATE_OBSERVATIONS_SQL = f"""
WITH s AS ({_STACKED}),
h AS (SELECT tabla, territorio, max(fecha) AS hwm FROM s GROUP BY ALL)
SELECT r.tabla, r.territorio, r.serie_id, r.fecha, r.valor, h.hwm
FROM ({_ROUTED}) r JOIN h USING (tabla, territorio)
WHERE r.tabla IS NOT NULL AND r.fecha <= h.hwm
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.tabla = r.tabla AND s.territorio = r.territorio
                  AND s.fecha = r.fecha)
"""

STORED_REVISIONS_SQL = f"""
WITH s AS (SELECT DISTINCT tabla, territorio, fecha, valor AS stored_valor FROM ({_STACKED}))
SELECT s.tabla, s.territorio, r.serie_id, s.fecha, s.stored_valor, r.valor AS current_valor,
  r.valor - s.stored_valor AS change
FROM s JOIN ({_ROUTED}) r USING (tabla, territorio, fecha)
WHERE r.valor <> s.stored_valor
"""

REBUILD_UF_FROM_VINTAGE_SQL = f"""
WITH v AS (
  SELECT x.*, c.territorio FROM ({CURRENT_VALUES_SQL}) x JOIN series_catalog c USING (serie_id)
  WHERE x.indicador = 'uf_diario'
    AND x.fecha <= (SELECT CAST(timezone('UTC', max(descargado_en)) AS DATE) FROM observations)),
w AS (SELECT *, lag(valor) OVER w AS prev, lead(fecha) OVER w AS nxt
      FROM v WINDOW w AS (PARTITION BY serie_id ORDER BY fecha))
SELECT territorio, serie_id, fecha, CAST(year(fecha) AS BIGINT) AS anio,
  CAST(month(fecha) AS BIGINT) AS mes, valor AS valor_uf,
  {pct('valor', 'prev', 4)} AS variacion_diaria_pct,
  (nxt IS NULL OR date_trunc('month', nxt) <> date_trunc('month', fecha)) AS es_fin_de_mes
FROM w
"""

MONTHLY_SUMMARY_FROM_VINTAGE_SQL = f"""
WITH v AS (
  SELECT x.serie_id, x.fecha, x.valor, c.territorio, c.indicador,
    CAST(year(x.fecha) AS BIGINT) AS anio, CAST(month(x.fecha) AS BIGINT) AS mes
  FROM ({CURRENT_VALUES_SQL}) x JOIN series_catalog c USING (serie_id)),
ipc AS (
  SELECT *, CAST(sum(CAST(valor::VARCHAR AS DECIMAL(38,18))) OVER (w ROWS BETWEEN 11 PRECEDING
      AND CURRENT ROW) AS DOUBLE) AS s, row_number() OVER w AS rn
  FROM v WHERE indicador = 'ipc_variacion_mensual'
  WINDOW w AS (PARTITION BY serie_id ORDER BY fecha)),
im AS (
  SELECT territorio, fecha, valor AS indice_imacec,
    {pct('valor', 'lag(valor, 12) OVER (PARTITION BY serie_id ORDER BY fecha)', 2)}
      AS imacec_variacion_anual
  FROM v WHERE indicador = 'imacec_mensual'),
uf AS (SELECT serie_id, territorio, anio, mes, arg_max(valor, fecha) AS uf_fin_mes
       FROM v WHERE indicador = 'uf_diario' GROUP BY ALL),
d AS (SELECT serie_id, territorio, anio, mes, arg_max(valor, fecha) AS dolar_fin_mes
      FROM v WHERE indicador = 'dolar_observado' GROUP BY ALL)
SELECT ipc.territorio, ipc.fecha, ipc.anio, ipc.mes, ipc.valor AS ipc_variacion_mensual,
  CASE WHEN rn >= 12 THEN {round_even('s', 2)} END AS ipc_variacion_anual,
  im.indice_imacec, im.imacec_variacion_anual, uf.uf_fin_mes, d.dolar_fin_mes
FROM ipc
LEFT JOIN im ON im.territorio = ipc.territorio AND im.fecha = ipc.fecha
LEFT JOIN uf ON uf.territorio = ipc.territorio AND uf.anio = ipc.anio AND uf.mes = ipc.mes
LEFT JOIN d ON d.territorio = ipc.territorio AND d.anio = ipc.anio AND d.mes = ipc.mes
"""

REBUILD_STORED_TABLES_SQL = f"""
WITH o AS (
  SELECT serie_id, run_id, descargado_en, fecha, valor FROM observations WHERE {CLEAN}
  UNION ALL SELECT serie_id, run_id, descargado_en, fecha, valor FROM ({PARSE_OBSERVATIONS_SQL})),
ok AS (SELECT serie_id, run_id, descargado_en FROM o GROUP BY ALL HAVING max(fecha) <= {utc_day('descargado_en')}),
r AS (
  SELECT c.territorio, o.*, CASE c.indicador WHEN 'ipc_variacion_mensual' THEN 'ipc_mensual'
    WHEN 'uf_diario' THEN 'uf_diario' WHEN 'dolar_observado' THEN 'dolar_diario'
    WHEN 'imacec_mensual' THEN 'imacec_mensual' END AS tabla
  FROM o SEMI JOIN ok USING (serie_id, run_id, descargado_en) JOIN series_catalog c ON c.serie_id = o.serie_id),
n AS (
  SELECT tabla, territorio, fecha, arg_max(valor, (descargado_en, run_id, valor)) AS valor
  FROM r WHERE tabla IS NOT NULL GROUP BY ALL),
s AS (SELECT tabla, territorio, fecha, max(valor) AS valor FROM ({_STACKED}) WHERE NOT isnan(valor) GROUP BY ALL),
v AS (
  SELECT tabla, territorio, fecha, coalesce(n.valor, s.valor) AS valor
  FROM n FULL JOIN s USING (tabla, territorio, fecha)),
w AS (
  SELECT *, row_number() OVER o AS rn, lag(valor) OVER o AS prev, lag(valor, 12) OVER o AS prev12,
    lead(fecha) OVER o AS nxt,
    CAST(sum(CAST(valor::VARCHAR AS DECIMAL(38,18))) OVER (o ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE) AS s12,
    CAST(sum(CAST(valor::VARCHAR AS DECIMAL(38,18))) OVER (o ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS DOUBLE) AS s30
  FROM v WINDOW o AS (PARTITION BY tabla, territorio ORDER BY fecha))
SELECT tabla, territorio, fecha, valor,
  CASE tabla WHEN 'ipc_mensual' THEN CASE WHEN rn >= 12 THEN {round_even('s12', 2)} END
    WHEN 'imacec_mensual' THEN {pct('valor', 'prev12', 2)} ELSE {pct('valor', 'prev', 4)} END AS variacion,
  CASE WHEN tabla = 'dolar_diario' AND rn >= 30 THEN {round_even('s30 / 30.0', 2)} END AS promedio_30d,
  CASE WHEN tabla = 'uf_diario'
    THEN nxt IS NULL OR date_trunc('month', nxt) <> date_trunc('month', fecha) END AS es_fin_de_mes
FROM w
"""
