"""Streaming jobs run to completion over the landed tables.

Each job streams the landed table (``trigger(availableNow=True)``), writes
its micro-batches under a fresh folder in the shared checkpoint folder and
returns the final state read back, which equals the batch job of the same
name over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsindicators.plans import ingest, quality, vintage
from tsindicators.plans.sqlparts import CLEAN, utc_day
from tsindicators.plans.views import curated
from tsindicators.schemas import CURATED_TABLES
from tsindicators.session import scratch_path
from tsindicators.sources.tables import read_table, share_tables
from tsindicators.streaming import jobs


def landing_glob(base_dir: str, name: str) -> str:
    """File-stream path of a landed table: its Parquet file and any landed beside it."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"


def _dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = scratch_path(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_parse_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observations parsed from the response stream."""
    out, ck = _dirs(spark, "stream-parse")
    requests = read_table(spark, base_dir, "fetch_requests")
    jobs.parse_response_stream(spark, landing_glob(base_dir, "responses"), requests, out, ck)
    return jobs.read_parsed(spark, out)


def stream_latest_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-values table kept up to date from the observation stream."""
    out, ck = _dirs(spark, "stream-vintage")
    jobs.current_values_stream(spark, landing_glob(base_dir, "observations"), out, ck)
    return jobs.read_current_values(spark, out)


def stream_run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run counts kept current from the observation stream."""
    out, ck = _dirs(spark, "stream-counts")
    jobs.run_counts_stream(spark, landing_glob(base_dir, "observations"), out, ck)
    return jobs.read_run_counts(spark, out)


def stream_quality_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per streamed download holding dates after its download day."""
    out, ck = _dirs(spark, "stream-alerts")
    jobs.quality_alert_stream(spark, landing_glob(base_dir, "observations"), out, ck)
    return jobs.read_alerts(spark, out)


def streaming_refresh(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append what landed responses bring to the curated tables; return the appended rows.

    The tables are read from ``base_dir``. With ``warehouse`` the streamed rows become
    part of the tables there, which may be the same folder. Otherwise they become part
    of tables in the shared checkpoint folder that share all other rows with
    the given ones, which stay as they are.
    """
    out, ck = _dirs(spark, "stream-refresh")
    if warehouse is None:
        warehouse = scratch_path(spark, "refreshed")
        share_tables(spark, base_dir, warehouse, CURATED_TABLES)
    jobs.refresh_stream(
        spark,
        landing_glob(base_dir, "responses"),
        read_table(spark, base_dir, "fetch_requests"),
        read_table(spark, base_dir, "series_catalog"),
        curated(spark, warehouse),
        out,
        ck,
    )
    jobs.publish_refreshed_tables(spark, warehouse, out)
    return jobs.read_refresh_rows(spark, out)


STREAM_PARSE_RESPONSES_SQL = ingest.PARSE_OBSERVATIONS_SQL
STREAM_LATEST_VINTAGE_SQL = vintage.LATEST_VINTAGE_SQL
STREAM_QUALITY_ALERTS_SQL = quality.FUTURE_DATED_DOWNLOADS_SQL
STREAM_RUN_COUNTS_SQL = f"""
WITH d AS (
  SELECT run_id, serie_id, descargado_en, count(*) AS n_rows,
    count(*) FILTER (WHERE {CLEAN}) AS n_clean
  FROM observations GROUP BY ALL)
SELECT run_id, count(*) AS n_downloads, count(DISTINCT serie_id) AS n_series,
  CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_clean) AS BIGINT) AS n_clean_rows
FROM d GROUP BY run_id
"""

STREAMING_REFRESH_SQL = f"""
WITH p AS (
  SELECT x.*, c.territorio,
    CASE c.indicador WHEN 'ipc_variacion_mensual' THEN 'ipc_mensual'
      WHEN 'uf_diario' THEN 'uf_diario' WHEN 'dolar_observado' THEN 'dolar_diario'
      WHEN 'imacec_mensual' THEN 'imacec_mensual' END AS tabla
  FROM ({ingest.PARSE_OBSERVATIONS_SQL}) x JOIN series_catalog c USING (serie_id)),
s AS (
  SELECT request_id, tabla, territorio, descargado_en, max(fecha) AS mx FROM p
  WHERE tabla IS NOT NULL GROUP BY ALL HAVING max(fecha) <= {utc_day('descargado_en')}),
st AS (
  SELECT 'ipc_mensual' AS tabla, territorio, max(fecha) AS hwm FROM ipc_mensual GROUP BY ALL
  UNION ALL SELECT 'uf_diario', territorio, max(fecha) FROM uf_diario GROUP BY ALL
  UNION ALL SELECT 'dolar_diario', territorio, max(fecha) FROM dolar_diario GROUP BY ALL
  UNION ALL SELECT 'imacec_mensual', territorio, max(fecha) FROM imacec_mensual GROUP BY ALL),
m AS (
  SELECT s.request_id, greatest(max(mx) OVER (PARTITION BY tabla, territorio
      ORDER BY descargado_en, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    st.hwm) AS mark
  FROM s LEFT JOIN st USING (tabla, territorio))
SELECT p.tabla, p.territorio, p.serie_id, p.fecha, p.valor, p.request_id
FROM p JOIN m USING (request_id) WHERE m.mark IS NULL OR p.fecha > m.mark
"""
