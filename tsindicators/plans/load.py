"""Load jobs: incremental appends, history replay, whole refresh runs and snapshots."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.functions.calendar import utc_date
from tsindicators.operators import indicators, load
from tsindicators.operators.indicators import INDICATORS, SPECS_BY_TABLE, table_of
from tsindicators.operators.stored import high_water_mark
from tsindicators.plans import ingest as ingest_sql
from tsindicators.plans.ingest import latest_request_run
from tsindicators.plans.sqlparts import CLEAN, DOWNLOAD, utc_day
from tsindicators.plans.transforms import curated_rows_sql
from tsindicators.plans.views import curated
from tsindicators.schemas import CURATED_TABLES
from tsindicators.session import scratch_path
from tsindicators.sources import responses as resp
from tsindicators.sources import sinks
from tsindicators.sources.tables import read_table


def _append(spark: SparkSession, base_dir: str, indicador: str) -> DataFrame:
    spec = INDICATORS[indicador]
    return load.incremental_delta(
        read_table(spark, base_dir, "observations"),
        read_table(spark, base_dir, "series_catalog"),
        read_table(spark, base_dir, spec.table, missing_ok=True),
        spec,
    )


def append_ipc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumer-price rows the next incremental load appends to ipc_mensual."""
    return _append(spark, base_dir, "ipc_variacion_mensual")


def append_uf(spark: SparkSession, base_dir: str) -> DataFrame:
    """UF rows the next incremental load appends to uf_diario."""
    return _append(spark, base_dir, "uf_diario")


def append_dolar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dollar rows the next incremental load appends to dolar_diario."""
    return _append(spark, base_dir, "dolar_observado")


def append_imacec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity-index rows the next incremental load appends to imacec_mensual."""
    return _append(spark, base_dir, "imacec_mensual")


def append_with_lookback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dollar rows to append whose change and average continue the stored history."""
    return load.dolar_with_lookback(
        read_table(spark, base_dir, "observations"),
        read_table(spark, base_dir, "series_catalog"),
        read_table(spark, base_dir, "dolar_diario", missing_ok=True),
    )


def load_indicator(
    spark: SparkSession,
    base_dir: str,
    target_dir: str,
    indicador: str,
    lookback: bool = False,
    snapshot_root: str | None = None,
    run_time: dt.datetime | None = None,
) -> int:
    """Append one indicator's delta to its table under ``target_dir``; return rows appended.

    Observations and the catalog come from ``base_dir``; marks come from the
    target table itself, so a rerun after the append adds nothing. With
    ``lookback`` the new rows' metrics continue the stored history. All
    transformed rows, new or not, are first written as JSON under the time of the
    run, in ``snapshot_root`` or else in the target.
    """
    spec = INDICATORS[indicador]
    stored = read_table(spark, target_dir, spec.table, missing_ok=True)
    obs = read_table(spark, base_dir, "observations")
    catalog = read_table(spark, base_dir, "series_catalog")
    rows = load.transformed_batch(obs, catalog, spec).select(*spec.columns)
    sinks.json_snapshot(rows, snapshot_root or target_dir, indicador, run_time or dt.datetime.now(dt.timezone.utc))
    if lookback:
        delta = load.incremental_delta_with_lookback(obs, catalog, stored, spec)
    else:
        delta = load.incremental_delta(obs, catalog, stored, spec)
    return sinks.incremental_load(spark, delta, target_dir, spec.table, spec.schema)


def replay_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a chain of monthly loads would append, replaying every download in time order."""
    marks = high_water_mark(curated(spark, base_dir)).select("tabla", "territorio", "hwm")
    return load.replay_history(
        read_table(spark, base_dir, "observations"),
        read_table(spark, base_dir, "series_catalog"),
        marks,
    )


def write_replay(spark: SparkSession, base_dir: str, target_dir: str) -> dict[str, int]:
    """Append every replayed row, transformed, to its table under ``target_dir``.

    Marks are read from the target tables, so a replay stopped after some
    tables resumes from them without duplicates.
    """
    obs = read_table(spark, base_dir, "observations")
    catalog = read_table(spark, base_dir, "series_catalog")
    stored = curated(spark, target_dir)
    marks = high_water_mark(stored).select("tabla", "territorio", "hwm")
    dl_marks = load.download_marks(obs, catalog, marks)
    written = {}
    for table in CURATED_TABLES:
        spec = SPECS_BY_TABLE[table]
        mine = dl_marks.where(F.col("tabla") == table)
        rows = obs.join(mine.select(*indicators.DOWNLOAD_KEYS), list(indicators.DOWNLOAD_KEYS), "left_semi")
        transformed = spec.transform(rows, indicators.DOWNLOAD_KEYS)
        delta = (
            transformed.join(mine, list(indicators.DOWNLOAD_KEYS))
            .where(F.col("mark").isNull() | (F.col("fecha") > F.col("mark")))
            .select(*spec.columns)
        )
        written[table] = sinks.incremental_load(spark, delta, target_dir, table, spec.schema)
    return written


def _run_requests(requests: DataFrame, run_id: int | Column) -> DataFrame:
    return requests.where(F.col("run_id") == F.lit(run_id))


def _answers_to(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The landed responses of some requests, so that no other body is parsed."""
    return responses.join(requests.select("request_id").distinct(), "request_id", "left_semi")


def answers_of(requests: DataFrame, responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each request of a run with the items of its answer, its series and the table that they belong to.

    Every body is parsed once: a request has a row for each item, or a single one
    without a date if it has no item. Without an answer the status is 'missing'.
    """
    asked = requests.select("request_id", "run_id", "serie_id").join(
        catalog.select("serie_id", "indicador", "territorio"), "serie_id", "left"
    )
    items = resp.answer_items(_answers_to(requests, responses))
    return asked.join(items, "request_id", "left").select(
        "request_id",
        "run_id",
        "serie_id",
        "indicador",
        "territorio",
        table_of("indicador").alias("tabla"),
        F.coalesce("status", F.lit(resp.MISSING)).alias("status"),
        F.col("received_at").alias("descargado_en"),
        "fecha",
        "valor",
    )


def refresh_report(answers: DataFrame, stored: dict[str, DataFrame], as_of: Column | None = None) -> DataFrame:
    """Outcome of every request of a run, judged against the marks before the run.

    First match wins: missing, error or empty answer; unknown series code;
    unrouted indicator; rejected (nothing parsed, or a date after ``as_of``, by default the day
    the answer landed); then no_new_rows or loaded, with the rows appended.
    """
    marks = high_water_mark(stored).select("tabla", "territorio", "hwm")
    parsed = F.col("fecha").isNotNull() & F.col("valor").isNotNull()
    keys = ("request_id", "serie_id", "indicador", "tabla", "territorio", "status", "descargado_en")
    counted = (
        answers.join(marks, ["tabla", "territorio"], "left")
        .groupBy(*keys)
        .agg(
            F.count_if(parsed).alias("n_parsed"),
            F.max(F.when(parsed, F.col("fecha"))).alias("max_fecha"),
            F.count_if(parsed & (F.col("hwm").isNull() | (F.col("fecha") > F.col("hwm")))).alias("n_new"),
        )
    )
    last_day = utc_date("descargado_en") if as_of is None else as_of
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("indicador").isNull(), F.lit("unknown_series"))
        .when(F.col("tabla").isNull(), F.lit("unrouted"))
        .when((F.col("n_parsed") == 0) | (F.col("max_fecha") > last_day), F.lit("rejected"))
        .when(F.col("n_new") > 0, F.lit("loaded"))
        .otherwise(F.lit("no_new_rows"))
    )
    return counted.select(
        "request_id",
        "serie_id",
        "indicador",
        "tabla",
        outcome.alias("status"),
        "n_parsed",
        F.when(outcome == "loaded", F.col("n_new")).otherwise(F.lit(0)).cast("bigint").alias(
            "n_appended"
        ),
    )


def refresh_run(spark: SparkSession, base_dir: str, run_id: int | Column | None = None) -> DataFrame:
    """Report of a whole refresh of one run (default: the newest), without writing."""
    if run_id is None:
        run_id = latest_request_run(spark, base_dir)
    answers = answers_of(
        _run_requests(read_table(spark, base_dir, "fetch_requests"), run_id),
        read_table(spark, base_dir, "responses"),
        read_table(spark, base_dir, "series_catalog"),
    )
    return refresh_report(answers, curated(spark, base_dir))


def execute_refresh(
    spark: SparkSession,
    base_dir: str,
    target_dir: str,
    run_id: int,
    snapshot_root: str | None = None,
    run_time: dt.datetime | None = None,
    as_of: dt.date | None = None,
) -> dict[str, Any]:
    """Run one refresh: parse, tag, transform, gate, snapshot and append new dates.

    Landed tables come from ``base_dir``; curated tables live under
    ``target_dir`` (created if absent) and are the only load state, so a rerun
    or a restart adds no duplicates. Transformed rows, new or not, are first written as
    JSON under ``snapshot_root``, by default the target. Answers with dates after ``as_of``
    (by default the day they landed) are rejected. One failing series never stops the
    others (its outcome is a report row); a failed write stops the run, and
    tables already written stay. Returns ``{"status": "ok" | "error", ...}``
    with the report.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    requests = _run_requests(read_table(spark, base_dir, "fetch_requests"), run_id)
    responses = read_table(spark, base_dir, "responses")
    catalog = read_table(spark, base_dir, "series_catalog")
    sinks.ensure_namespace(spark, target_dir)
    stored = curated(spark, target_dir)
    # Parsed once, and kept where a lost executor does not take it along.
    answers = answers_of(requests, responses, catalog).checkpoint()
    last_day = None if as_of is None else F.lit(as_of)
    report = refresh_report(answers, stored, last_day).checkpoint()
    try:
        appended = {}
        accepted = report.where(F.col("status").isin("loaded", "no_new_rows")).select("request_id")
        rows = answers.where("fecha is not null and valor is not null").join(accepted, "request_id", "left_semi")
        for table in CURATED_TABLES:
            spec = SPECS_BY_TABLE[table]
            transformed = spec.transform(rows.where(F.col("tabla") == table), ("request_id", "serie_id", "territorio"))
            sinks.json_snapshot(transformed, snapshot_root or target_dir, spec.indicador, run_time)
            delta = load.after_mark(transformed, load.territory_marks(stored[table]))
            appended[table] = sinks.incremental_load(
                spark, delta.select(*spec.columns), target_dir, table, spec.schema
            )
        return {"status": "ok", "report": report, "appended": appended}
    except Exception as exc:  # the run stops at the first failed write
        return {"status": "error", "error": f"{type(exc).__name__}: {exc}", "report": report}


def json_snapshot(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Snapshot one landed run's transformed, gated series as JSON; return what was written.

    Every passing download of the run (default: the run of the newest
    download) is transformed, and each indicator's rows, new or not, are
    written once under ``raw/<indicator>/<UTC run time>/`` in the shared
    checkpoint folder. The result reads the snapshot back: one row per
    indicator with its folder and record count.
    """
    obs = read_table(spark, base_dir, "observations")
    if run_id is None:
        newest = obs.agg(F.max(F.struct("descargado_en", "run_id")).alias("r")).first()["r"]
        run_id = newest["run_id"] if newest else -1
    run = obs.where(F.col("run_id") == F.lit(run_id))
    # epoch microseconds, so the folder names the UTC instant whatever the time zones
    micros = run.agg(F.unix_micros(F.min("descargado_en"))).first()[0] or 0
    started = dt.datetime.fromtimestamp(micros / 1_000_000, dt.timezone.utc)
    _, curated_rows = indicators.dispatch(run)
    root = scratch_path(spark, "snapshots")
    parts = []
    for table, rows in curated_rows.items():
        spec = SPECS_BY_TABLE[table]
        path = sinks.json_snapshot(rows, root, spec.indicador, started)
        back = spark.read.schema(rows.schema).json(path)
        parts.append(
            back.groupBy()
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(
                F.lit(run_id).cast("bigint").alias("run_id"),
                F.lit(spec.indicador).alias("indicador"),
                F.lit(path).alias("path"),
                "n_records",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _newest_batch_sql(indicador: str) -> str:
    return f"""
  (WITH o AS (SELECT * FROM observations WHERE indicador = '{indicador}'),
  nd AS (SELECT serie_id, max((descargado_en, run_id)) AS k FROM o GROUP BY serie_id),
  b AS (SELECT o.* FROM o JOIN nd ON o.serie_id = nd.serie_id
        AND o.descargado_en = nd.k[1] AND o.run_id = nd.k[2] WHERE {CLEAN}),
  ok AS (SELECT {DOWNLOAD} FROM b GROUP BY ALL
         HAVING max(fecha) <= {utc_day('descargado_en')})
  SELECT * FROM b SEMI JOIN ok USING (serie_id, run_id, descargado_en))
"""


def _append_sql(indicador: str) -> str:
    spec = INDICATORS[indicador]
    cols = ", ".join(f"t.{c}" for c in spec.columns if c != "territorio")
    return f"""
SELECT c.territorio, {cols}
FROM ({curated_rows_sql(indicador, _newest_batch_sql(indicador))}) t
JOIN series_catalog c USING (serie_id)
LEFT JOIN (SELECT territorio, max(fecha) AS hwm FROM {spec.table} GROUP BY 1) h
  ON h.territorio = c.territorio
WHERE h.hwm IS NULL OR t.fecha > h.hwm
"""


APPEND_IPC_SQL = _append_sql("ipc_variacion_mensual")
APPEND_UF_SQL = _append_sql("uf_diario")
APPEND_DOLAR_SQL = _append_sql("dolar_observado")
APPEND_IMACEC_SQL = _append_sql("imacec_mensual")

APPEND_WITH_LOOKBACK_SQL = f"""
WITH b AS (
  SELECT c.territorio, x.fecha, x.valor FROM {_newest_batch_sql('dolar_observado')} x
  JOIN series_catalog c USING (serie_id)),
h AS (SELECT territorio, max(fecha) AS hwm FROM dolar_diario GROUP BY 1),
n AS (SELECT b.* FROM b LEFT JOIN h USING (territorio) WHERE h.hwm IS NULL OR b.fecha > h.hwm),
hist AS (SELECT DISTINCT * FROM dolar_diario WHERE territorio IN (SELECT territorio FROM n)),
s AS (
  SELECT territorio, fecha, valor_dolar AS valor, TRUE AS is_hist FROM hist
  UNION ALL SELECT territorio, fecha, valor, FALSE FROM n),
w AS (
  SELECT *, lag(valor) OVER w AS prev, row_number() OVER w AS rn,
    CAST(sum(CAST(valor::VARCHAR AS DECIMAL(38,18))) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
      AS DOUBLE) AS s
  FROM s WINDOW w AS (PARTITION BY territorio ORDER BY fecha, valor))
SELECT territorio, fecha, CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes,
  valor AS valor_dolar,
  CASE WHEN prev IS NULL THEN NULL
       WHEN prev = 0 THEN (CASE WHEN valor > 0 THEN 'inf'::DOUBLE WHEN valor < 0 THEN '-inf'::DOUBLE
                                ELSE 'nan'::DOUBLE END)
       ELSE round_even((valor / prev - 1) * 100.0 * 10000.0, 0) / 10000.0 + 0.0 END
    AS variacion_diaria_pct,
  CASE WHEN rn >= 30 THEN round_even(s / 30.0 * 100.0, 0) / 100.0 + 0.0 END AS promedio_30d
FROM w WHERE NOT is_hist
"""

REPLAY_HISTORY_LOAD_SQL = f"""
WITH d AS (
  SELECT {DOWNLOAD}, max(indicador) AS indicador, max(fecha) FILTER (WHERE {CLEAN}) AS mx,
    count(*) FILTER (WHERE {CLEAN}) AS n
  FROM observations GROUP BY ALL),
r AS (
  SELECT d.*, c.territorio,
    CASE d.indicador WHEN 'ipc_variacion_mensual' THEN 'ipc_mensual'
      WHEN 'uf_diario' THEN 'uf_diario' WHEN 'dolar_observado' THEN 'dolar_diario'
      WHEN 'imacec_mensual' THEN 'imacec_mensual' END AS tabla
  FROM d JOIN series_catalog c USING (serie_id)
  WHERE d.n > 0 AND d.mx <= {utc_day('descargado_en')}),
st AS (
  SELECT 'ipc_mensual' AS tabla, territorio, max(fecha) AS hwm FROM ipc_mensual GROUP BY ALL
  UNION ALL SELECT 'uf_diario', territorio, max(fecha) FROM uf_diario GROUP BY ALL
  UNION ALL SELECT 'dolar_diario', territorio, max(fecha) FROM dolar_diario GROUP BY ALL
  UNION ALL SELECT 'imacec_mensual', territorio, max(fecha) FROM imacec_mensual GROUP BY ALL),
m AS (
  SELECT r.*, greatest(max(mx) OVER (PARTITION BY tabla, territorio
      ORDER BY descargado_en, run_id, serie_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    st.hwm) AS mark
  FROM r LEFT JOIN st USING (tabla, territorio)
  WHERE r.tabla IS NOT NULL)
SELECT m.tabla, m.territorio, o.serie_id, o.fecha, o.valor, o.descargado_en
FROM observations o JOIN m USING (serie_id, run_id, descargado_en)
WHERE o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
  AND (m.mark IS NULL OR o.fecha > m.mark)
"""

REFRESH_RUN_SQL = f"""
WITH run AS (
  SELECT * FROM fetch_requests
  WHERE run_id = (SELECT arg_max(run_id, (requested_at, run_id)) FROM fetch_requests)),
st AS (
  SELECT 'ipc_mensual' AS tabla, territorio, max(fecha) AS hwm FROM ipc_mensual GROUP BY ALL
  UNION ALL SELECT 'uf_diario', territorio, max(fecha) FROM uf_diario GROUP BY ALL
  UNION ALL SELECT 'dolar_diario', territorio, max(fecha) FROM dolar_diario GROUP BY ALL
  UNION ALL SELECT 'imacec_mensual', territorio, max(fecha) FROM imacec_mensual GROUP BY ALL),
s AS (SELECT * FROM ({ingest_sql.RESPONSE_STATUS_SQL}) WHERE request_id IN (SELECT request_id FROM run)),
i AS (
  SELECT s.request_id, s.serie_id, s.status, c.indicador, c.territorio,
    CASE c.indicador WHEN 'ipc_variacion_mensual' THEN 'ipc_mensual'
      WHEN 'uf_diario' THEN 'uf_diario' WHEN 'dolar_observado' THEN 'dolar_diario'
      WHEN 'imacec_mensual' THEN 'imacec_mensual' END AS tabla
  FROM s LEFT JOIN series_catalog c USING (serie_id)),
j AS (SELECT i.*, st.hwm FROM i LEFT JOIN st USING (tabla, territorio)),
p AS (
  SELECT p.request_id, count(*) AS n_parsed, max(p.fecha) AS max_fecha,
    max(p.descargado_en) AS received_at,
    count(*) FILTER (WHERE j.hwm IS NULL OR p.fecha > j.hwm) AS n_new
  FROM ({ingest_sql.PARSE_OBSERVATIONS_SQL}) p JOIN j USING (request_id) GROUP BY 1),
o AS (
  SELECT j.request_id, j.serie_id, j.indicador, j.tabla,
    CASE WHEN j.status <> 'ok' THEN j.status
         WHEN j.indicador IS NULL THEN 'unknown_series'
         WHEN j.tabla IS NULL THEN 'unrouted'
         WHEN coalesce(p.n_parsed, 0) = 0 OR p.max_fecha > {utc_day('p.received_at')} THEN 'rejected'
         WHEN p.n_new > 0 THEN 'loaded' ELSE 'no_new_rows' END AS status,
    coalesce(p.n_parsed, 0) AS n_parsed, p.n_new
  FROM j LEFT JOIN p USING (request_id))
SELECT request_id, serie_id, indicador, tabla, status, n_parsed,
  CAST(CASE WHEN status = 'loaded' THEN n_new ELSE 0 END AS BIGINT) AS n_appended
FROM o
"""
