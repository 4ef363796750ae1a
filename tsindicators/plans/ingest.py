"""Ingest jobs: request plans, landed-response status, typed observations and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.sources import requests as req
from tsindicators.sources import responses as resp
from tsindicators.sources import sinks
from tsindicators.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def plan_requests(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.date | str | None = None,
    first_date: dt.date | str = req.DEFAULT_FIRST_DATE,
) -> DataFrame:
    """Request list of a run: full history up to ``as_of`` (default: today, UTC) per active series."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    return req.plan_requests(read_table(spark, base_dir, "series_catalog"), as_of, first_date)


def response_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and item count of every request's landed answer."""
    return resp.response_status(*_tables(spark, base_dir, "fetch_requests", "responses"))


def parse_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observations of every parseable item of every ok response."""
    return resp.parse_observations(*_tables(spark, base_dir, "fetch_requests", "responses"))


def rejected_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined items of ok responses whose date or value does not parse."""
    return resp.rejected_items(*_tables(spark, base_dir, "fetch_requests", "responses"))


def items_outside_request_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed observations dated outside their request's range."""
    requests, responses = _tables(spark, base_dir, "fetch_requests", "responses")
    return resp.items_outside_request_range(resp.parse_observations(requests, responses), requests)


def extract_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged observation panel of every catalog series in the landed responses."""
    catalog, requests, responses = _tables(
        spark, base_dir, "series_catalog", "fetch_requests", "responses"
    )
    return resp.extract_panel(resp.parse_observations(requests, responses), catalog)


def extract_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every request of an extraction, including unknown series codes."""
    catalog, requests, responses = _tables(
        spark, base_dir, "series_catalog", "fetch_requests", "responses"
    )
    return resp.extract_status(requests, responses, catalog)


def write_response_status(spark: SparkSession, base_dir: str, target_dir: str) -> str:
    """Write the status of every request's landed answer as the ``response_status`` table."""
    return sinks.write_table(response_status(spark, base_dir), target_dir, "response_status")


def land_observations(spark: SparkSession, base_dir: str, target_dir: str) -> dict[str, str]:
    """Write the typed observations and the quarantined items of the landed responses.

    Bodies are parsed once: the parsed items are kept for both outputs, so
    every item lands in exactly one of the two tables.
    """
    requests, responses = _tables(spark, base_dir, "fetch_requests", "responses")
    items = resp.response_items(responses).persist()
    try:
        return {
            "parsed_observations": sinks.write_table(
                resp.observations_from_items(items, requests), target_dir, "parsed_observations"
            ),
            "rejected_items": sinks.write_table(
                resp.rejected_from_items(items, requests), target_dir, "rejected_items"
            ),
        }
    finally:
        items.unpersist()


def failed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests to send again because no usable answer landed."""
    return resp.failed_requests(*_tables(spark, base_dir, "fetch_requests", "responses"))


def latest_request_run(spark: SparkSession, base_dir: str) -> Column:
    """Run id of the newest request, as a scalar subquery: the default run of jobs on one run."""
    newest = F.max(F.struct("requested_at", "run_id"))["run_id"]
    return read_table(spark, base_dir, "fetch_requests").agg(newest).scalar()


def unrequested_series(
    spark: SparkSession, base_dir: str, run_id: int | Column | None = None
) -> DataFrame:
    """Active catalog series a run (default: the latest) never requested exactly."""
    catalog, requests = _tables(spark, base_dir, "series_catalog", "fetch_requests")
    if run_id is None:
        run_id = latest_request_run(spark, base_dir)
    return req.unrequested_series(catalog, requests, run_id)


# Distinct landed answers, and the 'Series.Obs' member of the valid ones.
_LANDED = """
  SELECT DISTINCT request_id, received_at, http_status, body,
    CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
         AND json_type(body) = 'OBJECT' AND json_type(body, '$.Series') = 'OBJECT'
      THEN json_type(body, '$.Series.Obs') END AS obs_type
  FROM responses
"""

RESPONSE_STATUS_SQL = f"""
WITH l AS ({_LANDED}),
c AS (
  SELECT request_id,
    CASE WHEN obs_type IS NULL THEN 'error'
         WHEN obs_type = 'NULL' THEN 'empty'
         WHEN obs_type <> 'ARRAY' THEN 'error'
         WHEN json_array_length(body, '$.Series.Obs') = 0 THEN 'empty'
         ELSE 'ok' END AS status,
    CASE WHEN obs_type = 'ARRAY' THEN json_array_length(body, '$.Series.Obs') END AS n
  FROM l)
SELECT q.request_id, q.serie_id, coalesce(c.status, 'missing') AS status,
  CAST(CASE WHEN c.status = 'ok' THEN c.n WHEN c.status = 'empty' THEN 0 END AS BIGINT) AS n_items
FROM fetch_requests q LEFT JOIN c USING (request_id)
"""

_ITEMS = f"""
  WITH l AS ({_LANDED}),
  it AS (
    SELECT request_id, received_at,
      unnest(CAST(json_extract(body, '$.Series.Obs') AS JSON[])) AS item
    FROM l WHERE obs_type = 'ARRAY'),
  p AS (
    SELECT request_id, received_at,
      json_extract_string(item, '$.indexDateString') AS date_text,
      json_type(item, '$.value') AS vt,
      CASE WHEN json_type(item, '$.value') = 'VARCHAR' THEN json_extract_string(item, '$.value')
           WHEN json_type(item, '$.value') IN ('NULL') OR json_type(item, '$.value') IS NULL
             THEN NULL
           ELSE CAST(json_extract(item, '$.value') AS VARCHAR) END AS value_text
    FROM it)
  SELECT *,
    CASE WHEN regexp_matches(date_text, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$')
      THEN CAST(try_strptime(date_text, '%d-%m-%Y') AS DATE) END AS fecha,
    CASE WHEN vt = 'VARCHAR'
      AND regexp_matches(replace(value_text, ',', '.'), '^[+-]?[0-9]+(\\.[0-9]+)?$')
      THEN CAST(replace(value_text, ',', '.') AS DOUBLE) END AS valor
  FROM p
"""

PARSE_OBSERVATIONS_SQL = f"""
SELECT i.request_id, q.run_id, q.serie_id, i.fecha, i.valor, i.received_at AS descargado_en
FROM ({_ITEMS}) i JOIN fetch_requests q USING (request_id)
WHERE i.fecha IS NOT NULL AND i.valor IS NOT NULL
"""

REJECTED_ITEMS_SQL = f"""
SELECT i.request_id, q.serie_id, i.date_text, i.value_text,
  CASE WHEN i.fecha IS NULL AND i.valor IS NULL THEN 'bad_both'
       WHEN i.fecha IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM ({_ITEMS}) i JOIN fetch_requests q USING (request_id)
WHERE i.fecha IS NULL OR i.valor IS NULL
"""

ITEMS_OUTSIDE_REQUEST_RANGE_SQL = f"""
SELECT p.request_id, p.serie_id, p.fecha, p.valor, q.date_start, q.date_end,
  CASE WHEN p.fecha < q.date_start THEN 'before' ELSE 'after' END AS side
FROM ({PARSE_OBSERVATIONS_SQL}) p JOIN fetch_requests q USING (request_id)
WHERE p.fecha < q.date_start OR p.fecha > q.date_end
"""

EXTRACT_PANEL_SQL = f"""
SELECT p.fecha, p.valor, p.serie_id, p.descargado_en, c.indicador
FROM ({PARSE_OBSERVATIONS_SQL}) p JOIN series_catalog c USING (serie_id)
"""

FAILED_REQUESTS_SQL = f"""
SELECT q.request_id, q.run_id, q.serie_id, q.date_start, q.date_end, s.status
FROM fetch_requests q JOIN ({RESPONSE_STATUS_SQL}) s USING (request_id)
WHERE s.status IN ('missing', 'error')
"""

UNREQUESTED_SERIES_SQL = """
SELECT serie_id, indicador, territorio FROM series_catalog c
WHERE activa AND NOT EXISTS (
  SELECT 1 FROM fetch_requests q
  WHERE q.serie_id = c.serie_id AND q.run_id = (SELECT arg_max(run_id, (requested_at, run_id)) FROM fetch_requests))
"""

PLAN_REQUESTS_SQL = """
SELECT serie_id, indicador, DATE '2015-01-01' AS date_start,
  CAST(timezone('UTC', now()) AS DATE) AS date_end
FROM series_catalog WHERE activa
"""

EXTRACT_STATUS_SQL = f"""
SELECT s.request_id, s.serie_id,
  CASE WHEN c.serie_id IS NULL THEN 'unknown_series' ELSE s.status END AS status, s.n_items
FROM ({RESPONSE_STATUS_SQL}) s LEFT JOIN series_catalog c USING (serie_id)
"""
