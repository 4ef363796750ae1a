"""One scheduled run end to end: plan requests, fetch, land, then refresh the tables."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tsindicators.plans.load import execute_refresh
from tsindicators.schemas import FETCH_REQUESTS, RESPONSES
from tsindicators.sources import requests as req
from tsindicators.sources.fetch import Transport, fetch_series
from tsindicators.sources.sinks import conform, ensure_namespace, typed_append
from tsindicators.sources.tables import read_table


def scheduled_run(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    transport: Transport,
    run_id: int,
    as_of: dt.date,
    first_date: dt.date = req.DEFAULT_FIRST_DATE,
    snapshot_root: str | None = None,
    partitions: int | None = None,
) -> dict[str, Any]:
    """Run one refresh from the catalog to the curated tables.

    The catalog in ``landing_dir`` gives one full-history request per active
    series; the requests are appended to ``fetch_requests``, sent from Spark
    tasks through ``transport`` and their answers appended to ``responses``
    before anything reads them (the provider is called exactly once per
    request). A run that is started again after a failure records no request twice
    and sends only those without a landed answer. The landed run is then parsed, gated, snapshotted and appended
    to the tables under ``warehouse``; answers with dates after ``as_of`` are rejected. Returns the
    refresh result with its report: one row per request, with the range asked for and the outcome.
    """
    ensure_namespace(spark, landing_dir)
    now = dt.datetime.now(dt.timezone.utc)
    planned = req.plan_requests(read_table(spark, landing_dir, "series_catalog"), as_of, first_date)
    requests = planned.select(
        F.xxhash64(F.lit(run_id), "serie_id").alias("request_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "serie_id",
        "date_start",
        "date_end",
        F.lit(now).cast("timestamp").alias("requested_at"),
    )
    recorded = read_table(spark, landing_dir, "fetch_requests", missing_ok=True).select("request_id")
    new = conform(requests, FETCH_REQUESTS).join(recorded, "request_id", "left_anti")
    typed_append(new.select(*FETCH_REQUESTS.names).checkpoint(), landing_dir, "fetch_requests", FETCH_REQUESTS)
    answered = read_table(spark, landing_dir, "responses", missing_ok=True).select("request_id")
    asked = read_table(spark, landing_dir, "fetch_requests").where(F.col("run_id") == run_id)
    sent = asked.join(answered, "request_id", "left_anti").checkpoint()
    typed_append(fetch_series(sent, transport, partitions), landing_dir, "responses", RESPONSES)
    result = execute_refresh(
        spark, landing_dir, warehouse, run_id, snapshot_root=snapshot_root, run_time=now, as_of=as_of
    )
    columns = ("request_id", "serie_id", "indicador", "date_start", "date_end", "tabla", "status", "n_parsed", "n_appended")
    ranges = asked.select("request_id", "date_start", "date_end")
    return result | {"report": result["report"].join(ranges, "request_id").select(*columns)}
