"""Streams equal their batch jobs, whatever the batch split, and survive restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tsindicators.plans import streams, views
from tsindicators.schemas import CURATED_TABLES, TABLE_SCHEMAS
from tsindicators.sources import sinks
from tsindicators.sources.tables import read_table, share_tables
from tsindicators.streaming import jobs

STREAMS = [
    "stream_parse_responses",
    "stream_latest_vintage",
    "stream_run_counts",
    "stream_quality_alerts",
    "streaming_refresh",
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_sql(spark, sf001, odd, name):
    sql = getattr(streams, name.upper() + "_SQL")
    for base in (sf001, odd):
        assert_same_rows(getattr(streams, name)(spark, base), base, sql)


def _land(df, landing, chunks, order_col, only=None):
    """Land a table as several files in time order, one write per chunk."""
    tie = ["request_id"] if "request_id" in df.columns else ["serie_id", "run_id"]
    ordered = df.withColumn("__k", F.ntile(chunks).over(Window.orderBy(order_col, *tie)))
    for k in only or range(1, chunks + 1):
        ordered.where(F.col("__k") == k).drop("__k").coalesce(1).write.mode("append").parquet(landing)


def test_split_batches_and_restart_match_one_batch(spark, sf001, workdir):
    landing = f"{workdir}/landing"
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    responses = read_table(spark, sf001, "responses")
    # the earlier half lands, the stream catches up and stops
    _land(responses, landing, 4, "received_at", only=[1, 2])
    requests = read_table(spark, sf001, "fetch_requests")
    jobs.parse_response_stream(spark, landing, requests, out, ck, max_files=1)
    # the rest lands (including copies of responses already seen); restart on the same checkpoint
    _land(responses, landing, 2, "received_at")
    jobs.parse_response_stream(spark, landing, requests, out, ck, max_files=1)
    got = jobs.read_parsed(spark, out)
    assert jobs.read_batches(spark, out, "observations", jobs.PARSED_SCHEMA).select("batch").distinct().count() >= 2
    assert_same_rows(got, sf001, streams.STREAM_PARSE_RESPONSES_SQL)


def test_current_values_independent_of_arrival(spark, sf001, workdir):
    landing = f"{workdir}/obs"
    obs = read_table(spark, sf001, "observations")
    # newest downloads land first, so older values arrive after newer ones
    _land(obs, landing, 4, F.col("descargado_en").desc())
    out, ck = f"{workdir}/cv", f"{workdir}/cvck"
    jobs.current_values_stream(spark, landing, out, ck, max_files=1)
    assert_same_rows(jobs.read_current_values(spark, out), sf001, streams.STREAM_LATEST_VINTAGE_SQL)
    jobs.run_counts_stream(spark, landing, f"{workdir}/rc", f"{workdir}/rcck", max_files=1)
    assert_same_rows(jobs.read_run_counts(spark, f"{workdir}/rc"), sf001, streams.STREAM_RUN_COUNTS_SQL)
    jobs.quality_alert_stream(spark, landing, f"{workdir}/qa", f"{workdir}/qack", max_files=1)
    assert_same_rows(jobs.read_alerts(spark, f"{workdir}/qa"), sf001, streams.STREAM_QUALITY_ALERTS_SQL)


def _refresh(spark, base, landing, warehouse, root, **options):
    """Run the refresh stream over what has landed, from the given tables, and publish its rows."""
    requests, catalog = read_table(spark, base, "fetch_requests"), read_table(spark, base, "series_catalog")
    stored = views.curated(spark, warehouse)
    jobs.refresh_stream(spark, landing, requests, catalog, stored, f"{root}/out", f"{root}/ck", **options)
    jobs.publish_refreshed_tables(spark, warehouse, f"{root}/out")
    return f"{root}/out"


def test_refresh_does_not_depend_on_arrival(spark, odd, workdir):
    responses = read_table(spark, odd, "responses")
    newest_first, warehouse = f"{workdir}/resp", f"{workdir}/warehouse"
    _land(responses, newest_first, 3, F.col("received_at").desc(), only=[1])
    share_tables(spark, odd, warehouse, CURATED_TABLES)
    _refresh(spark, odd, newest_first, warehouse, workdir)
    # The older responses land later, with copies of some that were seen, and the stream starts again.
    _land(responses, newest_first, 3, F.col("received_at").desc(), only=[2, 3])
    _land(responses, newest_first, 3, "received_at", only=[3])
    out = _refresh(spark, odd, newest_first, warehouse, workdir, max_files=1)
    assert_same_rows(jobs.read_refresh_rows(spark, out), odd, streams.STREAMING_REFRESH_SQL)
    rows = jobs.read_refresh_rows(spark, out).groupBy("tabla").count().collect()
    added = {r.tabla: r["count"] for r in rows}
    assert added
    for table, df in views.curated(spark, odd).items():
        assert read_table(spark, warehouse, table).count() == df.count() + added.get(table, 0)
    # Reports over the warehouse see the streamed rows; the given tables are unchanged.
    last = lambda base: views.latest_values(spark, base).agg(F.max("fecha")).first()[0]
    assert last(warehouse) >= last(odd)
    table = next(iter(added))
    sinks.typed_append(read_table(spark, warehouse, table).withColumn("fecha", F.date_add("fecha", 5000)).limit(1), warehouse, table, TABLE_SCHEMAS[table])
    with pytest.raises(RuntimeError, match="another job"):
        jobs.publish_refreshed_tables(spark, warehouse, out)


def test_compaction_between_triggers_keeps_the_table(spark, sf001, workdir):
    landing = f"{workdir}/obs"
    obs = read_table(spark, sf001, "observations")
    _land(obs, landing, 4, "descargado_en", only=[1, 2])
    out, ck = f"{workdir}/cv", f"{workdir}/cvck"
    jobs.current_values_stream(spark, landing, out, ck, max_files=1)
    folded = jobs.compact_current_values(spark, out)
    assert folded is not None and jobs.compact_current_values(spark, out) == folded
    # A snapshot whose write never ended is not used.
    before = jobs.read_current_values(spark, out).count()
    os.makedirs(jobs.batch_dir(out, "compacted", folded + 1000))
    assert jobs.read_current_values(spark, out).count() == before > 0
    _land(obs, landing, 4, "descargado_en", only=[3, 4])
    jobs.current_values_stream(spark, landing, out, ck, max_files=1)
    assert_same_rows(jobs.read_current_values(spark, out), sf001, streams.STREAM_LATEST_VINTAGE_SQL)
    jobs.compact_current_values(spark, out)
    assert_same_rows(jobs.read_current_values(spark, out), sf001, streams.STREAM_LATEST_VINTAGE_SQL)
