"""Text that only begins like valid input is rejected, and repeated runs store rows once."""

import datetime as dt

import pytest

from tests.test_run import MadeUpProvider
from tsindicators.functions.parsing import parse_day_first_date, parse_decimal_text
from tsindicators.plans.run import scheduled_run
from tsindicators.schemas import RESPONSES, SERIES_CATALOG
from tsindicators.sources.responses import classify
from tsindicators.sources.tables import read_table, table_path

BODY = '{"Series":{"Obs":[{"indexDateString":"1-1-2024","value":"1,5"}]}}'


def test_only_one_whole_object_is_a_valid_body(spark):
    bodies = [BODY, BODY + " \n", BODY + " tail", BODY + BODY, BODY + "}", "[" + BODY + "]"]
    bodies += [BODY + after for after in (',"x":1', ",1", "," + BODY, "] tail", ',"end":true} tail')]
    t = dt.datetime(2024, 1, 1)
    rows = [(i, t, 200, b, None) for i, b in enumerate(bodies)]
    columns = ["request_id", "received_at", "http_status", "body", "error"]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, http_status int, body string, error string")
    assert df.columns == columns and set(columns) == set(RESPONSES.names)
    got = {r.request_id: r.status for r in classify(df).collect()}
    assert got == {i: "ok" if i < 2 else "error" for i in range(len(bodies))}


def test_values_with_a_trailing_newline_are_no_values(spark):
    df = spark.createDataFrame([("1,5", "2-1-2024"), ("1,5\n", "2-1-2024\n")], "v string, d string")
    rows = df.select(parse_decimal_text("v").alias("v"), parse_day_first_date("d").alias("d")).collect()
    assert [tuple(r) for r in rows] == [(1.5, dt.date(2024, 1, 2)), (None, None)]


def test_a_run_started_again_after_a_failed_fetch_stores_each_row_once(spark, workdir):
    landing, warehouse = f"{workdir}/landing", f"{workdir}/warehouse"
    row = ("UF1", "uf_diario", "T1", "D", None, "pesos", True, dt.datetime(2024, 1, 1))
    spark.createDataFrame([row], SERIES_CATALOG).write.parquet(table_path(landing, "series_catalog"))
    run = (1, dt.date(2024, 2, 2))

    def broken(request):
        raise RuntimeError("made-up failure of a task")

    with pytest.raises(Exception, match="made-up failure"):
        scheduled_run(spark, landing, warehouse, broken, *run, first_date=dt.date(2024, 2, 1))
    for _ in range(2):
        scheduled_run(spark, landing, warehouse, MadeUpProvider(), *run, first_date=dt.date(2024, 2, 1))
    assert read_table(spark, landing, "fetch_requests").count() == 1
    assert read_table(spark, landing, "responses").count() == 1
    assert read_table(spark, warehouse, "uf_diario").count() == 2
