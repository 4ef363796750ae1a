import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tsindicators.plans import ingest
from tsindicators.schemas import FETCH_REQUESTS, RESPONSES
from tsindicators.sources import responses as resp

JOBS = [
    "response_status",
    "parse_observations",
    "rejected_items",
    "items_outside_request_range",
    "extract_panel",
    "failed_requests",
    "unrequested_series",
    "plan_requests",
    "extract_status",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, odd, name):
    for base in (sf001, odd):
        assert_same_rows(getattr(ingest, name)(spark, base), base, getattr(ingest, name.upper() + "_SQL"))


T = dt.datetime(2024, 3, 5, 12, 0)

# Response bodies made up for the test, covering each status rule.
BODIES = [
    (1, 200, '{"Series":{"Obs":[{"indexDateString":"02-01-2024","value":"877,12"}]}}', "ok", 1),
    (2, 200, '{"Series":{"Obs":[]}}', "empty", 0),
    (3, 200, '{"Series":{"Obs":null}}', "empty", 0),
    (4, 200, '{"Series":{}}', "error", None),
    (5, 200, '{"Series":null}', "error", None),
    (6, 200, '{"a":1}', "error", None),
    (7, 200, "<html>", "error", None),
    (8, 200, '{"Series":{"Obs":[{"indexDateString":"1-1-2024"', "error", None),
    (9, 500, None, "error", None),
    (10, None, None, "error", None),
    (11, 200, '{"code":-5,"message":"bad"}', "error", None),
    (12, 200, '[{"Series":{"Obs":[]}}]', "error", None),
    (13, 200, '{"series":{"Obs":[]}}', "error", None),
]


def _requests(spark, ids):
    rows = [(i, 7, f"S{i}", dt.date(2024, 1, 1), dt.date(2024, 1, 31), T) for i in ids]
    return spark.createDataFrame(rows, FETCH_REQUESTS)


def test_status_rules(spark):
    responses = spark.createDataFrame(
        [(i, T, s, b, None) for i, s, b, _, _ in BODIES] + [(2, T, 200, BODIES[1][2], None)],
        RESPONSES,
    )
    got = {
        r.request_id: (r.status, r.n_items)
        for r in resp.response_status(_requests(spark, range(1, 15)), responses).collect()
    }
    want = {i: (st, n) for i, _, _, st, n in BODIES}
    want[14] = ("missing", None)
    assert got == want


def test_item_parsing_rules(spark):
    # Items made up for the test: every date and value form the provider sends.
    items = [
        ('"02-01-2024"', '"877,12"'),
        ('"3-1-2024"', '"880.5"'),
        ('"04-01-2024"', '"-0,5"'),
        ('"05-01-2024"', '"NaN"'),
        ('"05-01-2024"', '"ND"'),
        ('"05-01-2024"', '""'),
        ('"05-01-2024"', '"1d"'),
        ('"05-01-2024"', '"1.234,56"'),
        ('"05-01-2024"', "877.0"),
        ('"05-01-2024"', "null"),
        ('"31-02-2024"', '"900"'),
        ('"2024-01-08"', '"900"'),
    ]
    obs = ",".join(f'{{"indexDateString":{d},"value":{v}}}' for d, v in items)
    obs += ',{"indexDateString":"06-01-2024"}'
    body = '{"Series":{"Obs":[' + obs + "]}}"
    responses = spark.createDataFrame([(1, T, 200, body, None), (1, T, 200, body, None)], RESPONSES)
    req = _requests(spark, [1])
    parsed = sorted((r.fecha, r.valor) for r in resp.parse_observations(req, responses).collect())
    assert parsed == [
        (dt.date(2024, 1, 2), 877.12),
        (dt.date(2024, 1, 3), 880.5),
        (dt.date(2024, 1, 4), -0.5),
    ]
    rejected = [
        (r.date_text, r.value_text, r.reason) for r in resp.rejected_items(req, responses).collect()
    ]
    assert len(rejected) == len(items) + 1 - 3
    assert ("05-01-2024", "877.0", "bad_value") in rejected
    assert ("05-01-2024", None, "bad_value") in rejected
    assert ("06-01-2024", None, "bad_value") in rejected
    assert ("31-02-2024", "900", "bad_date") in rejected


def test_one_bad_response_only_affects_itself(spark):
    good = '{"Series":{"Obs":[{"indexDateString":"02-01-2024","value":"1"}]}}'
    responses = spark.createDataFrame(
        [(1, T, 200, good, None), (2, T, 200, '{"Series":{"Obs":[1,2', None)], RESPONSES
    )
    rows = resp.parse_observations(_requests(spark, [1, 2]), responses).collect()
    assert [(r.request_id, r.valor) for r in rows] == [(1, 1.0)]
