import datetime as dt

from tsindicators.schemas import FETCH_REQUESTS
from tsindicators.sources.fetch import fetch_series, record_answers
from tsindicators.sources.transport import HttpTransport, RecordedTransport


class FakeProvider:
    """Answers made up for the test: one good series, one server error, one timeout."""

    def __call__(self, request):
        if request["serie_id"] == "GOOD":
            return 200, '{"Series":{"Obs":[]}}', None
        if request["serie_id"] == "DOWN":
            return 503, None, "503 Server Error"
        return None, None, "timeout"


def test_every_request_gets_one_answer(spark):
    t = dt.datetime(2024, 3, 5, 12)
    rows = [
        (1, 7, "GOOD", dt.date(2024, 1, 1), dt.date(2024, 1, 31), t),
        (2, 7, "DOWN", dt.date(2024, 1, 1), dt.date(2024, 1, 31), t),
        (3, 7, "SLOW", dt.date(2024, 1, 1), dt.date(2024, 1, 31), t),
    ]
    requests = spark.createDataFrame(rows, FETCH_REQUESTS)
    got = {r.request_id: (r.http_status, r.body, r.error) for r in fetch_series(requests, FakeProvider(), 2).collect()}
    assert got == {
        1: (200, '{"Series":{"Obs":[]}}', None),
        2: (503, None, "503 Server Error"),
        3: (None, None, "timeout"),
    }


def test_recorded_answers_are_found_by_their_key(spark, workdir):
    rows = [(n, f"S{n}", 200, f"{n}" * 5000, None) for n in range(300)] + [(300, "DOWN", None, None, "timeout")]
    answers = spark.createDataFrame(rows, "request_id long, serie_id string, http_status int, body string, error string")
    for key, there, absent in (("request_id", 7, 999), ("serie_id", "S7", "s7")):
        replay = RecordedTransport(record_answers(answers, f"{workdir}/{key}", key), key)
        assert replay({key: there}) == (200, "7" * 5000, None)
        assert replay({key: rows[-1][key == "serie_id"]}) == (None, None, "timeout")
        assert replay({key: absent}) == (None, None, "no recorded answer")


def test_http_errors_never_carry_credentials():
    # Credentials made up for the test; the address is unreachable on purpose.
    transport = HttpTransport("http://127.0.0.1:9/series", "user-x", "secret-y", timeout=0.5)
    status, body, error = transport(
        {"serie_id": "S", "date_start": dt.date(2024, 1, 1), "date_end": dt.date(2024, 1, 2)}
    )
    assert status is None and body is None
    assert "secret-y" not in error and "user-x" not in error
    assert "secret-y" not in repr(transport)
