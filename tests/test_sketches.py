"""Approximate summaries checked against brute force with the allowed error."""

import math

import duckdb

from tests.oracle import duckdb_rows
from tsindicators.plans import sketches


def _within_rank(values, q, got, slack):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ok = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= slack * n for r in ok)


def test_cross_section_quantiles(spark, sf001, odd):
    for base in (sf001, odd):
        _, rows = duckdb_rows(
            base,
            """SELECT fecha, list(v) FROM (SELECT fecha, territorio, max(indice_imacec) v
                 FROM imacec_mensual GROUP BY ALL) GROUP BY fecha""",
        )
        want = dict(rows)
        got = sketches.cross_section_quantiles(spark, base).collect()
        assert len(got) == len(want)
        for r in got:
            vals = want[r.fecha]
            assert r.n_territorios == len(vals)
            for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                assert _within_rank(vals, q, v, 0.01)


def test_distinct_dates_estimate(spark, sf001, odd):
    for base in (sf001, odd):
        _, rows = duckdb_rows(
            base,
            """SELECT run_id, count(DISTINCT (serie_id, fecha)) FILTER (
                 WHERE fecha IS NOT NULL AND valor IS NOT NULL AND NOT isnan(valor)), count(*)
               FROM observations GROUP BY 1""",
        )
        want = {r[0]: (r[1], r[2]) for r in rows}
        got = sketches.distinct_dates_estimate(spark, base).collect()
        assert len(got) == len(want)
        for r in got:
            exact, n = want[r.run_id]
            assert r.n_rows == n
            assert abs(r.approx_pairs - exact) <= 0.05 * exact


def test_duckdb_available():
    assert duckdb.connect().execute("SELECT 1").fetchone()[0] == 1
