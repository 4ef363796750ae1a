import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tsindicators.operators import indicators, windows
from tsindicators.plans import transforms
from tsindicators.schemas import OBSERVATIONS

JOBS = [
    "table_ipc",
    "table_uf",
    "table_dolar",
    "table_imacec",
    "rolling_sum",
    "rolling_mean",
    "pct_change",
    "month_end_flag",
    "last_per_month",
    "calendar_columns",
    "transform_dispatch",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, odd, name):
    for base in (sf001, odd):
        df = getattr(transforms, name)(spark, base)
        assert_same_rows(df, base, getattr(transforms, name.upper() + "_SQL"))


T0 = dt.datetime(2024, 4, 1, 12, 0)


def _obs(spark, rows, serie="S1", run=1, when=T0, indicador="x"):
    data = [(serie, f, v, when, indicador, run) for f, v in rows]
    return spark.createDataFrame(data, OBSERVATIONS)


def _months(start_year, start_month, count):
    out = []
    y, m = start_year, start_month
    for _ in range(count):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_rolling_sum_warm_up_and_exact(spark):
    rows = [(d, round(0.1 * (i + 1), 1)) for i, d in enumerate(_months(2023, 1, 13))]
    got = windows.rolling_sum(_obs(spark, rows)).orderBy("fecha").collect()
    assert [r.rolling_sum for r in got] == [None] * 11 + [7.8, 9.0]


def test_rolling_mean_weekdays(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(45)]
    days = [d for d in days if d.weekday() < 5][:31]
    rows = [(d, float(i + 1)) for i, d in enumerate(days)]
    got = windows.rolling_mean(_obs(spark, rows)).orderBy("fecha").collect()
    assert [r.rolling_mean for r in got] == [None] * 29 + [15.5, 16.5]


def test_pct_change_zero_base_is_ieee(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 7)]
    rows = list(zip(days, [100.0, 101.0, 0.0, 0.0, 5.0, -3.0]))
    got = [r.pct_change for r in windows.pct_change(_obs(spark, rows)).orderBy("fecha").collect()]
    assert got[0] is None and got[1] == 1.0 and got[2] == -100.0
    assert got[3] != got[3]  # 0 / 0 is NaN
    assert got[4] == float("inf")
    assert got[5] == -160.0


def test_rounding_half_even_in_binary(spark):
    from tsindicators.functions import round_half_even

    df = spark.createDataFrame([(x,) for x in (0.125, 1.015, 2.675, 1.005, -0.001)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.68, 1.0, 0.0]
    assert all(str(v) != "-0.0" for v in got)


def test_month_end_flag_one_per_month(spark):
    rows = [
        (dt.date(2023, 1, 30), 1.0),
        (dt.date(2024, 1, 29), 2.0),
        (dt.date(2024, 1, 30), 3.0),
        (dt.date(2024, 1, 30), 2.5),
        (dt.date(2024, 2, 5), 4.0),
    ]
    got = windows.month_end_flag(_obs(spark, rows)).orderBy("fecha", "valor").collect()
    assert [r.es_fin_de_mes for r in got] == [True, False, False, True, True]


def test_yoy_counts_rows_not_months(spark):
    months = [m for m in _months(2023, 1, 15) if m != dt.date(2023, 6, 1)]
    rows = [(m, 100.0 + i) for i, m in enumerate(months)]
    got = windows.pct_change(_obs(spark, rows), k=12, places=2).orderBy("fecha").collect()
    assert [r.pct_change for r in got] == [None] * 12 + [12.0, 11.88]


def test_downloads_are_independent_and_order_free(spark):
    a = [(dt.date(2024, 1, d), float(d)) for d in range(1, 20)]
    one = _obs(spark, a, run=1)
    both = one.unionByName(_obs(spark, [(dt.date(2024, 1, 5), 999.0)], run=2))
    shuffled = both.repartition(7).orderBy(F.rand(3))
    r1 = transforms_of(one)
    r2 = transforms_of(shuffled.where("run_id = 1"))
    assert r1 == r2


def transforms_of(df):
    return sorted(tuple(r) for r in indicators.transform_dolar(df).collect())


def test_dispatch_gate_rejects_future_and_unrouted(spark):
    rows = [
        ("A", dt.date(2024, 4, 1), 1.0, T0, "uf_diario", 1),
        ("B", dt.date(2024, 4, 2), 1.0, T0, "uf_diario", 1),
        ("C", dt.date(2024, 3, 1), 1.0, T0, "desempleo_trimestral", 1),
        ("D", None, 1.0, T0, "uf_diario", 1),
    ]
    gate, curated = indicators.dispatch(spark.createDataFrame(rows, OBSERVATIONS))
    status = {r.serie_id: r.status for r in gate.collect()}
    assert status == {"A": "passed", "B": "rejected", "C": "unrouted", "D": "rejected"}
    assert [r.serie_id for r in curated["uf_diario"].collect()] == ["A"]


def test_rolling_sum_with_infinities_follows_ieee(spark):
    inf = float("inf")
    vals = [1.0, inf, 2.0, 3.0, -inf, 4.0, 5.0, 6.0]
    rows = [(dt.date(2024, 1, i + 1), v) for i, v in enumerate(vals)]
    got = [r.rolling_sum for r in windows.rolling_sum(_obs(spark, rows), n=3).orderBy("fecha").collect()]
    want = [None, None] + [sum(vals[i - 2 : i + 1]) for i in range(2, len(vals))]
    assert [str(x) for x in got] == [str(x) for x in want]


def test_group_sums_with_infinities_follow_ieee(spark):
    from tsindicators.functions import exact_total

    inf = float("inf")
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.5), ("b", inf), ("b", 1.0), ("c", inf), ("c", -inf), ("d", None)],
        "k string, v double",
    )
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_total("v").alias("s")).collect()}
    assert got["a"] == 3.5 and got["b"] == inf and got["c"] != got["c"] and got["d"] is None


def test_no_value_is_left_out_of_a_sum(spark):
    from tsindicators.functions import exact_total

    rows = [(dt.date(2024, 1, i + 1), v) for i, v in enumerate([1.0, 2e30, 3.0, 4.0, 5.0])]
    got = [r.rolling_sum for r in windows.rolling_sum(_obs(spark, rows), n=2).orderBy("fecha").collect()]
    assert got == [None, 2e30, 2e30, 7.0, 9.0]
    rows = [("huge", 1.0), ("huge", -3e29), ("tiny", 1e-25), ("tiny", 2e-25), ("one", 127.13000000000001)]
    df = spark.createDataFrame(rows + [("tenths", 0.1)] * 10, "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_total("v").alias("s")).collect()}
    assert got == {"huge": -3e29, "tiny": 1e-25 + 2e-25, "one": 127.13000000000001, "tenths": 1.0}
