"""Window semantics checked against a plain-Python brute force on random panels."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tsindicators.operators import indicators
from tsindicators.schemas import OBSERVATIONS

T0 = dt.datetime(2024, 6, 1, 12)


def _round_even(x, places):
    if x is None or math.isinf(x) or math.isnan(x):
        return x
    scale = float(10**places)
    return round(x * scale) / scale + 0.0  # Python's round is half to even


def _pct(v, base, places):
    if base is None:
        return None
    if base == 0:
        return math.inf if v > 0 else (-math.inf if v < 0 else math.nan)
    return _round_even((v / base - 1) * 100.0, places)


def _brute_dolar(rows):
    """Expected dollar rows of one download, computed row by row."""
    out = []
    ordered = sorted(rows)
    for i, (f, v) in enumerate(ordered):
        prev = ordered[i - 1][1] if i else None
        mean = None
        if i >= 29:
            total = sum(Decimal(repr(x)) for _, x in ordered[i - 29 : i + 1])
            mean = _round_even(float(total) / 30.0, 2)
        out.append((f, v, _pct(v, prev, 4), mean))
    return out


def _brute_uf(rows):
    ordered = sorted(rows)
    out = []
    for i, (f, v) in enumerate(ordered):
        prev = ordered[i - 1][1] if i else None
        nxt = ordered[i + 1][0] if i + 1 < len(ordered) else None
        flag = nxt is None or (nxt.year, nxt.month) != (f.year, f.month)
        out.append((f, v, _pct(v, prev, 4), flag))
    return out


values = st.one_of(
    st.integers(-500, 500).map(lambda c: c / 100.0),
    st.sampled_from([0.0, 0.0, 100.0, 99.99, 0.01]),
)
series = st.lists(
    st.tuples(st.integers(0, 75).map(lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)), values),
    min_size=1,
    max_size=60,
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(series, min_size=1, max_size=3), st.integers(1, 5))
def test_transforms_match_brute_force_in_any_order(spark, panels, parts):
    rows = []
    for k, s in enumerate(panels):
        rows += [(f"S{k}", f, v, T0, "dolar_observado", 1) for f, v in s]
    df = spark.createDataFrame(rows, OBSERVATIONS).repartition(parts).orderBy(F.rand())
    dolar = indicators.transform_dolar(df).collect()
    uf = indicators.transform_uf(df).collect()
    for k, s in enumerate(panels):
        got_d = sorted(
            ((r.fecha, r.valor_dolar, r.variacion_diaria_pct, r.promedio_30d) for r in dolar if r.serie_id == f"S{k}"),
            key=lambda t: (t[0], t[1]),
        )
        want_d = _brute_dolar(s)
        assert len(got_d) == len(want_d)
        for g, w in zip(got_d, want_d):
            assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
        got_u = sorted(
            ((r.fecha, r.valor_uf, r.variacion_diaria_pct, r.es_fin_de_mes) for r in uf if r.serie_id == f"S{k}"),
            key=lambda t: (t[0], t[1]),
        )
        for g, w in zip(got_u, _brute_uf(s)):
            assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


downloads = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.integers(0, 4),  # download time slot
        st.integers(1, 3),  # run id
        st.lists(st.tuples(st.integers(0, 6), st.sampled_from([1.0, 2.0, 2.5, 3.0])), min_size=1, max_size=8),
    ),
    min_size=1,
    max_size=6,
)


def _brute_vintage(rows):
    """Expected current values and revisions from the rules, one series and date at a time."""
    by_download = {}
    for s, f, v, t, run in rows:
        key = (s, run, t)
        by_download.setdefault(key, {}).setdefault(f, []).append(v)
    values = {k: {f: max(vs) for f, vs in d.items()} for k, d in by_download.items()}
    current, revisions = {}, set()
    for s in {k[0] for k in values}:
        order = sorted((k for k in values if k[0] == s), key=lambda k: (k[2], k[1]))
        for f in {f for k in order for f in values[k]}:
            holding = [k for k in order if f in values[k]]
            newest = holding[-1]
            current[(s, f)] = (values[newest][f], newest[2], newest[1], len(holding))
        for prev, cur in zip(order, order[1:]):
            for f, v in values[cur].items():
                if f in values[prev] and values[prev][f] != v:
                    revisions.add((s, f, cur[2], cur[1], prev[2], v, values[prev][f]))
    return current, revisions
