import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tsindicators.operators import load
from tsindicators.operators.indicators import INDICATORS
from tsindicators.plans import load as load_jobs
from tsindicators.schemas import CURATED_TABLES, OBSERVATIONS, SERIES_CATALOG, UF_DIARIO
from tsindicators.sources.tables import read_table, table_path

JOBS = [
    "append_ipc",
    "append_uf",
    "append_dolar",
    "append_imacec",
    "append_with_lookback",
    "replay_history_load",
    "refresh_run",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, odd, name):
    for base in (sf001, odd):
        sql = getattr(load_jobs, name.upper() + "_SQL")
        assert_same_rows(getattr(load_jobs, name)(spark, base), base, sql)


def _catalog(spark, pairs):
    rows = [(s, ind, terr, "D", None, "u", True, dt.datetime(2020, 1, 1)) for s, ind, terr in pairs]
    return spark.createDataFrame(rows, SERIES_CATALOG)


def _uf_stored(spark, rows):
    return spark.createDataFrame(
        [("T1", d, d.year, d.month, v, None, False) for d, v in rows], UF_DIARIO
    )


def test_incremental_delta_takes_only_new_dates_and_new_series(spark):
    when = dt.datetime(2024, 1, 10, 12)
    obs = spark.createDataFrame(
        [
            ("U1", dt.date(2024, 1, 1), 10.0, when, "uf_diario", 5),
            ("U1", dt.date(2024, 1, 2), 11.5, when, "uf_diario", 5),  # revised, at the mark
            ("U1", dt.date(2024, 1, 3), 12.0, when, "uf_diario", 5),
            ("U2", dt.date(2024, 1, 1), 7.0, when, "uf_diario", 5),
        ],
        OBSERVATIONS,
    )
    catalog = _catalog(spark, [("U1", "uf_diario", "T1"), ("U2", "uf_diario", "T2")])
    stored = _uf_stored(spark, [(dt.date(2024, 1, 2), 11.0)])
    delta = load.incremental_delta(obs, catalog, stored, INDICATORS["uf_diario"])
    got = sorted((r.territorio, r.fecha) for r in delta.collect())
    assert got == [("T1", dt.date(2024, 1, 3)), ("T2", dt.date(2024, 1, 1))]
    again = stored.unionByName(delta.select(*UF_DIARIO.fieldNames()))
    assert load.incremental_delta(obs, catalog, again, INDICATORS["uf_diario"]).count() == 0


def test_future_date_skips_whole_download(spark):
    when = dt.datetime(2024, 1, 10, 12)
    obs = spark.createDataFrame(
        [
            ("U1", dt.date(2024, 1, 9), 1.0, when, "uf_diario", 5),
            ("U1", dt.date(2024, 1, 11), 1.0, when, "uf_diario", 5),
        ],
        OBSERVATIONS,
    )
    catalog = _catalog(spark, [("U1", "uf_diario", "T1")])
    stored = _uf_stored(spark, [])
    assert load.incremental_delta(obs, catalog, stored, INDICATORS["uf_diario"]).count() == 0


def _sequential_replay(downloads, marks):
    """Brute force: apply downloads one at a time in time order, as monthly runs would."""
    out = []
    for when, run, serie, terr, rows in sorted(downloads, key=lambda d: (d[0], d[1], d[2])):
        clean = [(f, v) for f, v in rows if f is not None and v is not None]
        if not clean or max(f for f, _ in clean) > when.date():
            continue
        mark = marks.get(terr)
        new = [(f, v) for f, v in clean if mark is None or f > mark]
        out += [(terr, serie, f, v, when) for f, v in new]
        if new:
            marks[terr] = max(f for f, _ in new) if mark is None else max(mark, *(f for f, _ in new))
    return sorted(out)


def test_replay_equals_sequential_loads(spark):
    d = dt.date
    downloads = [
        (dt.datetime(2024, 2, 5, 11), 1, "U1", "T1", [(d(2024, 1, 30), 1.0), (d(2024, 2, 5), 2.0)]),
        (dt.datetime(2024, 3, 5, 11), 2, "U1", "T1", [(d(2024, 1, 30), 1.5), (d(2024, 3, 5), 3.0)]),
        # future-dated: rejected whole
        (dt.datetime(2024, 3, 20, 9), 9, "U1", "T1", [(d(2024, 3, 25), 9.0)]),
        (dt.datetime(2024, 4, 5, 11), 3, "U1", "T1", [(d(2024, 3, 1), 4.0), (d(2024, 4, 1), 5.0)]),
        (dt.datetime(2024, 2, 5, 11), 1, "U2", "T2", [(d(2024, 2, 1), 7.0), (None, 1.0)]),
        (dt.datetime(2024, 3, 5, 11), 2, "U2", "T2", [(d(2024, 1, 1), 6.0)]),
        (dt.datetime(2024, 3, 6, 11), 2, "U3", "T3", [(d(2024, 3, 1), 1.0), (d(2024, 3, 1), 1.0)]),
    ]
    rows = [
        (s, f, v, when, "uf_diario", run) for when, run, s, _, rs in downloads for f, v in rs
    ]
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    catalog = _catalog(spark, [("U1", "uf_diario", "T1"), ("U2", "uf_diario", "T2"), ("U3", "uf_diario", "T3")])
    stored_marks = {"T2": d(2024, 1, 15)}
    marks_df = spark.createDataFrame(
        [("uf_diario", t, m) for t, m in stored_marks.items()], "tabla string, territorio string, hwm date"
    )
    got = sorted(
        (r.territorio, r.serie_id, r.fecha, r.valor, r.descargado_en)
        for r in load.replay_history(obs, catalog, marks_df).collect()
    )
    assert got == _sequential_replay(downloads, dict(stored_marks))


def _copy_tables(spark, src, dst):
    for name in CURATED_TABLES:
        read_table(spark, src, name).write.parquet(table_path(dst, name))


def test_refresh_appends_once_and_reports_it(spark, sf001, workdir):
    target = f"{workdir}/warehouse"
    _copy_tables(spark, sf001, target)
    run_id = load_jobs.latest_request_run(spark, sf001)
    before = {t: read_table(spark, target, t).count() for t in CURATED_TABLES}
    first = load_jobs.execute_refresh(spark, sf001, target, run_id, snapshot_root=f"{workdir}/lake")
    assert first["status"] == "ok"
    report = first["report"]
    per_table = {
        r.tabla: r.n for r in report.groupBy("tabla").agg(F.sum("n_appended").alias("n")).collect()
    }
    for t in CURATED_TABLES:
        assert read_table(spark, target, t).count() == before[t] + first["appended"][t]
        assert first["appended"][t] == (per_table.get(t) or 0)
    second = load_jobs.execute_refresh(spark, sf001, target, run_id)
    assert second["status"] == "ok"
    assert all(n == 0 for n in second["appended"].values())
    assert second["report"].where("status = 'loaded'").count() == 0


def test_load_indicator_rerun_adds_nothing(spark, sf001, workdir):
    target = f"{workdir}/wh"
    _copy_tables(spark, sf001, target)
    run_time = dt.datetime(2024, 1, 2, 3, 4, 5)
    n1 = load_jobs.load_indicator(
        spark, sf001, target, "dolar_observado", lookback=True, snapshot_root=target, run_time=run_time
    )
    assert spark.read.json(f"{target}/raw/dolar_observado/20240102_030405").count() >= n1 > 0
    n2 = load_jobs.load_indicator(spark, sf001, target, "dolar_observado", lookback=True)
    assert n1 == load_jobs.append_with_lookback(spark, sf001).count()
    assert n2 == 0


def test_write_replay_resumes_without_duplicates(spark, sf001, workdir):
    target = f"{workdir}/replay"
    _copy_tables(spark, sf001, target)
    expected = load_jobs.replay_history_load(spark, sf001).groupBy("tabla").count().collect()
    written = load_jobs.write_replay(spark, sf001, target)
    assert written == {**{t: 0 for t in CURATED_TABLES}, **{r.tabla: r["count"] for r in expected}}
    assert all(n == 0 for n in load_jobs.write_replay(spark, sf001, target).values())


def test_two_loads_keep_both_month_end_flags(spark):
    """A mid-month load flags its last day; the next load flags the real month end too."""
    from tsindicators.operators import views

    catalog = _catalog(spark, [("U1", "uf_diario", "T1")])
    spec = INDICATORS["uf_diario"]

    def download(start, end, when, run):
        days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
        rows = [("U1", f, 100.0 + i, when, "uf_diario", run) for i, f in enumerate(days)]
        return spark.createDataFrame(rows, OBSERVATIONS)

    stored = _uf_stored(spark, [])
    first = load.incremental_delta(
        download(dt.date(2024, 1, 30), dt.date(2024, 2, 5), dt.datetime(2024, 2, 5, 12), 1), catalog, stored, spec
    )
    assert first.count() == 7
    stored = stored.unionByName(first)
    second = load.incremental_delta(
        download(dt.date(2024, 1, 30), dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 12), 2), catalog, stored, spec
    )
    assert second.count() == 29
    stored = stored.unionByName(second)
    flags = sorted(r.fecha for r in stored.where("es_fin_de_mes").collect())
    assert flags == [dt.date(2024, 1, 31), dt.date(2024, 2, 5), dt.date(2024, 2, 29), dt.date(2024, 3, 5)]
    ipc = spark.createDataFrame(
        [("T1", dt.date(2024, 2, 1), 2024, 2, "February", 0.1, None)], "territorio string, fecha date, anio bigint, mes bigint, mes_nombre string, variacion_mensual double, variacion_anual double"
    )
    empty_imacec = spark.createDataFrame([], "territorio string, fecha date, anio bigint, mes bigint, mes_nombre string, indice_imacec double, variacion_anual_pct double")
    empty_dolar = spark.createDataFrame([], "territorio string, fecha date, anio bigint, mes bigint, valor_dolar double, variacion_diaria_pct double, promedio_30d double")
    rows = views.monthly_summary(ipc, empty_imacec, stored, empty_dolar).collect()
    assert len(rows) == 2


def test_split_loads_equal_one_load_except_flags(spark):
    """Loading a history in two steps gives the rows of one load; only month-end flags differ."""
    catalog = _catalog(spark, [("U1", "uf_diario", "T1")])
    spec = INDICATORS["uf_diario"]

    def download(end, when, run):
        days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range((end - dt.date(2024, 1, 1)).days + 1)]
        return spark.createDataFrame(
            [("U1", f, 50.0 + (i % 7), when, "uf_diario", run) for i, f in enumerate(days)], OBSERVATIONS
        )

    full = download(dt.date(2024, 4, 5), dt.datetime(2024, 4, 5, 12), 2)
    one = load.incremental_delta(full, catalog, _uf_stored(spark, []), spec)
    first = load.incremental_delta(download(dt.date(2024, 2, 14), dt.datetime(2024, 2, 14, 12), 1), catalog, _uf_stored(spark, []), spec)
    second = load.incremental_delta(full, catalog, first, spec)
    two = first.unionByName(second)
    cols = ["territorio", "fecha", "anio", "mes", "valor_uf", "variacion_diaria_pct"]
    assert sorted(one.select(cols).collect()) == sorted(two.select(cols).collect())
    extra = sorted(r.fecha for r in two.where("es_fin_de_mes").exceptAll(one.where("es_fin_de_mes")).collect())
    assert extra == [dt.date(2024, 2, 14)]


def test_json_snapshot_round_trips_every_row(spark, sf001, workdir):
    """Snapshot records read back under the declared schema equal the transformed rows."""
    from tests.oracle import spark_rows
    from tsindicators.operators import indicators
    from tsindicators.sources import sinks

    obs = read_table(spark, sf001, "observations")
    _, curated_rows = indicators.dispatch(obs)
    rows = curated_rows["uf_diario"]
    path = sinks.json_snapshot(rows, workdir, "uf_diario", dt.datetime(2026, 11, 5, 11, 30, tzinfo=dt.timezone.utc))
    assert path.endswith("/raw/uf_diario/20261105_113000")
    back = spark.read.schema(rows.schema).json(path)
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(rows), key=str)
    # null fields are written, not dropped, and text stays unescaped UTF-8 (row made up for the test)
    made_up = spark.createDataFrame([("Año ñirelo", None)], "titulo string, valor double")
    p2 = sinks.json_snapshot(made_up, workdir, "texto", dt.datetime(2026, 1, 1))
    assert spark.read.text(p2).first()[0] == '{"titulo":"Año ñirelo","valor":null}'


def test_json_snapshot_job_reports_what_it_wrote(spark, sf001):
    got = {r.indicador: r.n_records for r in load_jobs.json_snapshot(spark, sf001).collect()}
    from tsindicators.operators import indicators

    obs = read_table(spark, sf001, "observations")
    run = obs.agg(F.max(F.struct("descargado_en", "run_id")).alias("r")).first()["r"]["run_id"]
    _, curated_rows = indicators.dispatch(obs.where(F.col("run_id") == run))
    want = {INDICATORS_BY_TABLE[t]: df.count() for t, df in curated_rows.items()}
    assert got == want


INDICATORS_BY_TABLE = {spec.table: name for name, spec in INDICATORS.items()}


@pytest.mark.parametrize("indicador", sorted(INDICATORS))
def test_lookback_equals_transforming_the_whole_history(spark, indicador):
    """Reading back only the last rows gives what transforming all stored rows would."""
    from pyspark.sql import Window

    spec = INDICATORS[indicador]
    monthly = spec.table in ("ipc_mensual", "imacec_mensual")
    step = 31 if monthly else 1

    def day(i):
        d = dt.date(2022, 1, 1) + dt.timedelta(days=i * step)
        return d.replace(day=1) if monthly else d

    catalog = _catalog(spark, [("S1", indicador, "T1"), ("S2", indicador, "T2")])
    when = dt.datetime(2030, 1, 5, 12)  # after every date, so the gate passes
    # stored history: T1 long (with a copied row), T2 shorter than any window
    hist_rows = [("T1", day(i), 100.0 + (i % 5)) for i in range(40)] + [("T1", day(39), 104.0)]
    hist_rows += [("T2", day(i), 50.0 + i) for i in range(3)]
    history = spark.createDataFrame(
        [(t, "S1" if t == "T1" else "S2", f, v, when, indicador, 0) for t, f, v in hist_rows],
        "territorio string, serie_id string, fecha date, valor double, descargado_en timestamp, indicador string, run_id bigint",
    )
    full_stored = spec.transform(history.drop("territorio"), ("serie_id",)).join(
        catalog.select("serie_id", "territorio"), "serie_id"
    ).select(*spec.columns)
    stored = full_stored.unionByName(full_stored.where(F.col("fecha") == day(39)))  # a copied load
    new_obs = spark.createDataFrame(
        [(s, day(i), 90.0 + i, when, indicador, 7) for s, rng in (("S1", range(35, 50)), ("S2", range(0, 8))) for i in rng],
        OBSERVATIONS,
    )
    got = load.incremental_delta_with_lookback(new_obs, catalog, stored, spec)
    # whole history: every distinct stored row, then the new rows past the mark
    marks = stored.groupBy("territorio").agg(F.max("fecha").alias("hwm"))
    seq = (
        stored.distinct().select("territorio", "fecha", F.col(spec.value_column).alias("valor"))
        .unionByName(
            new_obs.join(catalog.select("serie_id", "territorio"), "serie_id")
            .join(marks, "territorio")
            .where(F.col("fecha") > F.col("hwm"))
            .select("territorio", "fecha", "valor")
        )
    )
    want = spec.transform(seq, ("territorio",)).join(marks, "territorio").where(F.col("fecha") > F.col("hwm"))
    assert sorted(spark_rows_of(got)) == sorted(spark_rows_of(want.select(*spec.columns)))
    assert got.count() == 10 + 5


def spark_rows_of(df):
    from tests.oracle import spark_rows

    return [tuple(str(x) for x in r) for r in spark_rows(df)]
