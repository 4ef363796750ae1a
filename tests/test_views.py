"""Hand-computed cases of the reporting views and the gate."""

import datetime as dt

from tsindicators.operators import quality, stored, views
from tsindicators.schemas import (
    DOLAR_DIARIO,
    IMACEC_MENSUAL,
    IPC_MENSUAL,
    OBSERVATIONS,
    SERIES_CATALOG,
    UF_DIARIO,
)

d = dt.date


def _ipc(spark, rows):
    return spark.createDataFrame(
        [(t, f, f.year, f.month, "x", v, a) for t, f, v, a in rows], IPC_MENSUAL
    )


def _imacec(spark, rows):
    return spark.createDataFrame(
        [(t, f, f.year, f.month, "x", v, c) for t, f, v, c in rows], IMACEC_MENSUAL
    )


def _uf(spark, rows):
    return spark.createDataFrame(
        [(t, f, f.year, f.month, v, None, flag) for t, f, v, flag in rows], UF_DIARIO
    )


def _dolar(spark, rows):
    return spark.createDataFrame(
        [(t, f, f.year, f.month, v, None, None) for t, f, v in rows], DOLAR_DIARIO
    )


def test_summary_left_joins_and_no_carry_over(spark):
    ipc = _ipc(spark, [("T", d(2024, 1, 1), 0.5, None)])
    imacec = _imacec(spark, [("T", d(2024, 1, 15), 100.0, 1.0)])  # not the same day
    uf = _uf(spark, [])
    dolar = _dolar(spark, [("T", d(2023, 12, 29), 900.0)])  # only in the month before
    rows = views.monthly_summary(ipc, imacec, uf, dolar).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.indice_imacec is None and r.dolar_fin_mes is None and r.uf_fin_mes is None


def test_summary_two_flags_give_two_rows_and_last_dollar_wins(spark):
    ipc = _ipc(spark, [("T", d(2024, 2, 1), 0.5, 3.1)])
    uf = _uf(
        spark,
        [
            ("T", d(2024, 2, 5), 10.0, True),
            ("T", d(2024, 2, 29), 11.0, True),
            ("T", d(2024, 2, 28), 10.9, False),
        ],
    )
    dolar = _dolar(spark, [("T", d(2024, 2, 28), 950.0), ("T", d(2024, 2, 29), 951.0), ("T", d(2024, 2, 29), 953.0)])
    rows = views.monthly_summary(ipc, _imacec(spark, []), uf, dolar).collect()
    assert sorted(r.uf_fin_mes for r in rows) == [10.0, 11.0]
    assert {r.dolar_fin_mes for r in rows} == {953.0}


def test_trailing_months_window(spark):
    months = []
    y, m = 2024, 1
    while (y, m) <= (2025, 2):
        months.append(d(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    ipc = _ipc(spark, [("T", f, 0.1, None) for f in months])
    summary = views.monthly_summary(ipc, _imacec(spark, []), _uf(spark, []), _dolar(spark, []), sort=False)
    got = [r.fecha for r in views.trailing_months(summary, d(2025, 3, 15)).collect()]
    assert got[0] == d(2025, 2, 1) and got[-1] == d(2024, 3, 1) and len(got) == 12


def test_month_over_month_needs_the_previous_calendar_month(spark):
    dolar = _dolar(spark, [("T", d(2024, 1, 10), 900.0), ("T", d(2024, 2, 10), 945.0), ("T", d(2024, 4, 10), 1000.0)])
    got = {
        r.fecha: r.dolar_variacion_mom_pct
        for r in views.month_over_month(views.dolar_monthly(dolar)).collect()
    }
    assert got == {d(2024, 1, 1): None, d(2024, 2, 1): 5.0, d(2024, 4, 1): None}


def test_monthly_stats_and_yearly_sum(spark):
    uf = _uf(spark, [("T", d(2024, 1, i + 1), v, False) for i, v in enumerate([10.0, 20.0, 60.0])])
    r = views.uf_monthly_stats(uf).collect()[0]
    assert (r.uf_promedio_mes, r.uf_min_mes, r.uf_max_mes, r.uf_rango_mes) == (30.0, 10.0, 60.0, 50.0)
    ipc = _ipc(spark, [("T", d(2024, 1, 1), 0.5, None), ("T", d(2024, 2, 1), -0.2, None), ("T", d(2024, 3, 1), 0.005, None)])
    y = views.ipc_yearly_inflation(ipc).collect()[0]
    assert (y.inflacion_anual_pct, y.meses_con_dato) == (0.31, 3)  # 0.305 rounds away from zero


def test_gate_and_report_on_made_up_downloads(spark):
    t = dt.datetime(2024, 3, 5, 12)
    rows = [
        ("OK", d(2024, 3, 5), 1.0, t, "uf_diario", 1),
        ("FUT", d(2024, 3, 6), 1.0, t, "uf_diario", 1),
        ("FUT", d(2024, 3, 1), 1.0, t, "uf_diario", 1),
        ("NUL", None, 1.0, t, "uf_diario", 1),
        ("NUL", d(2024, 3, 1), 1.0, t, "uf_diario", 1),
    ]
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    catalog = spark.createDataFrame(
        [(s, "uf_diario", "T", "D", None, "u", True, t) for s in ("OK", "FUT", "NUL", "NONE")], SERIES_CATALOG
    )
    report = {r.serie_id: (r.errors, r.passed) for r in quality.quality_report(obs, catalog).collect()}
    assert report == {
        "OK": ([], True),
        "FUT": (["future_dates"], False),
        "NUL": (["null_dates"], False),
        "NONE": (["empty"], False),
    }
    gated = sorted((r.serie_id, r.fecha) for r in quality.quality_gate(obs).collect())
    # the gate cleans first: the null date is dropped and the rest of its download passes
    assert gated == [("NUL", d(2024, 3, 1)), ("OK", d(2024, 3, 5))]


def test_stale_flags_and_stored_duplicates(spark):
    uf = _uf(
        spark,
        [
            ("T", d(2024, 2, 5), 10.0, True),
            ("T", d(2024, 2, 5), 10.0, True),
            ("T", d(2024, 2, 29), 11.0, True),
            ("T", d(2024, 3, 5), 12.0, True),
        ],
    )
    stale = stored.stale_month_end_flags(uf).collect()
    assert [(r.mes, r.n_flagged_dates, r.first_flagged, r.last_flagged) for r in stale] == [
        (2, 2, d(2024, 2, 5), d(2024, 2, 29))
    ]
    assert stale[0].last_fecha == d(2024, 2, 29)
    dups = stored.duplicate_stored_rows({"uf_diario": uf}).collect()
    assert [(r.fecha, r.n_rows, r.n_distinct) for r in dups] == [(d(2024, 2, 5), 2, 1)]


def test_published_views_answer_sql(spark, sf001):
    from tsindicators.plans import views as view_jobs

    names = view_jobs.publish_reporting_views(spark, sf001)
    for name in names:
        assert spark.catalog.tableExists(name)
    n = spark.sql("SELECT count(*) FROM vw_resumen_mensual").first()[0]
    assert n == view_jobs.monthly_summary(spark, sf001).count()
    newest = spark.sql("SELECT max(fecha) FROM vw_ultimos_13_meses").first()[0]
    assert newest == spark.sql("SELECT max(fecha) FROM vw_resumen_mensual").first()[0]


def test_command_line_writes_a_job_result(spark, sf001, workdir):
    from tsindicators.__main__ import main

    main(["uf_month_end", sf001, "--output", f"{workdir}/out"])
    assert spark.read.parquet(f"{workdir}/out").count() == spark.read.parquet(f"{sf001}/uf_diario.parquet").selectExpr(
        "territorio", "trunc(fecha, 'MM')"
    ).distinct().count()
