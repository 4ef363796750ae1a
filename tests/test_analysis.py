"""Real prices, seasonal adjustment, co-movement, forecasts and stray values."""

import datetime as dt
import math

import pytest

from tests.oracle import assert_close_rows
from tsindicators.operators import analysis
from tsindicators.plans import analysis as jobs
from tsindicators.plans import quality
from tsindicators.schemas import DOLAR_DIARIO, IMACEC_MENSUAL, IPC_MENSUAL, OBSERVATIONS, UF_DIARIO
from tsindicators.sources import sinks


def month(k):
    return dt.date(k // 12, k % 12 + 1, 1)


FIRST = 2017 * 12


def ipc_table(spark, rates):
    rows = [("T", month(k), month(k).year, month(k).month, "x", v, None) for k, v in rates]
    return spark.createDataFrame(rows, IPC_MENSUAL)


def imacec_table(spark, values):
    rows = [("T", month(k), month(k).year, month(k).month, "x", v, None) for k, v in values]
    return spark.createDataFrame(rows, IMACEC_MENSUAL)


@pytest.mark.parametrize(
    "module,name,keys",
    [
        (jobs, "constant_prices", 2),
        (jobs, "seasonally_adjusted_activity", 2),
        (jobs, "lead_lag_correlations", 4),
        (quality, "implausible_values", 5),
    ],
)
def test_matches_sql(spark, sf001, odd, module, name, keys):
    sql = getattr(module, name.upper() + "_SQL")
    assert assert_close_rows(getattr(module, name)(spark, sf001), sf001, sql, keys) > 0
    assert_close_rows(getattr(module, name)(spark, odd), odd, sql, keys)


def test_price_index_needs_every_month_up_to_the_base_year(spark):
    gap = 2020 * 12 + 5
    rates = [(k, 1.0) for k in range(FIRST, 2021 * 12) if k != gap] + [(gap, -100.0)]
    dolar = spark.createDataFrame([("T", dt.date(2019, 1, 7), 2019, 1, 500.0, None, None)], DOLAR_DIARIO)
    found = analysis.constant_prices(ipc_table(spark, rates), spark.createDataFrame([], UF_DIARIO), dolar)
    rows = {r.fecha: r for r in found.collect()}
    base = sum(1.01**i for i in range(12)) / 12
    assert math.isclose(rows[dt.date(2018, 1, 1)].indice_precios, 100 / base)
    assert math.isclose(rows[dt.date(2017, 1, 1)].indice_precios, 100 / base / 1.01**12)
    assert math.isclose(rows[dt.date(2019, 1, 1)].dolar_real, 500 * base / 1.01**12)
    assert month(gap) not in rows and rows[month(gap + 1)].indice_precios is None
    assert rows[dt.date(2018, 1, 1)].uf_real is None


def test_adjustment_removes_a_pure_season(spark):
    season = [0.9, 1.1, 1.0, 0.8, 1.2, 1.0, 0.95, 1.05, 1.0, 0.85, 1.15, 1.0]
    values = [(k, 200 * season[k % 12]) for k in range(FIRST, FIRST + 36)]
    rows = analysis.seasonally_adjusted_activity(imacec_table(spark, values)).collect()
    assert len(rows) == 36
    assert all(math.isclose(r.indice_desestacionalizado, 200) for r in rows)
    assert sum(r.variacion_mensual_pct is None for r in rows) == 1
    short = analysis.seasonally_adjusted_activity(imacec_table(spark, values[:20])).collect()
    assert all(r.factor_estacional is None and r.indice_desestacionalizado is None for r in short)


def test_a_follower_is_found_at_its_lag(spark):
    wave = [math.sin(k * k) for k in range(60)]
    rows = [("T", "a", k, wave[k]) for k in range(60)]
    rows += [("T", "b", k + 5, -wave[k]) for k in range(60)] + [("T", "flat", k, 1.0) for k in range(60)]
    changes = spark.createDataFrame(rows, "territorio string, indicador string, k int, x double")
    found = {(r.guia, r.seguidor, r.rezago): r for r in analysis.lead_lag_correlations(changes).collect()}
    assert math.isclose(found["a", "b", 5].correlacion, -1) and found["a", "b", 5].n_meses == 60
    assert found["a", "b", 0].correlacion == found["b", "a", 0].correlacion
    assert abs(found["b", "a", 5].correlacion) < 0.6
    assert found["a", "flat", 3].correlacion is None and found["a", "flat", 3].n_meses == 57
    assert len(found) == 6 * 13


def test_forecasts_beat_repeating_last_year(spark, sf001):
    rows = jobs.forecast_indicators(spark, sf001).collect()
    assert all(r.pronostico is not None and math.isfinite(r.pronostico) for r in rows)
    actual = {(r.tabla, r.territorio, r.fecha): r.valor_real for r in rows if r.valor_real is not None}
    assert actual
    tables = jobs.curated(spark, sf001)
    for name, (_, value) in analysis.TABLE_VALUES.items():
        months = {(r.territorio, r.k): r.v for r in analysis.month_values(tables[name], value).collect()}
        ours = naive = 0.0
        for r in rows:
            before = months.get((r.territorio, r.fecha.year * 12 + r.fecha.month - 13))
            if r.tabla == name and r.valor_real is not None and before is not None:
                assert r.valor_real == months[r.territorio, r.fecha.year * 12 + r.fecha.month - 1]
                ours += abs(r.pronostico - r.valor_real)
                naive += abs(before - r.valor_real)
        assert ours <= 0.9 * naive, name


def test_forecasts_ignore_later_values(spark):
    values = [(k, 100.0 + k % 12 + (k - FIRST) / 10) for k in range(FIRST, FIRST + 40)]
    origin = month(FIRST + 27)

    def forecasts(changed):
        tables = {"imacec_mensual": imacec_table(spark, changed)}
        found = analysis.forecast_indicators(tables).where(f"origen = date'{origin}'").collect()
        return {r.fecha: r.pronostico for r in found}

    later = [(k, v * 3 if month(k) > origin else v) for k, v in values]
    assert len(forecasts(values)) == 12 and forecasts(values) == forecasts(later)
    few = analysis.forecast_indicators({"imacec_mensual": imacec_table(spark, values[:30])})
    assert {r.origen for r in few.collect()} == {month(FIRST + 29)}


def test_stray_values_go_to_quarantine_and_others_stay(spark, workdir):
    when = dt.datetime(2024, 3, 1)
    level = [10.0, 10.1, 10.2, 0.0, 10.3, 10.4, 30.0, 30.1, 30.2, 30.3, 30.4, 99.0]
    rows = [("S", dt.date(2024, 1, i + 1), v, when, "x", 1) for i, v in enumerate(level)]
    rows += [("two", dt.date(2024, 1, i), float(i) * 1000, when, "x", 1) for i in (1, 2)]
    rows += [rows[3], ("S", None, 5.0, when, "x", 1)]
    names = ["serie_id", "fecha", "valor", "descargado_en", "indicador", "run_id"]
    obs = spark.createDataFrame(rows, names).select(*OBSERVATIONS.names)
    sinks.typed_append(obs, workdir, "observations", OBSERVATIONS)
    for _ in range(2):
        found = quality.implausible_values(spark, workdir, workdir + "/quarantine")
        assert sorted(r.valor for r in found.collect()) == [0.0, 99.0]
    kept = quality.plausible_observations(spark, workdir, workdir + "/quarantine")
    assert kept.count() == len(rows) - 3
