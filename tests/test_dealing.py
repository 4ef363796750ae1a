"""Rows are grouped in tasks whose number follows the files, however well the rows compress."""

import datetime as dt

import pytest

from tsindicators.operators import quality, stored
from tsindicators.operators.dealing import TASKS_PER_READ
from tsindicators.schemas import OBSERVATIONS, UF_DIARIO

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(40)]


@pytest.fixture(scope="module")
def obs(spark):
    times = [dt.datetime(2024, 3, run) for run in (1, 2)]
    rows = [(s, d, float(t.day), t, "uf_diario", t.day) for s in "AB" for d in DAYS for t in times]
    return spark.createDataFrame(rows * 2, OBSERVATIONS).coalesce(1)


def test_duplicate_dates(obs):
    assert quality.duplicate_dates(obs).rdd.getNumPartitions() == TASKS_PER_READ


def test_implausible_values(obs):
    assert quality.implausible_values(obs).rdd.getNumPartitions() == TASKS_PER_READ


def test_duplicate_stored_rows(spark):
    uf = spark.createDataFrame([("A", d, 2024, 1, 1.0, None, True) for d in DAYS] * 2, UF_DIARIO).coalesce(1)
    assert stored.duplicate_stored_rows({"uf_diario": uf}).rdd.getNumPartitions() == TASKS_PER_READ


def test_rebuilt_values(spark, obs):
    catalog = spark.createDataFrame([("A", "T", "uf_diario")], "serie_id string, territorio string, indicador string")
    uf = spark.createDataFrame([("T", d, 2024, 1, 9.0, None, True) for d in DAYS], UF_DIARIO)
    downloads = obs.select("serie_id", "run_id", "descargado_en", "fecha", "valor")
    values = stored.rebuilt_values(downloads, catalog, {"uf_diario": uf}, 8)
    assert values.rdd.getNumPartitions() == 8
    assert sorted(r.fecha for r in values.where("valor = 2").collect()) == DAYS
