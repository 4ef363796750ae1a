"""Replacing stored tables, validity periods and gap-free rates, on small tables worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, spark_rows
from tsindicators.operators.views import daily_conversion_rates
from tsindicators.plans import stored, views
from tsindicators.schemas import DOLAR_DIARIO, TABLE_SCHEMAS, UF_DIARIO
from tsindicators.sources import sinks
from tsindicators.sources.tables import read_table, table_path

DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(n)


def at(n):
    return dt.datetime(2024, 3, 1) + dt.timedelta(n)


@pytest.mark.parametrize(
    ("module", "name"),
    [(views, "daily_conversion_rates"), (stored, "rebuild_stored_tables")],
)
def test_jobs_equal_sql(spark, sf001, odd, module, name):
    for base in (sf001, odd):
        assert assert_same_rows(getattr(module, name)(spark, base), base, getattr(module, f"{name.upper()}_SQL")) > 0


def test_rates_fill_gaps_from_earlier_days_only(spark):
    nan = float("nan")
    uf = [("A", day(0), 10.0), ("A", day(3), 30.0), ("A", day(3), 20.0), ("A", day(9), nan), ("B", day(1), 7.0)]
    dolar = [("A", day(1), 2.0), ("A", day(4), 0.0)]
    uf = spark.createDataFrame([(t, d, 2024, 1, v, None, True) for t, d, v in uf], UF_DIARIO)
    dolar = spark.createDataFrame([(t, d, 2024, 1, v, None, None) for t, d, v in dolar], DOLAR_DIARIO)
    assert sorted(tuple(r) for r in daily_conversion_rates(uf, dolar).collect()) == [
        ("A", day(0), 10.0, day(0), None, None, None),
        ("A", day(1), 10.0, day(0), 2.0, day(1), 5.0),
        ("A", day(2), 10.0, day(0), 2.0, day(1), 5.0),
        ("A", day(3), 30.0, day(3), 2.0, day(1), 15.0),
        ("A", day(4), 30.0, day(3), 0.0, day(4), None),
        ("B", day(1), 7.0, day(1), None, None, None),
    ]


def test_stopped_replacement_loses_nothing(spark, workdir, monkeypatch):
    def rows(*values):
        return spark.createDataFrame([("A", day(n), 2024, 1, v, None, True) for n, v in enumerate(values)], UF_DIARIO)

    def values():
        return sorted(r.valor_uf for r in read_table(spark, workdir, "uf_diario").collect())

    sinks.typed_append(rows(1.0, 2.0), workdir, "uf_diario", UF_DIARIO)
    stop = RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(sinks, "point_to", lambda *a: (_ for _ in ()).throw(stop))
        with pytest.raises(RuntimeError):
            sinks.replace_table(rows(9.0), workdir, "uf_diario", UF_DIARIO)
    assert values() == [1.0, 2.0]
    # A table may be computed from its own rows.
    doubled = read_table(spark, workdir, "uf_diario").withColumn("valor_uf", F.col("valor_uf") * 2)
    sinks.replace_table(doubled, workdir, "uf_diario", UF_DIARIO)
    sinks.typed_append(rows(5.0), workdir, "uf_diario", UF_DIARIO)
    assert values() == [2.0, 4.0, 5.0]


def test_replaced_tables_hold_the_rebuilt_rows_and_stay_the_same(spark, odd, workdir):
    for name in ("ipc_mensual", "uf_diario", "dolar_diario", "imacec_mensual"):
        sinks.typed_append(read_table(spark, odd, name), workdir, name, TABLE_SCHEMAS[name])
    expected = sorted(spark_rows(stored.rebuild_stored_tables(spark, odd)), key=str)
    for _ in range(2):
        stored.replace_stored_tables(spark, odd, workdir)
        uf = read_table(spark, workdir, "uf_diario")
        wanted = [r[1:5] + r[6:] for r in expected if r[0] == "uf_diario"]
        got = uf.select("territorio", "fecha", "valor_uf", "variacion_diaria_pct", "es_fin_de_mes")
        assert sorted(spark_rows(got), key=str) == wanted
        assert uf.groupBy("territorio", "fecha").count().where("count > 1").isEmpty()


def test_uf_of_rebuilt_territories_is_replaced(spark, odd, workdir):
    old = read_table(spark, odd, "uf_diario").limit(3).withColumn("territorio", F.lit("without downloads"))
    stale = read_table(spark, odd, "uf_diario")
    old.unionByName(stale).write.parquet(table_path(workdir, "uf_diario"))
    stored.replace_uf_from_vintage(spark, odd, workdir)
    rebuilt = stored.rebuild_uf_from_vintage(spark, odd)
    now = read_table(spark, workdir, "uf_diario")
    assert now.where("territorio = 'without downloads'").count() == 3
    mine = now.join(rebuilt.select("territorio").distinct(), "territorio", "left_semi").select(*UF_DIARIO.names)
    assert sorted(spark_rows(mine), key=str) == sorted(spark_rows(rebuilt.select(*UF_DIARIO.names)), key=str)
