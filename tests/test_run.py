import datetime as dt

from pyspark.sql import functions as F

from tsindicators.plans.run import scheduled_run
from tsindicators.schemas import SERIES_CATALOG
from tsindicators.sources.tables import read_table, table_path


class MadeUpProvider:
    """A provider made up for the test: daily UF values, one failing series."""

    def __call__(self, request):
        if request["serie_id"] == "BROKEN":
            return 502, None, "502 Server Error"
        start, end = request["date_start"], request["date_end"]
        days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
        obs = ",".join(
            f'{{"indexDateString":"{d.day}-{d.month}-{d.year}","value":"{100 + i},5"}}'
            for i, d in enumerate(days)
        )
        return 200, '{"code":0,"Series":{"Obs":[' + obs + "]}}", None


def test_scheduled_run_end_to_end(spark, workdir):
    landing, warehouse = f"{workdir}/landing", f"{workdir}/warehouse"
    t = dt.datetime(2024, 1, 1)
    catalog = spark.createDataFrame(
        [
            ("UF1", "uf_diario", "T1", "D", None, "pesos", True, t),
            ("BROKEN", "uf_diario", "T2", "D", None, "pesos", True, t),
            ("OFF", "uf_diario", "T3", "D", None, "pesos", False, t),
        ],
        SERIES_CATALOG,
    )
    catalog.write.parquet(table_path(landing, "series_catalog"))
    as_of = dt.date(2024, 3, 5)
    result = scheduled_run(
        spark, landing, warehouse, MadeUpProvider(), 1, as_of, first_date=dt.date(2024, 2, 1)
    )
    assert result["status"] == "ok"
    report = {r.serie_id: (r.status, r.n_appended) for r in result["report"].collect()}
    assert report == {"UF1": ("loaded", 34), "BROKEN": ("error", 0)}
    uf = read_table(spark, warehouse, "uf_diario")
    assert uf.count() == 34
    assert uf.where(F.col("es_fin_de_mes")).count() == 2
    # the next run asks again for everything but appends only what is new
    again = scheduled_run(
        spark, landing, warehouse, MadeUpProvider(), 2, dt.date(2024, 3, 6), first_date=dt.date(2024, 2, 1)
    )
    assert {r.serie_id: r.n_appended for r in again["report"].collect()} == {"UF1": 1, "BROKEN": 0}
    assert read_table(spark, warehouse, "uf_diario").count() == 35
