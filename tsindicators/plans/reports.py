"""Stored reports that are kept up to date by the months that a load touched.

A load writes down the months it is about to add rows to before it adds any. They
stay noted until every report has been brought up to date, so a run that stopped
midway is completed by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.operators import load, views
from tsindicators.operators.indicators import INDICATORS
from tsindicators.plans.views import curated
from tsindicators.schemas import PENDING_MONTHS, REPORT_SCHEMAS
from tsindicators.session import shared_dir
from tsindicators.sources import sinks
from tsindicators.sources.tables import read_table, table_folders

MONTH = ("territorio", "anio", "mes")

# The columns that tell which rows of a report belong to a touched month.
REPORT_KEYS = {
    "monthly_summary": MONTH,
    "uf_monthly_stats": MONTH,
    "ipc_yearly_inflation": ("territorio", "anio"),
    "dolar_monthly": ("territorio", "fecha"),
}


def _report(name: str, t: dict[str, DataFrame]) -> DataFrame:
    if name == "monthly_summary":
        return views.monthly_summary(t["ipc_mensual"], t["imacec_mensual"], t["uf_diario"], t["dolar_diario"], sort=False)
    one_table = {
        "uf_monthly_stats": (views.uf_monthly_stats, "uf_diario"),
        "ipc_yearly_inflation": (views.ipc_yearly_inflation, "ipc_mensual"),
        "dolar_monthly": (views.dolar_monthly, "dolar_diario"),
    }
    report, table = one_table[name]
    return report(t[table])


def _touched_rows(name: str, tables: dict[str, DataFrame], months: DataFrame) -> DataFrame:
    """The rows of a report for some months, computed from the stored rows of these months only."""
    period = [c for c in MONTH if c != "mes" or name != "ipc_yearly_inflation"]
    chosen = months.select(*period).distinct()
    return _report(name, {t: df.join(chosen, period, "left_semi") for t, df in tables.items()})


def _deltas(spark: SparkSession, base_dir: str, warehouse: str) -> dict[str, DataFrame]:
    """What the newest downloads add to each curated table."""
    obs, catalog = read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "series_catalog")
    stored = curated(spark, warehouse)
    return {s.table: load.incremental_delta(obs, catalog, stored[s.table], s) for s in INDICATORS.values()}


def _months(deltas: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, [d.select(*MONTH) for d in deltas.values()]).distinct()


def refresh_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly summary rows of the months that the next load touches, as they are after it."""
    deltas = _deltas(spark, base_dir, base_dir)
    after = {name: df.unionByName(deltas[name]) for name, df in curated(spark, base_dir).items()}
    return _touched_rows("monthly_summary", after, _months(deltas))


def update_reports(spark: SparkSession, base_dir: str, warehouse: str) -> None:
    """Load the newest downloads into the tables of a warehouse and bring its stored reports up to date.

    Of a stored report only the rows of touched months are computed again; a report that is not
    there yet is computed whole. Each equals its full recomputation afterwards. A run
    that finds nothing to load and nothing left over writes nothing.
    """
    shared_dir(spark)
    sinks.ensure_namespace(spark, warehouse)
    deltas = {table: df.checkpoint() for table, df in _deltas(spark, base_dir, warehouse).items()}
    new = _months(deltas)
    if not new.isEmpty():
        sinks.typed_append(new, warehouse, "pending_months", PENDING_MONTHS)
    for table, delta in deltas.items():
        if not delta.isEmpty():
            sinks.typed_append(delta, warehouse, table, delta.schema)
    pending = read_table(spark, warehouse, "pending_months", missing_ok=True).distinct().checkpoint()
    tables, nothing_new = curated(spark, warehouse), pending.isEmpty()
    for name, keys in REPORT_KEYS.items():
        if not table_folders(spark, warehouse, name):
            rows = _report(name, tables)
        elif nothing_new:
            continue
        else:
            touched = pending.withColumn("fecha", F.make_date("anio", "mes", F.lit(1))).select(*keys).distinct()
            kept = read_table(spark, warehouse, name).join(touched, list(keys), "left_anti")
            columns = REPORT_SCHEMAS[name].names
            rows = kept.select(*columns).unionByName(_touched_rows(name, tables, pending).select(*columns))
        sinks.replace_table(rows, warehouse, name, REPORT_SCHEMAS[name])
    if not nothing_new:
        sinks.replace_table(pending.limit(0), warehouse, "pending_months", PENDING_MONTHS)
