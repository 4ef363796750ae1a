"""Checks and rebuilds of the curated tables against themselves and the downloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsindicators.functions.calendar import year_month_columns
from tsindicators.functions.numeric import round_half_even
from tsindicators.operators.dealing import deal
from tsindicators.operators.indicators import SPECS_BY_TABLE, IndicatorSpec, table_of
from tsindicators.operators.quality import quality_gate
from tsindicators.operators.views import TABLE_VALUES
from tsindicators.operators.windows import (
    change_column,
    clean_observations,
    month_end_column,
    series_window,
    with_exact_rolling_sum,
)


def stacked_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """(tabla, territorio, fecha, valor) of every stored row of every curated table."""
    parts = [
        df.select(
            F.lit(name).alias("tabla"),
            "territorio",
            "fecha",
            F.col(TABLE_VALUES[name][1]).alias("valor"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def high_water_mark(tables: dict[str, DataFrame]) -> DataFrame:
    """Greatest stored date and row count of every territory in every table.

    A missing or empty table contributes no row, which a load reads as 'no
    mark: take everything'.
    """
    return (
        stacked_dates(tables)
        .groupBy("tabla", "territorio")
        .agg(F.max("fecha").alias("hwm"), F.count(F.lit(1)).alias("n_rows"))
    )


def duplicate_stored_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Dates stored more than once per territory, with the number of distinct versions.

    Rows are first grouped by all their columns (nulls equal), which collapses
    exact copies; the second level counts versions per date in the same tasks.
    """
    parts = []
    for name, df in tables.items():
        versions = deal(df, "territorio", "fecha").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            versions.groupBy("territorio", "fecha")
            .agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("tabla"), "territorio", "fecha", "n_rows", "n_distinct")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_month_end_flags(uf: DataFrame) -> DataFrame:
    """UF months flagged as month end on two or more distinct dates."""
    months = ("territorio", "anio", "mes")
    per_date = uf.groupBy(*months, "fecha").agg(F.max("es_fin_de_mes").alias("__flag"))
    flagged = F.when(F.col("__flag"), F.col("fecha"))
    return (
        per_date.groupBy(*months)
        .agg(
            F.count(flagged).alias("n_flagged_dates"),
            F.min(flagged).alias("first_flagged"),
            F.max(flagged).alias("last_flagged"),
            F.max("fecha").alias("last_fecha"),
        )
        .where(F.col("n_flagged_dates") >= 2)
    )


def routed_current(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current values with the catalog territory, indicator and curated table (exact codes)."""
    cat = catalog.select("serie_id", "territorio", F.col("indicador").alias("__ind"))
    return (
        current.drop("indicador")
        .join(cat, "serie_id")
        .withColumnRenamed("__ind", "indicador")
        .withColumn("tabla", table_of("indicador"))
        .where(F.col("tabla").isNotNull())
    )


def late_observations(current: DataFrame, catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Current values dated at or before their stored mark yet absent from the stored table."""
    stored = stacked_dates(tables)
    hwm = stored.groupBy("tabla", "territorio").agg(F.max("fecha").alias("hwm"))
    present = stored.select("tabla", "territorio", "fecha").distinct()
    return (
        routed_current(current, catalog)
        .join(hwm, ["tabla", "territorio"])
        .where(F.col("fecha") <= F.col("hwm"))
        .join(present, ["tabla", "territorio", "fecha"], "left_anti")
        .select("tabla", "territorio", "serie_id", "fecha", "valor", "hwm")
    )


def stored_revisions(current: DataFrame, catalog: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Stored values that differ from the current downloaded value of the same date."""
    stored = (
        stacked_dates(tables)
        .select("tabla", "territorio", "fecha", F.col("valor").alias("stored_valor"))
        .distinct()
    )
    cur = routed_current(current, catalog).select(
        "tabla", "territorio", "serie_id", "fecha", F.col("valor").alias("current_valor")
    )
    return (
        stored.join(cur, ["tabla", "territorio", "fecha"])
        .where(F.col("stored_valor") != F.col("current_valor"))
        .select(
            "tabla",
            "territorio",
            "serie_id",
            "fecha",
            "stored_valor",
            "current_valor",
            (F.col("current_valor") - F.col("stored_valor")).alias("change"),
        )
    )


def rebuild_uf(current: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Restate each territory's UF table from current values up to ``as_of``.

    One row per current date, so the window per series is bounded by the
    calendar; flags are recomputed, which repairs stale month ends, and dates
    that arrived too late to append are restored.
    """
    cat = catalog.select("serie_id", "territorio")
    uf = (
        current.where(F.col("indicador") == "uf_diario")
        .where(F.col("fecha") <= F.lit(as_of).cast("date"))
        .join(cat, "serie_id")
    )
    w = Window.partitionBy("serie_id").orderBy("fecha")
    ym = year_month_columns("fecha")
    return uf.select(
        "territorio",
        "serie_id",
        "fecha",
        ym["anio"].alias("anio"),
        ym["mes"].alias("mes"),
        F.col("valor").alias("valor_uf"),
        change_column("valor", w, 1, 4).alias("variacion_diaria_pct"),
        month_end_column(w).alias("es_fin_de_mes"),
    )


def summary_from_current(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly cross-indicator summary of every territory straight from current values.

    One window definition over every series' current values (one row per date)
    gives the 12-row sum, the 12-row change and the month-end flag. The
    indicator is one of its keys, so each of the four branches filters before
    it sorts. Several series of one indicator in a territory multiply rows.
    """
    cat = catalog.select("serie_id", "territorio", F.col("indicador").alias("__ind"))
    cur = current.drop("indicador").join(cat, "serie_id").withColumnRenamed("__ind", "indicador")
    w = series_window(("serie_id", "indicador"))
    ym = year_month_columns("fecha")
    metrics = with_exact_rolling_sum(cur, w, 12, "valor", "__s12").select(
        "serie_id",
        "territorio",
        "indicador",
        "fecha",
        ym["anio"].alias("anio"),
        ym["mes"].alias("mes"),
        "valor",
        round_half_even("__s12", 2).alias("__sum12"),
        change_column("valor", w, 12, 2).alias("__chg12"),
        month_end_column(w).alias("__last"),
    )

    def of(indicador: str) -> DataFrame:
        return metrics.where(F.col("indicador") == indicador)

    ipc = of("ipc_variacion_mensual").select(
        "territorio",
        "fecha",
        "anio",
        "mes",
        F.col("valor").alias("ipc_variacion_mensual"),
        F.col("__sum12").alias("ipc_variacion_anual"),
    )
    imacec = of("imacec_mensual").select(
        "territorio",
        "fecha",
        F.col("valor").alias("indice_imacec"),
        F.col("__chg12").alias("imacec_variacion_anual"),
    )
    keys = ["territorio", "anio", "mes"]

    def month_end(indicador: str, out: str) -> DataFrame:
        return of(indicador).where(F.col("__last")).select(*keys, F.col("valor").alias(out))

    return (
        ipc.join(imacec, ["territorio", "fecha"], "left")
        .join(month_end("uf_diario", "uf_fin_mes"), keys, "left")
        .join(month_end("dolar_observado", "dolar_fin_mes"), keys, "left")
        .select(
            "territorio",
            "fecha",
            "anio",
            "mes",
            "ipc_variacion_mensual",
            "ipc_variacion_anual",
            "indice_imacec",
            "imacec_variacion_anual",
            "uf_fin_mes",
            "dolar_fin_mes",
        )
    )


def rebuilt_values(
    downloads: DataFrame, catalog: DataFrame, tables: dict[str, DataFrame], tasks: int
) -> DataFrame:
    """One value for each date of every curated table, from everything downloaded and stored.

    The newest download that passes the gate and holds the date decides; dates that no
    download holds keep their greatest stored value. NaN is no value. One
    aggregation in ``tasks`` tasks.
    """
    found = routed_current(quality_gate(downloads), catalog).select(
        "tabla", "territorio", "fecha", F.struct(F.lit(1).alias("source"), "descargado_en", "run_id", "valor").alias("v")
    )
    never = F.lit(None)
    kept = clean_observations(stacked_dates(tables)).select(
        "tabla",
        "territorio",
        "fecha",
        F.struct(
            F.lit(0).alias("source"), never.cast("timestamp").alias("descargado_en"), never.cast("long").alias("run_id"), "valor"
        ).alias("v"),
    )
    keys = ("tabla", "territorio", "fecha")
    newest = deal(found.unionByName(kept), *keys, tasks=tasks).groupBy(*keys).agg(F.max("v").alias("v"))
    return newest.select("tabla", "territorio", "fecha", "v.valor")


def rebuilt_table(values: DataFrame, spec: IndicatorSpec) -> DataFrame:
    """A curated table computed anew, each territory's values being one series."""
    return spec.transform(values.where(F.col("tabla") == spec.table), ("territorio",)).select(*spec.columns)


def rebuild_report(values: DataFrame) -> DataFrame:
    """The rows of all four rebuilt tables in common columns; metrics that a table lacks are null."""
    parts = []
    for table, spec in SPECS_BY_TABLE.items():
        change = next(c for c in spec.columns if c.startswith("variacion_") and c != spec.value_column)
        metrics = {"promedio_30d": "double", "es_fin_de_mes": "boolean"}
        parts.append(
            rebuilt_table(values, spec).select(
                F.lit(table).alias("tabla"),
                "territorio",
                "fecha",
                F.col(spec.value_column).alias("valor"),
                F.col(change).alias("variacion"),
                *((F.col(m) if m in spec.columns else F.lit(None)).cast(t).alias(m) for m, t in metrics.items()),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def with_rebuilt_territories(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored rows with those of each rebuilt territory replaced."""
    others = stored.join(rebuilt.select("territorio").distinct(), "territorio", "left_anti")
    return others.select(*stored.columns).unionByName(rebuilt.select(*stored.columns))
