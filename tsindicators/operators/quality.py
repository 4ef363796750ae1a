"""Quality checks of downloads: profiles, the failure report and the gate.

A download is judged whole: one future date rejects every row of it, and the
gate never trims bad rows. Checks are per-download aggregations (partial
before the shuffle); rows are filtered with a semi-join against the passing
downloads, which Spark broadcasts when the download list is small enough and
shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsindicators.functions.calendar import utc_date
from tsindicators.functions.numeric import is_clean_value
from tsindicators.operators.dealing import deal
from tsindicators.operators.windows import clean_observations
from tsindicators.schemas import DOWNLOAD_KEYS


def series_profile(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Rows, null dates, first and last date of every download, rows taken as given."""
    return obs.groupBy(*keys).agg(
        F.max("indicador").alias("indicador"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("fecha").isNull()).alias("null_fechas"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )


def quality_report(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every failure of every download, plus catalog series that never downloaded.

    ``errors`` lists 'empty', 'null_dates' and 'future_dates' in that order;
    all failures are collected. ``as_of`` is the UTC date of the download.
    """
    profile = series_profile(obs).drop("indicador")
    missing = (
        catalog.select("serie_id")
        .join(profile.select("serie_id").distinct(), "serie_id", "left_anti")
        .select(
            "serie_id",
            F.lit(None).cast("bigint").alias("run_id"),
            F.lit(None).cast("timestamp").alias("descargado_en"),
            F.lit(0).cast("bigint").alias("n_rows"),
            F.lit(0).cast("bigint").alias("null_fechas"),
            F.lit(None).cast("date").alias("first_fecha"),
            F.lit(None).cast("date").alias("last_fecha"),
        )
    )
    both = profile.unionByName(missing)
    errors = F.array_compact(
        F.array(
            F.when(F.col("n_rows") == 0, F.lit("empty")),
            F.when(F.col("null_fechas") > 0, F.lit("null_dates")),
            F.when(F.col("last_fecha") > utc_date("descargado_en"), F.lit("future_dates")),
        )
    )
    return both.withColumn("errors", errors).withColumn("passed", F.size("errors") == 0)


def passing_downloads(clean: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Keys of clean downloads whose greatest date is on or before their UTC download day."""
    return (
        clean.groupBy(*keys)
        .agg(F.max("fecha").alias("max_fecha"))
        .where(F.col("max_fecha") <= utc_date("descargado_en"))
        .select(*keys)
    )


def quality_gate(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Clean rows of the downloads that pass; every row of a failing download is dropped."""
    clean = clean_observations(obs)
    return clean.join(passing_downloads(clean, keys), list(keys), "left_semi")


def future_dated_downloads(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Downloads whose greatest clean date lies after their UTC download day."""
    as_of = utc_date("descargado_en")
    return (
        clean_observations(obs)
        .groupBy(*keys)
        .agg(
            F.max("fecha").alias("max_fecha"),
            F.count_if(F.col("fecha") > as_of).alias("n_future"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("max_fecha") > as_of)
        .select(*keys, as_of.alias("as_of"), "max_fecha", "n_future", "n_rows")
    )


def duplicate_dates(obs: DataFrame, keys: Sequence[str] = DOWNLOAD_KEYS) -> DataFrame:
    """Dates held more than once inside one download, with their distinct values.

    Two aggregation levels instead of a distinct aggregate, both in the tasks
    that the download's dates are dealt to.
    """
    per_value = (
        deal(clean_observations(obs), *keys, "fecha")
        .groupBy(*keys, "fecha", "valor")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_value.groupBy(*keys, "fecha")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
        )
        .where(F.col("n_rows") >= 2)
    )


def empty_catalog_series(catalog: DataFrame, obs: DataFrame) -> DataFrame:
    """Active catalog series that never delivered a usable observation (exact codes)."""
    counts = obs.groupBy("serie_id").agg(
        F.count(F.lit(1)).alias("n_raw_rows"),
        F.count_if(is_clean_value("fecha", "valor")).alias("n_clean"),
    )
    return (
        catalog.where(F.col("activa"))
        .join(counts, "serie_id", "left")
        .where(F.coalesce(F.col("n_clean"), F.lit(0)) == 0)
        .select(
            "serie_id",
            "indicador",
            "territorio",
            F.coalesce(F.col("n_raw_rows"), F.lit(0).cast("bigint")).alias("n_raw_rows"),
        )
    )


def run_report(obs: DataFrame) -> DataFrame:
    """Per run: downloads, series, rows, clean rows and downloads passing the gate.

    Rows are first reduced to one summary per download, so the per-run step
    (including its distinct series count) only sees download summaries.
    """
    clean = is_clean_value("fecha", "valor")
    per_download = obs.groupBy("run_id", "serie_id", "descargado_en").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(clean).alias("n_clean_rows"),
        F.max(F.when(clean, F.col("fecha"))).alias("max_clean"),
    )
    passed = (F.col("n_clean_rows") > 0) & (F.col("max_clean") <= utc_date("descargado_en"))
    return per_download.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_downloads"),
        F.count_distinct("serie_id").alias("n_series"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_clean_rows").alias("n_clean_rows"),
        F.count_if(passed).alias("n_passed"),
    )


def series_freshness(
    catalog: DataFrame,
    obs: DataFrame,
    as_of,
    daily_grace_days: int = 7,
    monthly_grace_days: int = 62,
) -> DataFrame:
    """How current every active catalog series is on ``as_of``.

    ``last_fecha`` is the greatest usable date any download delivered and
    ``last_download`` the newest download instant. A series is stale when it
    never delivered a usable date, or when its last date lies further back
    than the grace period of its frequency (daily 'D' or monthly 'M').
    """
    per_series = obs.groupBy("serie_id").agg(
        F.max("descargado_en").alias("last_download"),
        F.max(F.when(is_clean_value("fecha", "valor"), F.col("fecha"))).alias("last_fecha"),
    )
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_fecha"))
    grace = F.when(F.col("frecuencia") == "D", F.lit(daily_grace_days)).otherwise(
        F.lit(monthly_grace_days)
    )
    return (
        catalog.where(F.col("activa"))
        .join(per_series, "serie_id", "left")
        .select(
            "serie_id",
            "indicador",
            "territorio",
            "frecuencia",
            "last_download",
            "last_fecha",
            days.alias("days_since_last"),
            (F.col("last_fecha").isNull() | (days > grace)).alias("stale"),
        )
    )


# A stray value stands this many typical steps away from both of its neighbours.
STRAY_STEPS = 20


def implausible_values(obs: DataFrame, steps: float = STRAY_STEPS) -> DataFrame:
    """Single values that stand far away from both neighbours in their download.

    ``salto`` is the smaller distance to the values before and after (at an end of the
    download, to the next two inwards), ``salto_tipico`` the median distance between
    consecutive values. A lasting change of level therefore stays, as do the good values
    beside a stray one. Repeated rows count once; downloads of fewer than three values have none.
    """
    values = deal(clean_observations(obs).select(*DOWNLOAD_KEYS, "fecha", "valor"), *DOWNLOAD_KEYS).distinct()
    download = Window.partitionBy(*DOWNLOAD_KEYS)
    order = download.orderBy("fecha", "valor")

    def distance(rows: int) -> Column:
        return F.abs(F.col("valor") - F.lag("valor", rows).over(order))

    near = values.select("*", *(distance(n).alias(name) for name, n in (("b1", 1), ("b2", 2), ("a1", -1), ("a2", -2))))
    inner, last, first = (
        F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.least(x, y))
        for x, y in (("b1", "a1"), ("b1", "b2"), ("a1", "a2"))
    )
    return (
        near.withColumn("salto", F.coalesce(inner, F.when(F.col("a1").isNull(), last).otherwise(first)))
        .withColumn("salto_tipico", F.median("b1").over(download))
        .where(F.col("salto") > F.col("salto_tipico") * steps)
        .select(*DOWNLOAD_KEYS, "fecha", "valor", "salto", "salto_tipico")
    )


def without_values(obs: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Observations without the quarantined values; all other rows of their downloads stay."""
    keys = [*DOWNLOAD_KEYS, "fecha", "valor"]
    return obs.join(quarantine.select(*keys), keys, "left_anti").select(*obs.columns)
