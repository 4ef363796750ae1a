"""Incremental load logic: which transformed rows a load appends to a curated table.

A curated table's only load state is itself: the greatest stored date of each
territory (its high-water mark). A load appends the rows dated strictly after
the mark, or everything for a territory with no stored row, so a rerun after
an append adds nothing. Back-dated and revised rows at or before the mark are
never loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsindicators.functions.calendar import utc_date
from tsindicators.functions.numeric import is_clean_value
from tsindicators.operators.indicators import (
    INDICATORS,
    IndicatorSpec,
    indicator_rows,
    table_of,
)
from tsindicators.operators.quality import passing_downloads
from tsindicators.operators.windows import clean_observations
from tsindicators.schemas import DOWNLOAD_KEYS


def territory_marks(stored: DataFrame) -> DataFrame:
    """High-water mark of every territory in one stored table."""
    return stored.groupBy("territorio").agg(F.max("fecha").alias("hwm"))


def after_mark(df: DataFrame, marks: DataFrame, keys: Sequence[str] = ("territorio",)) -> DataFrame:
    """Rows dated strictly after their mark, or all rows where there is no mark."""
    return (
        df.join(marks, list(keys), "left")
        .where(F.col("hwm").isNull() | (F.col("fecha") > F.col("hwm")))
        .drop("hwm")
    )


def newest_downloads(obs: DataFrame) -> DataFrame:
    """Rows of each series' newest download: greatest download time, then greatest run."""
    newest = obs.groupBy("serie_id").agg(
        F.max(F.struct("descargado_en", "run_id")).alias("n")
    ).select("serie_id", "n.descargado_en", "n.run_id")
    return obs.join(newest, list(DOWNLOAD_KEYS), "left_semi")


def with_territory(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog territory on the exact series code; unmatched rows drop out."""
    return df.join(catalog.select("serie_id", "territorio"), "serie_id")


def gated_batch(obs: DataFrame, spec: IndicatorSpec) -> DataFrame:
    """Clean rows of each series' newest download of one indicator, if it passes the gate."""
    batch = newest_downloads(indicator_rows(obs, spec.indicador))
    clean = clean_observations(batch)
    return clean.join(passing_downloads(clean), list(DOWNLOAD_KEYS), "left_semi")


def transformed_batch(obs: DataFrame, catalog: DataFrame, spec: IndicatorSpec) -> DataFrame:
    """Every transformed row of the newest passing downloads, new or not, with its territory."""
    return with_territory(spec.transform(gated_batch(obs, spec), DOWNLOAD_KEYS), catalog)


def incremental_delta(
    obs: DataFrame, catalog: DataFrame, stored: DataFrame, spec: IndicatorSpec
) -> DataFrame:
    """Rows one load appends to a curated table, in the table's column order.

    The newest download of every series is gated, transformed over its whole
    length (so warm-up nulls only appear at its start), tagged with the
    catalog territory and cut at the territory's mark.
    """
    return after_mark(transformed_batch(obs, catalog, spec), territory_marks(stored)).select(*spec.columns)


def incremental_delta_with_lookback(
    obs: DataFrame, catalog: DataFrame, stored: DataFrame, spec: IndicatorSpec
) -> DataFrame:
    """New rows whose metrics continue the stored history instead of restarting.

    The stored history of each loaded territory (identical copies counted
    once) is followed by the batch's new rows, ordered by date then value,
    and the indicator's transform runs over that sequence; only rows past the
    mark are kept. Only the last ``spec.lookback`` distinct stored rows can
    reach a new row's windows, so only those are read back: ranking stored
    rows densely over all their columns gives copies one rank, and Spark
    applies the top-k filter on each executor before the shuffle. A new row
    then sits far enough into the kept sequence exactly when it does in the
    full history, so the warm-up rule is unchanged.
    """
    marks = territory_marks(stored)
    new = after_mark(with_territory(gated_batch(obs, spec), catalog), marks).select(
        "territorio", "fecha", "valor"
    )
    others = [c for c in spec.columns if c not in ("territorio", "fecha", spec.value_column)]
    latest_first = Window.partitionBy("territorio").orderBy(
        *[F.col(c).desc() for c in ("fecha", spec.value_column, *others)]
    )
    tail = (
        stored.withColumn("__k", F.dense_rank().over(latest_first))
        .where(F.col("__k") <= spec.lookback)
        .drop("__k")
        .distinct()
        .join(new.select("territorio").distinct(), "territorio", "left_semi")
        .select("territorio", "fecha", F.col(spec.value_column).alias("valor"))
    )
    continued = spec.transform(tail.unionByName(new), ("territorio",))
    return after_mark(continued, marks).select(*spec.columns)


def dolar_with_lookback(obs: DataFrame, catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """New dollar rows whose change and 30-row mean continue the stored history."""
    return incremental_delta_with_lookback(obs, catalog, stored, INDICATORS["dolar_observado"])


def download_marks(obs: DataFrame, catalog: DataFrame, stored_marks: DataFrame) -> DataFrame:
    """Replay marks: the mark each passing download meets when downloads load in time order.

    One summary row per download; a running maximum over the earlier passing
    downloads of the same table and territory, seeded by the stored mark,
    replaces a sequential loop over runs.
    """
    clean = is_clean_value("fecha", "valor")
    summary = obs.groupBy(*DOWNLOAD_KEYS).agg(
        F.max("indicador").alias("indicador"),
        F.count_if(clean).alias("n_clean"),
        F.max(F.when(clean, F.col("fecha"))).alias("max_fecha"),
    )
    passed = (
        summary.withColumn("tabla", table_of("indicador"))
        .where(F.col("tabla").isNotNull())
        .where((F.col("n_clean") > 0) & (F.col("max_fecha") <= utc_date("descargado_en")))
        .join(catalog.select("serie_id", "territorio"), "serie_id")
    )
    earlier = (
        Window.partitionBy("tabla", "territorio")
        .orderBy("descargado_en", "run_id", "serie_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passed.withColumn("__prev", F.max("max_fecha").over(earlier))
        .join(stored_marks, ["tabla", "territorio"], "left")
        .select(
            *DOWNLOAD_KEYS,
            "tabla",
            "territorio",
            F.greatest(F.col("__prev"), F.col("hwm")).alias("mark"),
        )
    )


def replay_history(obs: DataFrame, catalog: DataFrame, stored_marks: DataFrame) -> DataFrame:
    """Rows a chain of loads would append, replaying every download in time order."""
    marks = download_marks(obs, catalog, stored_marks)
    return (
        clean_observations(obs)
        .join(marks, list(DOWNLOAD_KEYS))
        .where(F.col("mark").isNull() | (F.col("fecha") > F.col("mark")))
        .select("tabla", "territorio", "serie_id", "fecha", "valor", "descargado_en")
    )
