"""Approximate summaries built from mergeable sketches.

Quantile summaries and HyperLogLog sketches aggregate partially on every
executor and merge after the shuffle, so a group holding a large share of
the rows (a hot series, one month across every territory) never has to sit
in one task as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsindicators.functions.numeric import is_clean_value

# Accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def change_quantiles(current: DataFrame, indicador: str = "dolar_observado") -> DataFrame:
    """Approximate 50/90/99th percentiles of the absolute daily percent change per series.

    Changes follow each series' current values in date order (one row per
    date, so the window is bounded by the calendar); a zero previous value
    gives no change.
    """
    w = Window.partitionBy("serie_id").orderBy("fecha")
    prev = F.lag("valor").over(w)
    changes = (
        current.where(F.col("indicador") == indicador)
        .select("serie_id", "valor", prev.alias("prev"))
        .where(F.col("prev").isNotNull() & (F.col("prev") != 0))
        .select("serie_id", (F.abs(F.col("valor") / F.col("prev") - 1) * 100.0).alias("change"))
    )
    qs = F.percentile_approx("change", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        changes.groupBy("serie_id")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
        .select(
            "serie_id",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def cross_section_quantiles(imacec: DataFrame) -> DataFrame:
    """Approximate quartiles of the activity index across territories for every date.

    Each territory contributes one value per date, its greatest stored index.
    """
    per_territory = imacec.groupBy("fecha", "territorio").agg(F.max("indice_imacec").alias("v"))
    qs = F.percentile_approx("v", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return per_territory.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("n_territorios"), qs.alias("q")
    ).select(
        "fecha",
        "n_territorios",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def distinct_dates_estimate(obs: DataFrame) -> DataFrame:
    """Per run, an estimate of the distinct (serie_id, fecha) pairs among clean rows."""
    pair = F.when(is_clean_value("fecha", "valor"), F.struct("serie_id", "fecha"))
    return obs.groupBy("run_id").agg(
        F.approx_count_distinct(pair, DISTINCT_RSD).alias("approx_pairs"),
        F.count(F.lit(1)).alias("n_rows"),
    )
