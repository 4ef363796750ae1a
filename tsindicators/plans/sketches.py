"""Jobs producing approximate summaries for monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsindicators.operators import sketches, vintage
from tsindicators.sources.tables import read_table


def dolar_change_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of the absolute daily dollar change per series."""
    current = vintage.current_values(read_table(spark, base_dir, "observations"))
    return sketches.change_quantiles(current, "dolar_observado")


def cross_section_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the stored activity index across territories per date."""
    return sketches.cross_section_quantiles(
        read_table(spark, base_dir, "imacec_mensual", missing_ok=True)
    )


def distinct_dates_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, an estimate of the distinct series-date pairs it delivered."""
    return sketches.distinct_dates_estimate(read_table(spark, base_dir, "observations"))
