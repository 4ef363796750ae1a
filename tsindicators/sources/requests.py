"""Request planning: what a run asks the provider for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First date of the full history requested for every series.
DEFAULT_FIRST_DATE = dt.date(2015, 1, 1)


def plan_requests(
    catalog: DataFrame, as_of: dt.date | str, first_date: dt.date | str = DEFAULT_FIRST_DATE
) -> DataFrame:
    """One full-history request per active catalog series, codes copied unchanged."""
    return catalog.where(F.col("activa")).select(
        "serie_id",
        "indicador",
        F.lit(first_date).cast("date").alias("date_start"),
        F.lit(as_of).cast("date").alias("date_end"),
    )


def unrequested_series(catalog: DataFrame, requests: DataFrame, run_id: int) -> DataFrame:
    """Active catalog series a run never requested under their exact code."""
    asked = requests.where(F.col("run_id") == F.lit(run_id)).select("serie_id")
    return (
        catalog.where(F.col("activa"))
        .join(asked, "serie_id", "left_anti")
        .select("serie_id", "indicador", "territorio")
    )
