"""Quality jobs: download profiles, failure report, gate and run counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsindicators.functions.calendar import utc_date
from tsindicators.operators import quality
from tsindicators.plans.sqlparts import CLEAN, DOWNLOAD, utc_day
from tsindicators.session import scratch_path
from tsindicators.sources import sinks
from tsindicators.sources.tables import read_table, table_folders


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every download: rows, null dates, first and last date."""
    return quality.series_profile(read_table(spark, base_dir, "observations"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check failure of every download and every catalog series never downloaded."""
    return quality.quality_report(
        read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "series_catalog")
    )


def write_quality_report(spark: SparkSession, base_dir: str, target_dir: str) -> str:
    """Write the failure report of every download as the ``quality_report`` table."""
    return sinks.write_table(quality_report(spark, base_dir), target_dir, "quality_report")


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows of the downloads that pass the gate."""
    obs = read_table(spark, base_dir, "observations")
    return quality.quality_gate(obs).select(
        "serie_id", "fecha", "valor", "descargado_en", "indicador", "run_id"
    )


def implausible_values(
    spark: SparkSession, base_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write single stray values of the downloads to the ``implausible_values`` table and return it.

    The table goes to ``target_dir``, or to a folder of its own under the shared
    checkpoint folder. ``plausible_observations`` reads the downloads without it.
    """
    found = quality.implausible_values(read_table(spark, base_dir, "observations"))
    target = target_dir or scratch_path(spark, "quarantine")
    sinks.ensure_namespace(spark, target)
    sinks.replace_table(found, target, "implausible_values", found.schema)
    return quarantined_values(spark, target)


def quarantined_values(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The stray values that the latest complete quarantine run wrote."""
    return spark.read.parquet(*table_folders(spark, quarantine_dir, "implausible_values"))


def plausible_observations(spark: SparkSession, base_dir: str, quarantine_dir: str) -> DataFrame:
    """The observations without the values in the quarantine table of ``quarantine_dir``."""
    obs = read_table(spark, base_dir, "observations")
    return quality.without_values(obs, quarantined_values(spark, quarantine_dir))


def future_dated_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloads holding dates after their own download day."""
    return quality.future_dated_downloads(read_table(spark, base_dir, "observations"))


def duplicate_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates occurring more than once inside one download."""
    return quality.duplicate_dates(read_table(spark, base_dir, "observations"))


def empty_catalog_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active catalog series that never delivered a usable observation."""
    return quality.empty_catalog_series(
        read_table(spark, base_dir, "series_catalog"), read_table(spark, base_dir, "observations")
    )


def series_freshness(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """How current every active catalog series is, as of the newest download day by default."""
    obs = read_table(spark, base_dir, "observations")
    if as_of is None:
        as_of = obs.agg(utc_date(F.max("descargado_en"))).scalar()
    return quality.series_freshness(read_table(spark, base_dir, "series_catalog"), obs, as_of)


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed run: downloads, series, rows, clean rows and passing downloads."""
    return quality.run_report(read_table(spark, base_dir, "observations"))


SERIES_PROFILE_SQL = f"""
SELECT {DOWNLOAD}, max(indicador) AS indicador, count(*) AS n_rows,
  count(*) FILTER (WHERE fecha IS NULL) AS null_fechas,
  min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM observations GROUP BY ALL
"""

QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT {DOWNLOAD}, count(*) AS n_rows, count(*) FILTER (WHERE fecha IS NULL) AS null_fechas,
    min(fecha) AS first_fecha, max(fecha) AS last_fecha
  FROM observations GROUP BY ALL
  UNION ALL
  SELECT serie_id, NULL, NULL, 0, 0, NULL, NULL FROM series_catalog
  WHERE serie_id NOT IN (SELECT serie_id FROM observations)),
e AS (
  SELECT *, list_filter([
      CASE WHEN n_rows = 0 THEN 'empty' END,
      CASE WHEN null_fechas > 0 THEN 'null_dates' END,
      CASE WHEN last_fecha > {utc_day('descargado_en')} THEN 'future_dates' END], lambda x: x IS NOT NULL)
    AS errors FROM p)
SELECT {DOWNLOAD}, n_rows, null_fechas, first_fecha, last_fecha, errors, len(errors) = 0 AS passed
FROM e
"""

QUALITY_GATE_SQL = f"""
WITH c AS (SELECT * FROM observations WHERE {CLEAN}),
ok AS (
  SELECT {DOWNLOAD} FROM c GROUP BY ALL
  HAVING max(fecha) <= {utc_day('descargado_en')})
SELECT serie_id, fecha, valor, descargado_en, indicador, run_id
FROM c SEMI JOIN ok USING (serie_id, run_id, descargado_en)
"""

FUTURE_DATED_DOWNLOADS_SQL = f"""
SELECT {DOWNLOAD}, {utc_day('descargado_en')} AS as_of, max(fecha) AS max_fecha,
  count(*) FILTER (WHERE fecha > {utc_day('descargado_en')}) AS n_future, count(*) AS n_rows
FROM observations WHERE {CLEAN} GROUP BY ALL
HAVING max(fecha) > {utc_day('descargado_en')}
"""

DUPLICATE_DATES_SQL = f"""
SELECT {DOWNLOAD}, fecha, count(*) AS n_rows, count(DISTINCT valor) AS n_values,
  min(valor) AS min_valor, max(valor) AS max_valor
FROM observations WHERE {CLEAN} GROUP BY ALL HAVING count(*) >= 2
"""

EMPTY_CATALOG_SERIES_SQL = f"""
SELECT c.serie_id, c.indicador, c.territorio,
  (SELECT count(*) FROM observations o WHERE o.serie_id = c.serie_id) AS n_raw_rows
FROM series_catalog c
WHERE c.activa AND NOT EXISTS (
  SELECT 1 FROM observations o WHERE o.serie_id = c.serie_id AND {CLEAN})
"""

RUN_REPORT_SQL = f"""
WITH d AS (
  SELECT run_id, serie_id, descargado_en, count(*) AS n_rows,
    count(*) FILTER (WHERE {CLEAN}) AS n_clean,
    max(fecha) FILTER (WHERE {CLEAN}) AS max_clean
  FROM observations GROUP BY ALL)
SELECT run_id, count(*) AS n_downloads, count(DISTINCT serie_id) AS n_series,
  CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_clean) AS BIGINT) AS n_clean_rows,
  count(*) FILTER (WHERE n_clean > 0 AND max_clean <= {utc_day('descargado_en')}) AS n_passed
FROM d GROUP BY run_id
"""

SERIES_FRESHNESS_SQL = f"""
WITH s AS (
  SELECT serie_id, max(descargado_en) AS last_download,
    max(fecha) FILTER (WHERE {CLEAN}) AS last_fecha
  FROM observations GROUP BY 1),
a AS (SELECT {utc_day('max(descargado_en)')} AS as_of FROM observations)
SELECT c.serie_id, c.indicador, c.territorio, c.frecuencia, s.last_download, s.last_fecha,
  CAST(a.as_of - s.last_fecha AS INTEGER) AS days_since_last,
  s.last_fecha IS NULL OR (a.as_of - s.last_fecha) > CASE WHEN c.frecuencia = 'D' THEN 7 ELSE 62 END
    AS stale
FROM series_catalog c LEFT JOIN s USING (serie_id) CROSS JOIN a
WHERE c.activa
"""

IMPLAUSIBLE_VALUES_SQL = f"""
WITH v AS (SELECT DISTINCT {DOWNLOAD}, fecha, valor FROM observations WHERE {CLEAN}),
n AS (
  SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY {DOWNLOAD}) AS n,
    abs(valor - lag(valor) OVER w) AS b1, abs(valor - lag(valor, 2) OVER w) AS b2,
    abs(valor - lead(valor) OVER w) AS a1, abs(valor - lead(valor, 2) OVER w) AS a2
  FROM v WINDOW w AS (PARTITION BY {DOWNLOAD} ORDER BY fecha, valor)),
t AS (SELECT {DOWNLOAD}, median(b1) AS salto_tipico FROM n GROUP BY ALL)
SELECT {DOWNLOAD}, fecha, valor,
  CASE i WHEN 1 THEN least(a1, a2) WHEN n THEN least(b1, b2) ELSE least(b1, a1) END AS salto, salto_tipico
FROM n JOIN t USING ({DOWNLOAD})
WHERE n >= 3 AND salto > 20 * salto_tipico
"""
