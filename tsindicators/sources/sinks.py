"""Sinks: typed appends to curated tables, incremental loads and JSON snapshots.

Tables are Parquet folders under a warehouse root (any Hadoop file system).
A delta is checkpointed to the cluster's shared checkpoint folder before it
is appended: the append moves the high-water mark the delta was computed
from, so the delta must be fixed before the target changes, and a reliable
checkpoint (unlike a cached or executor-local copy) survives losing an
executor mid-write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsindicators.session import shared_dir
from tsindicators.sources.tables import (
    new_folder,
    newest_pointer,
    point_to,
    table_folders,
    table_path,
)


def ensure_namespace(spark: SparkSession, warehouse: str) -> str:
    """Create the warehouse folder if it is absent; return its path."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(warehouse)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        fs.mkdirs(path)
    return warehouse


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of a declared schema, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_append(df: DataFrame, warehouse: str, table: str, schema: T.StructType) -> None:
    """Append rows under the table's declared schema; the first append creates the table.

    A table that was replaced before, or that lies elsewhere, gets a further folder.
    """
    spark, rows = spark_of(df), conform(df, schema)
    pointer = newest_pointer(spark, warehouse, table)
    if not pointer:
        rows.write.mode("append").parquet(table_path(warehouse, table))
        return
    part = new_folder(warehouse, table)
    rows.write.parquet(part)
    point_to(spark, warehouse, table, [*table_folders(spark, warehouse, table), part], pointer)


def replace_table(df: DataFrame, warehouse: str, table: str, schema: T.StructType) -> None:
    """Replace all rows of a stored table, which the new rows may be computed from.

    The rows go to a folder of their own, and the table is switched over when they
    are complete: stopped at any step, it still has all of its earlier rows. Their
    folder stays, so that readers that have begun can end.
    """
    spark = spark_of(df)
    pointer, folder = newest_pointer(spark, warehouse, table), new_folder(warehouse, table)
    conform(df, schema).write.parquet(folder)
    point_to(spark, warehouse, table, [folder], pointer)


def incremental_load(
    spark: SparkSession, delta: DataFrame, warehouse: str, table: str, schema: T.StructType
) -> int:
    """Append a delta computed from the table's own marks; return the rows appended.

    An empty delta writes nothing. The delta is fixed by a reliable
    checkpoint first, so evaluating it again after the append (which moves
    the marks) cannot change what was written.
    """
    shared_dir(spark)
    ensure_namespace(spark, warehouse)
    fixed = conform(delta, schema).checkpoint(eager=True)
    n = fixed.count()
    if n:
        typed_append(fixed, warehouse, table, schema)
    return n


def snapshot_path(root: str, indicador: str, run_time: dt.datetime) -> str:
    """``<root>/raw/<indicator>/<UTC yyyyMMdd_HHmmss>``."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"{root.rstrip('/')}/raw/{indicador}/{run_time:%Y%m%d_%H%M%S}"


def json_snapshot(df: DataFrame, root: str, indicador: str, run_time: dt.datetime) -> str:
    """Write rows as JSON Lines records (null fields kept, ISO dates); return the folder.

    Written by every task in parallel instead of one array, so the snapshot
    scales with the data. An existing snapshot of the same run is replaced.
    """
    path = snapshot_path(root, indicador, run_time)
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )
    return path


def write_table(
    df: DataFrame,
    warehouse: str,
    table: str,
    cluster_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
    mode: str = "overwrite",
) -> str:
    """Write a result table under the warehouse; return its path.

    With ``cluster_by`` rows are hash-partitioned on those keys, so each key
    lives in one file; ``sort_by`` orders rows inside each file, so Parquet
    min/max statistics let lookups by key and date skip the rest.
    """
    ensure_namespace(spark_of(df), warehouse)
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    path = table_path(warehouse, table)
    out.write.mode(mode).parquet(path)
    return path


def spark_of(df: DataFrame) -> SparkSession:
    """The session a DataFrame belongs to."""
    return df.sparkSession
