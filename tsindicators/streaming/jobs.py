"""Streaming parse, current values, run counts, quality alerts and refresh."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsindicators.functions.calendar import utc_date
from tsindicators.functions.numeric import is_clean_value
from tsindicators.operators import vintage
from tsindicators.operators.dealing import deal
from tsindicators.operators.indicators import SPECS_BY_TABLE, table_of
from tsindicators.operators.load import after_mark
from tsindicators.operators.stored import high_water_mark
from tsindicators.schemas import CURATED_TABLES, DOWNLOAD_KEYS, OBSERVATIONS, RESPONSES
from tsindicators.sources import responses as resp
from tsindicators.sources.tables import (
    new_folder,
    newest_pointer,
    path_exists,
    point_to,
    table_folders,
)

BatchWriter = Callable[[DataFrame, int], None]

# Upper bound for "the latest micro-batch so far" lookups.
ANY_BATCH = sys.maxsize

# Ending of the folders that hold the streamed rows of a curated table.
STREAMED = "-streamed"


def batch_dir(out_dir: str, name: str, batch_id: int) -> str:
    """Folder of one micro-batch's output of one stream."""
    return f"{out_dir.rstrip('/')}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(batch_dir(out_dir, name, batch_id))


def read_batches(
    spark: SparkSession, out_dir: str, name: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """All micro-batch outputs of one stream, optionally only those before a batch id."""
    path = f"{out_dir.rstrip('/')}/{name}"
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    return df if before is None else df.where(F.col("batch") < F.lit(before))


def run_until_caught_up(
    stream: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything landed so far in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


PARSED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("serie_id", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("descargado_en", T.TimestampType()),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("serie_id", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def parse_response_stream(
    spark: SparkSession,
    landing: str,
    requests: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Parse responses as they land into typed observations and quarantined items.

    The stream keeps no state: copies that land in different micro-batches, however
    far apart, are left out when the rows are read (``read_parsed``).
    """
    stream = _source(spark, landing, RESPONSES, max_files)

    def writer(batch: DataFrame, batch_id: int) -> None:
        items = resp.response_items(batch).persist()
        try:
            write_batch(resp.observations_from_items(items, requests), out_dir, "observations", batch_id)
            write_batch(resp.rejected_from_items(items, requests), out_dir, "rejected", batch_id)
        finally:
            items.unpersist()

    run_until_caught_up(stream, writer, checkpoint)


def read_parsed(spark: SparkSession, out_dir: str, name: str = "observations") -> DataFrame:
    """The stream's typed observations, or its ``rejected`` items; each response counts once.

    Copies of a response are identical, so the rows of the first batch that had it are kept.
    """
    schema = {"observations": PARSED_SCHEMA, "rejected": REJECTED_SCHEMA}[name]
    rows = read_batches(spark, out_dir, name, schema)
    first = rows.groupBy("request_id").agg(F.min("batch").alias("batch"))
    return rows.join(first, ["request_id", "batch"], "left_semi").drop("batch")


DOWNLOAD_DATE_SCHEMA = T.StructType(
    [
        T.StructField("serie_id", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("descargado_en", T.TimestampType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("indicador", T.StringType()),
    ]
)


def current_values_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Merge streamed observations into the current-values table, newest download winning.

    Each micro-batch contributes its rows reduced to one per download and
    date; the keyed table is their merge (see ``read_current_values``). Both
    steps are a maximum and a distinct count, so neither arrival order nor
    batch boundaries change the result, and an older download arriving late
    never replaces a newer value.
    """
    stream = _source(spark, landing, OBSERVATIONS, max_files)

    def writer(batch: DataFrame, batch_id: int) -> None:
        reduced = vintage.dealt_download_values(batch).select(*DOWNLOAD_DATE_SCHEMA.fieldNames())
        write_batch(reduced, out_dir, "download_dates", batch_id)

    run_until_caught_up(stream, writer, checkpoint)


def _download_date_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Download-date rows of the latest compacted snapshot plus every later micro-batch."""
    upto = latest_batch_before(spark, out_dir, "compacted", ANY_BATCH)
    rows = read_batches(spark, out_dir, "download_dates", DOWNLOAD_DATE_SCHEMA)
    if upto is None:
        return rows.drop("batch")
    snapshot = spark.read.schema(DOWNLOAD_DATE_SCHEMA).parquet(batch_dir(out_dir, "compacted", upto))
    return snapshot.unionByName(rows.where(F.col("batch") > F.lit(upto)).drop("batch"))


def _merge_download_dates(rows: DataFrame) -> DataFrame:
    return deal(rows, *vintage.SERIES_DATE).groupBy(*vintage.SERIES_DATE, "run_id", "descargado_en").agg(
        F.max("valor").alias("valor"), F.max("indicador").alias("indicador")
    )


def compact_current_values(spark: SparkSession, out_dir: str) -> int | None:
    """Fold every micro-batch written so far into one snapshot; return the last batch folded.

    Reads then combine the snapshot with later batches only, so their cost
    follows the table, not the number of micro-batches. Run it between
    triggers. A compaction interrupted midway leaves the previous snapshot in
    use, and one without new batches writes nothing.
    """
    last = latest_batch_before(spark, out_dir, "download_dates", ANY_BATCH)
    if last is None or last == latest_batch_before(spark, out_dir, "compacted", ANY_BATCH):
        return last
    merged = _merge_download_dates(_download_date_rows(spark, out_dir))
    merged = merged.checkpoint(eager=True)
    write_batch(merged.select(*DOWNLOAD_DATE_SCHEMA.fieldNames()), out_dir, "compacted", last)
    return last


def read_current_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-values table keyed by (serie_id, fecha), merged from every micro-batch."""
    per_download = _merge_download_dates(_download_date_rows(spark, out_dir))
    newest = F.max(F.struct("descargado_en", "run_id", "valor", "indicador")).alias("n")
    return per_download.groupBy("serie_id", "fecha").agg(
        newest, F.count(F.lit(1)).alias("n_downloads")
    ).select(
        "serie_id", "fecha", "n.valor", "n.descargado_en", "n.run_id", "n.indicador", "n_downloads"
    )


PER_DOWNLOAD_COUNTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("serie_id", T.StringType()),
        T.StructField("descargado_en", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_clean_rows", T.LongType()),
    ]
)


def run_counts_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Keep exact per-download row counts in the stream's state store.

    The stateful aggregation emits, in update mode, the running counts of the
    downloads a micro-batch touched; per-run counts (including distinct
    series) are a small aggregation of the latest count per download.
    """
    clean = is_clean_value("fecha", "valor")
    stream = (
        _source(spark, landing, OBSERVATIONS, max_files)
        .groupBy("run_id", "serie_id", "descargado_en")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(clean).alias("n_clean_rows"))
    )

    def writer(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "download_counts", batch_id)

    run_until_caught_up(stream, writer, checkpoint, output_mode="update")


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Of each key's updates, the one from the latest micro-batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    last = F.max(F.struct("batch", *cols)).alias("u")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"u.{c}").alias(c) for c in cols])


def read_run_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-run counts from the latest running count of every download."""
    keys = ["run_id", "serie_id", "descargado_en"]
    latest = _latest_per_key(read_batches(spark, out_dir, "download_counts", PER_DOWNLOAD_COUNTS), keys)
    return latest.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_downloads"),
        F.count_distinct("serie_id").alias("n_series"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_clean_rows").alias("n_clean_rows"),
    )


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("serie_id", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("descargado_en", T.TimestampType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("max_fecha", T.DateType()),
        T.StructField("n_future", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def quality_alert_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Raise an alert for every streamed download holding dates after its download day.

    Running per-download counts live in the state store; a micro-batch emits
    the downloads it touched that are (now) future-dated, with counts that
    cover all their rows so far.
    """
    as_of = utc_date("descargado_en")
    stream = (
        _source(spark, landing, OBSERVATIONS, max_files)
        .where(is_clean_value("fecha", "valor"))
        .groupBy(*DOWNLOAD_KEYS)
        .agg(
            F.max("fecha").alias("max_fecha"),
            F.count_if(F.col("fecha") > as_of).alias("n_future"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )

    def writer(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.select(
            *DOWNLOAD_KEYS, as_of.alias("as_of"), "max_fecha", "n_future", "n_rows"
        ).where(F.col("max_fecha") > F.col("as_of"))
        write_batch(alerts, out_dir, "alerts", batch_id)

    run_until_caught_up(stream, writer, checkpoint, output_mode="update")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One alert per future-dated download, with its latest counts."""
    return _latest_per_key(
        read_batches(spark, out_dir, "alerts", ALERT_SCHEMA), list(DOWNLOAD_KEYS)
    )


MARKS_SCHEMA = T.StructType(
    [
        T.StructField("tabla", T.StringType()),
        T.StructField("territorio", T.StringType()),
        T.StructField("mark", T.DateType()),
    ]
)

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("tabla", T.StringType()),
        T.StructField("territorio", T.StringType()),
        T.StructField("descargado_en", T.TimestampType()),
        T.StructField("max_fecha", T.DateType()),
    ]
)


def latest_batch_before(spark: SparkSession, out_dir: str, name: str, batch_id: int) -> int | None:
    """Greatest micro-batch id below ``batch_id`` whose write of ``name`` was completed."""
    path = f"{out_dir.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith("batch=")
    ]
    for i in sorted((i for i in ids if i < batch_id), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(batch_dir(out_dir, name, i), "_SUCCESS")):
            return i
    return None


def _logged_rows(table: str) -> T.StructType:
    """Schema of a curated table's rows as the stream logs them, with the request that brought them."""
    origin = [T.StructField("request_id", T.LongType()), T.StructField("serie_id", T.StringType())]
    return T.StructType([*SPECS_BY_TABLE[table].schema.fields, *origin])


def _first_marks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The marks of the stored tables when the stream was first started."""
    return spark.read.schema(MARKS_SCHEMA).parquet(batch_dir(out_dir, "first_marks", 0))


def refresh_stream(
    spark: SparkSession,
    landing: str,
    requests: DataFrame,
    catalog: DataFrame,
    stored: dict[str, DataFrame],
    out_dir: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Log what landed responses bring to the curated tables.

    Every response is one series, parsed, routed, gated and transformed alone. A micro-batch
    logs one summary row per response, and the transformed rows after the marks that the stored
    tables had when the stream was first started; earlier dates are never appended. Which
    of the logged rows count is decided over the whole log (``streamed_rows``), so the
    order and the batches in which responses arrive change nothing. The log also
    tells which responses were seen: the stream keeps no state of its own, and a
    copy that lands months later still counts once.
    """
    cat = catalog.select("serie_id", "territorio", "indicador")
    if latest_batch_before(spark, out_dir, "first_marks", ANY_BATCH) is None:
        marks = high_water_mark(stored).select("tabla", "territorio", F.col("hwm").alias("mark"))
        write_batch(marks, out_dir, "first_marks", 0)
    first = _first_marks(spark, out_dir)

    def writer(batch: DataFrame, batch_id: int) -> None:
        parsed = (
            resp.parse_observations(requests, batch)
            .join(cat, "serie_id")
            .withColumn("tabla", table_of("indicador"))
            .where(F.col("tabla").isNotNull())
            .checkpoint()
        )
        answers = (
            parsed.groupBy("request_id", "tabla", "territorio", "descargado_en")
            .agg(F.max("fecha").alias("max_fecha"))
            .where(F.col("max_fecha") <= utc_date("descargado_en"))
        )
        accepted = parsed.join(answers.select("request_id"), "request_id", "left_semi")
        for table in CURATED_TABLES:
            spec = SPECS_BY_TABLE[table]
            rows = spec.transform(accepted.where(F.col("tabla") == table), ("request_id", "serie_id", "territorio"))
            marks = first.where(F.col("tabla") == table).select("territorio", F.col("mark").alias("hwm"))
            write_batch(after_mark(rows, marks).select(*_logged_rows(table).names), out_dir, f"rows/{table}", batch_id)
        write_batch(answers.select(*ANSWER_SCHEMA.names), out_dir, "answers", batch_id)

    run_until_caught_up(_source(spark, landing, RESPONSES, max_files), writer, checkpoint)


def streamed_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows that the logged responses append to a curated table, as if they had come in time order.

    A response that landed in several batches counts once. Each response meets the mark
    that earlier ones, by time and request, have reached. One that lands late can
    so withdraw rows that later ones had brought.
    """
    answers = (
        read_batches(spark, out_dir, "answers", ANSWER_SCHEMA)
        .where(F.col("tabla") == table)
        .groupBy(*ANSWER_SCHEMA.names)
        .agg(F.min("batch").alias("batch"))
    )
    earlier = (
        Window.partitionBy("territorio")
        .orderBy("descargado_en", "request_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only rows after the first marks are logged, so these need no look-up here.
    marks = answers.select("request_id", "batch", F.max("max_fecha").over(earlier).alias("mark"))
    logged = read_batches(spark, out_dir, f"rows/{table}", _logged_rows(table))
    rows = logged.join(marks, ["request_id", "batch"])
    return rows.where(F.col("mark").isNull() | (F.col("fecha") > F.col("mark"))).drop("mark", "batch")


def read_refresh_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row that the streaming refresh appends, with the request that brought it."""
    parts = [
        streamed_rows(spark, out_dir, table).select(
            F.lit(table).alias("tabla"),
            "territorio",
            "serie_id",
            "fecha",
            F.col(SPECS_BY_TABLE[table].value_column).alias("valor"),
            "request_id",
        )
        for table in CURATED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_refreshed_tables(spark: SparkSession, warehouse: str, out_dir: str) -> None:
    """Make the streamed rows part of the curated tables under ``warehouse``.

    They form a folder of each table, which is written anew and switched over as a
    whole. So rows that a late response withdrew are gone, nothing is appended
    twice after a stop, and the other rows of the table are not touched.
    While a stream keeps the tables, no other job may add rows; if one did, this
    raises an error, and a new stream has to be started from the tables as they are.
    """
    for table in CURATED_TABLES:
        spec, pointer = SPECS_BY_TABLE[table], newest_pointer(spark, warehouse, table)
        others = [f for f in table_folders(spark, warehouse, table) if not f.endswith(STREAMED)]
        marks = _first_marks(spark, out_dir).where(F.col("tabla") == table)
        if others:
            now = spark.read.schema(spec.schema).parquet(*others).groupBy("territorio").agg(F.max("fecha").alias("hwm"))
            moved = now.join(marks, "territorio", "left").where(~F.col("mark").eqNullSafe(F.col("hwm")))
            if not moved.isEmpty():
                raise RuntimeError(f"another job added rows to {table} since the stream was first started")
        folder = new_folder(warehouse, table) + STREAMED
        streamed_rows(spark, out_dir, table).select(*spec.columns).write.parquet(folder)
        point_to(spark, warehouse, table, [*others, folder], pointer)
