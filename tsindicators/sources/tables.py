"""Stored tables under a base directory, always read with declared schemas.

A table is the folder ``<base_dir>/<name>.parquet``. Once it was replaced, or
grew by parts, it consists of the folders that its newest pointer lists instead.
Pointers are small numbered files that are never changed, and one is written only
when everything that it lists is complete. So readers see the rows before or after
a change, never some of each, and a change that is stopped midway loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tsindicators.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that Spark reads a path from, and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark reads it from."""
    fs, hpath = _open(spark, path)
    return bool(fs.exists(hpath))


def _pointer_dir(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.pointers"


def newest_pointer(spark: SparkSession, base_dir: str, name: str) -> int:
    """Number of a table's newest pointer, 0 if it has none."""
    fs, folder = _open(spark, _pointer_dir(base_dir, name))
    if not fs.exists(folder):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return max((int(n) for n in names if n.isdigit()), default=0)


def table_folders(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """The folders that make up a table; none if it does not exist."""
    number = newest_pointer(spark, base_dir, name)
    if not number:
        path = table_path(base_dir, name)
        return [path] if path_exists(spark, path) else []
    fs, path = _open(spark, f"{_pointer_dir(base_dir, name)}/{number:08d}")
    size = fs.getFileStatus(path).getLen()
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(size)).decode("utf-8").splitlines()
    finally:
        stream.close()


def point_to(spark: SparkSession, base_dir: str, name: str, folders: list[str], after: int) -> None:
    """Make complete folders the table, unless another job changed it since pointer ``after``."""
    folder = _pointer_dir(base_dir, name)
    fs, target = _open(spark, f"{folder}/{after + 1:08d}")
    _, draft = _open(spark, f"{folder}/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray("\n".join(folders), "utf-8"))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{name} was changed by another job; its rows are as that job left them")


def new_folder(base_dir: str, name: str) -> str:
    """A fresh folder for rows of a table, which are not part of it yet."""
    return f"{base_dir.rstrip('/')}/{name}.parts/{uuid.uuid4().hex}"


def share_tables(spark: SparkSession, base_dir: str, warehouse: str, names: Iterable[str]) -> None:
    """Begin a warehouse with the rows of other tables, without copying or ever changing these."""
    for name in names:
        folders = table_folders(spark, base_dir, name)
        if folders:
            point_to(spark, warehouse, name, folders, newest_pointer(spark, warehouse, name))


def read_table(
    spark: SparkSession, base_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a stored table under its declared schema.

    With ``missing_ok`` a table that does not exist yet reads as empty, which
    incremental loads take as 'no high-water mark'.
    """
    schema = TABLE_SCHEMAS[name]
    folders = table_folders(spark, base_dir, name)
    if missing_ok and not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(folders or [table_path(base_dir, name)]))
