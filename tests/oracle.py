"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tsindicators.schemas import TABLE_SCHEMAS


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def norm(v):
    """Plain comparable value: NaN as a marker, -0.0 as 0.0, instants as naive UTC."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, base_dir: str, sql: str) -> int:
    """Assert that a Spark DataFrame and a DuckDB query give the same multiset of rows."""
    columns = spark_df.columns
    want_cols, want_raw = duckdb_rows(base_dir, sql)
    assert want_cols == columns, (want_cols, columns)
    a = sorted(spark_rows(spark_df), key=_sort_key)
    b = sorted([tuple(norm(x) for x in r) for r in want_raw], key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, (len(mismatches), mismatches[:5])
    return len(a)


def assert_close_rows(spark_df, base_dir: str, sql: str, keys: int) -> int:
    """Like ``assert_same_rows``, but doubles may differ in their last digits.

    The first ``keys`` columns name a row.
    """
    columns, want_raw = duckdb_rows(base_dir, sql)
    assert columns == spark_df.columns
    found = {r[:keys]: r[keys:] for r in spark_rows(spark_df)}
    want = {r[:keys]: r[keys:] for r in (tuple(norm(x) for x in r) for r in want_raw)}
    assert found.keys() == want.keys() and len(want) == len(want_raw)
    for key, row in want.items():
        for a, b in zip(found[key], row):
            close = isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
            assert a == b or close, (key, found[key], row)
    return len(want)
