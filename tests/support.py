"""Helpers for tests: data folders, DuckDB views and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_TABLES = ["charge_messages", "offset_commits", "province_lines", "counter_snapshot",
                 "hourly_report_store", "recent_commits"]


def data_dir(scale: str) -> str:
    """Folder of a scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each landed table as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return Decimal(repr(round(value, 9))).normalize()
    if isinstance(value, (int, Decimal)):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of a DataFrame with timestamps as UTC epoch microseconds."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name)
            for f in df.schema.fields]
    return normalized(tuple(r) for r in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def first_difference(left: list[tuple], right: list[tuple]) -> str:
    """A short description of how two normalized row lists differ."""
    if left == right:
        return ""
    only_left = [r for r in left if r not in set(right)][:3]
    only_right = [r for r in right if r not in set(left)][:3]
    return (f"{len(left)} vs {len(right)} rows; only left: {only_left}; "
            f"only right: {only_right}")
