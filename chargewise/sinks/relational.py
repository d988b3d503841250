"""Keyed merges of report rows into relational targets.

Spark's JDBC writer only appends or overwrites, so a report is exported by
keyed merge: new rows replace the target's rows with the same key, other
target rows stay as they are, and no key appears twice. Running the export
again with the same rows leaves the same target.

``merge_by_key`` states the merge on DataFrames (a union and one
aggregation by key instead of a full outer join); ``replace_table`` writes the
merged rows as the next version of a Parquet target, and
``upsert_rows`` sends them to a database table through any Python DB-API
driver, from the executors, with the dialect's upsert statement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.session import in_file_system


def merge_by_key(target: DataFrame, updates: DataFrame, keys: list[str], columns: list[str],
                 flag: str | None = None) -> DataFrame:
    """Target rows with the updates applied by key.

    Each key takes the update's row when there is one, else the target's.
    ``flag`` names an optional boolean column telling which rows came from
    the updates.
    """
    tagged = (updates.select(*keys, *columns, F.lit(1).alias("_from_update"))
              .unionByName(target.select(*keys, *columns, F.lit(0).alias("_from_update"))))
    winner = F.max_by(F.struct(*columns, "_from_update"), F.col("_from_update")).alias("w")
    merged = tagged.groupBy(*keys).agg(winner)
    out = [F.col(f"w.{c}").alias(c) for c in columns]
    if flag:
        out.append((F.col("w._from_update") == 1).alias(flag))
    return merged.select(*keys, *out)


def _versions(spark: SparkSession, path: str, inside: str = "") -> list[int]:
    """Numbers of a target's versions that hold a file named ``inside``."""
    files, pattern = in_file_system(spark, f"{path}/version=*{inside}")
    return [int(found.getPath().toString().rpartition("/version=")[2].partition("/")[0])
            for found in files.globStatus(pattern) or []]


def replace_table(rows: DataFrame, path: str) -> None:
    """Replace a Parquet target with rows that may have been read from it.

    They become its next version, ``version=<n>``, which counts once it is written in
    full. So a failed write leaves the target as it was. Earlier versions stay.
    """
    number = max(_versions(rows.sparkSession, path), default=0) + 1
    rows.write.parquet(f"{path}/version={number}")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the target's last complete version, or None before the first."""
    complete = _versions(spark, path, "/_SUCCESS")
    return f"{path}/version={max(complete)}" if complete else None


def read_table_or(spark: SparkSession, path: str, fallback: DataFrame) -> DataFrame:
    """The target at ``path``, or ``fallback`` when nothing was written there yet."""
    folder = latest_version(spark, path)
    return spark.read.schema(fallback.schema).parquet(folder) if folder else fallback


# Upsert statements per SQL dialect; %s is the DB-API "format" placeholder.
_UPSERT = {
    "mysql": "INSERT INTO {table} ({cols}) VALUES ({marks}) ON DUPLICATE KEY UPDATE {updates}",
    "postgres": "INSERT INTO {table} ({cols}) VALUES ({marks}) ON CONFLICT ({keys}) DO UPDATE SET {excluded}",
    "sqlite": "INSERT INTO {table} ({cols}) VALUES ({marks}) ON CONFLICT ({keys}) DO UPDATE SET {excluded}",
}


def upsert_statement(dialect: str, table: str, keys: list[str], columns: list[str]) -> str:
    cols = [*keys, *columns]
    mark = "?" if dialect == "sqlite" else "%s"
    return _UPSERT[dialect].format(
        table=table, cols=", ".join(cols), marks=", ".join([mark] * len(cols)), keys=", ".join(keys),
        updates=", ".join(f"{c} = VALUES({c})" for c in columns),
        excluded=", ".join(f"{c} = excluded.{c}" for c in columns))


def write_upsert_partition(rows: Iterable, connection, statement: str, fields: list[str],
                           batch_size: int = 500) -> int:
    """Upsert one partition's rows in batches and commit; returns rows sent."""
    cursor = connection.cursor()
    batch, sent = [], 0
    for row in rows:
        batch.append(tuple(row[f] for f in fields))
        if len(batch) >= batch_size:
            cursor.executemany(statement, batch)
            sent += len(batch)
            batch = []
    if batch:
        cursor.executemany(statement, batch)
        sent += len(batch)
    connection.commit()
    return sent


def upsert_rows(rows: DataFrame, connect: Callable[[], object], table: str, keys: list[str],
                columns: list[str], dialect: str = "mysql", batch_size: int = 500) -> None:
    """Upsert a DataFrame into a database table from the executors.

    ``connect`` runs on the executors and returns a DB-API connection; each
    partition uses one connection and one transaction, so a retried task
    re-sends the same absolute rows and the table ends the same.
    """
    statement = upsert_statement(dialect, table, keys, columns)
    fields = [*keys, *columns]

    def write_partition(it):
        connection = connect()
        try:
            write_upsert_partition(it, connection, statement, fields, batch_size)
        finally:
            connection.close()

    rows.select(*fields).foreachPartition(write_partition)


# Keyed merge from a staging table into a target, per SQL dialect.
_MERGE_FROM_STAGING = {
    "mysql": ("INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
              "ON DUPLICATE KEY UPDATE {updates}"),
    "postgres": ("INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
                 "ON CONFLICT ({keys}) DO UPDATE SET {excluded}"),
    "ansi": ("MERGE INTO {table} t USING {staging} s ON ({on}) "
             "WHEN MATCHED THEN UPDATE SET {assign} "
             "WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"),
}


def merge_from_staging_statement(dialect: str, table: str, staging: str, keys: list[str],
                                 columns: list[str]) -> str:
    """The statement that merges a staging table into the target by key."""
    cols = [*keys, *columns]
    return _MERGE_FROM_STAGING[dialect].format(
        table=table, staging=staging, cols=", ".join(cols), keys=", ".join(keys),
        updates=", ".join(f"{c} = VALUES({c})" for c in columns),
        excluded=", ".join(f"{c} = excluded.{c}" for c in columns),
        on=" AND ".join(f"t.{k} = s.{k}" for k in keys),
        assign=", ".join(f"{c} = s.{c}" for c in columns),
        values=", ".join(f"s.{c}" for c in cols))


def jdbc_stage_and_merge(rows: DataFrame, url: str, table: str, keys: list[str], columns: list[str],
                         connect: Callable[[], object], dialect: str = "mysql",
                         properties: dict[str, str] | None = None) -> None:
    """Export rows to a database table by staging them with Spark's JDBC writer, then merging.

    The executors write the rows in parallel to ``<table>_staging``
    (replaced each time); then one merge statement, run through ``connect``
    (a DB-API connection on the driver, sending only the statement), applies
    them to the target by key. Running it again with the same rows leaves
    the same target.
    """
    staging = f"{table}_staging"
    rows.select(*keys, *columns).write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    connection = connect()
    try:
        cursor = connection.cursor()
        cursor.execute(merge_from_staging_statement(dialect, table, staging, keys, columns))
        connection.commit()
    finally:
        connection.close()


@dataclass(frozen=True)
class ReportTables:
    """The hourly and the failure report as database tables, kept up to date by keyed merges.

    ``connect`` runs on the executors and returns a DB-API connection. The tables need a unique key on ``hour``, and on
    ``hour, province_code``. Rows hold absolute figures, so merging them again changes nothing.
    """

    connect: Callable[[], object]
    dialect: str = "mysql"
    hourly: str = "hourly_report"
    failures: str = "failure_report"

    def merge(self, hourly: DataFrame, failures: DataFrame) -> None:
        upsert_rows(hourly, self.connect, self.hourly, ["hour"], ["orders", "money"], self.dialect)
        upsert_rows(failures, self.connect, self.failures, ["hour", "province_code"], ["province_name", "failures"],
                    self.dialect)
