"""Reading the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Reads list only the columns a job uses so the scan prunes the rest.
"""

from __future__ import annotations

import math

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

from chargewise.session import in_file_system

CHARGE_MESSAGES = "charge_messages"
OFFSET_COMMITS = "offset_commits"
RECENT_COMMITS = "recent_commits"
PROVINCE_LINES = "province_lines"
COUNTER_SNAPSHOT = "counter_snapshot"
HOURLY_REPORT_STORE = "hourly_report_store"

# Scans of up to this many partitions are spread before payloads are parsed.
FEW_TASKS = 4
# Compressed file bytes whose records one task takes when whole records are shuffled; they are many times larger in memory.
BYTES_PER_TASK = 8 << 20


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def charge_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw topic records: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, base_dir, CHARGE_MESSAGES)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that only a few tasks would read.

    A landed file written as one large row group is read by one task, which
    would then parse every payload alone. Spreading it first lets every core
    parse. A scan of more than ``FEW_TASKS`` partitions is returned unchanged,
    whatever the size of the cluster, so no shuffle is added at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (AttributeError, PySparkNotImplementedError):
        # Sessions without the RDD API (Spark Connect) read the scan as it is.
        return df
    return df.repartition(cores) if partitions <= FEW_TASKS and partitions < cores else df


def tasks_for_records(df: DataFrame) -> list[int]:
    """How many tasks a shuffle of whole records takes, as the first argument of a repartitioning.

    The number grows with the files behind ``df``, so no task's share does. It is left out where
    the session's own number is enough, or the file sizes can't be asked for (Spark Connect).
    """
    spark = df.sparkSession
    try:
        size = sum(files.getFileStatus(place).getLen()
                   for files, place in (in_file_system(spark, path) for path in df.inputFiles()))
    except (AttributeError, PySparkNotImplementedError):
        return []
    tasks = math.ceil(size / BYTES_PER_TASK)
    return [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def offset_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, OFFSET_COMMITS)


def recent_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger writes made after those of ``offset_commits``."""
    return read_table(spark, base_dir, RECENT_COMMITS)


def province_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROVINCE_LINES)


def counter_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COUNTER_SNAPSHOT)


def hourly_report_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, HOURLY_REPORT_STORE)
