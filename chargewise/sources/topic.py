"""The message topic as a streaming source.

A deployment reads the topic with Spark's Kafka source. Records landed from
the topic (an archive of ``key, value, topic, partition, offset, timestamp,
timestampType`` rows) can be replayed through the file-stream source with the
same columns: ``stage_topic_archive`` writes them once in position order,
one copy per position and at most N records per file, so ``maxFilesPerTrigger``
caps each micro-batch the way ``maxOffsetsPerTrigger`` caps a Kafka read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise.functions.times import MILLIS_PER_DAY
from chargewise.session import new_run_dir
from chargewise.sources.dictionary import for_join
from chargewise.sources.tables import tasks_for_records

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class ArchiveInfo:
    path: str
    records_per_file: int | None
    partitions: int


def topic_partition_count(messages: DataFrame) -> int:
    """How many topic partitions the records cover (bounded by the topic layout)."""
    return messages.select("topic", "partition").distinct().count()


def stage_topic_archive(messages: DataFrame, path: str, records_per_file: int | None = None) -> ArchiveInfo:
    """Write landed records as a replayable topic: each position once, in order.

    Range partitioning on the position keeps every output file inside one
    stretch of offsets without sending a busy topic partition to a single task. It
    also brings identical landed copies together, so they are removed without another shuffle. Without
    ``records_per_file`` the files are as large as the shuffle makes them.
    """
    (messages.select(*MESSAGE_COLUMNS).repartitionByRange(*tasks_for_records(messages), *POSITION).distinct()
     .sortWithinPartitions(*POSITION)
     .write.option("maxRecordsPerFile", records_per_file or 0)
     .mode("errorifexists").parquet(path))
    partitions = topic_partition_count(messages.sparkSession.read.parquet(path))
    return ArchiveInfo(path, records_per_file, partitions)


def stage_by_arrival(messages: DataFrame, path: str, records_per_file: int = 50_000) -> int:
    """Write landed records as a replayable topic in the order in which they arrived, day by day.

    The file source reads files in the order of their modification time, so
    the days are written one after another. Returns how many files a
    day has: read that many per trigger, and every micro-batch is one day
    of arrivals over all partitions. Days with too few records to fill their
    files are written together with the days after them.
    """
    day = F.floor(F.unix_millis("timestamp") / MILLIS_PER_DAY)
    # Written once by day, so that each group below reads only its own days.
    by_day = new_run_dir(messages.sparkSession, "arrival-days")
    (messages.select(*MESSAGE_COLUMNS, day.alias("day"))
     .repartitionByRange(*tasks_for_records(messages), "day", *POSITION).distinct()
     .write.partitionBy("day").parquet(by_day))
    records, day = messages.sparkSession.read.parquet(by_day), F.col("day")
    days = [(r["day"], r["count"]) for r in records.groupBy("day").count().orderBy("day").collect()]
    files = max([1, *(rows // records_per_file for _, rows in days)])
    least = 1 if files == 1 else 1_000 * files
    starts, held = [], least
    for start, rows in days:
        if held >= least:
            starts.append(start)
            held = 0
        held += rows
    if held < least and len(starts) > 1:
        starts.pop()
    for i, start in enumerate(starts):
        # Records without a time come first, and the days after them may be in their group.
        arrived = (day >= start) if start is not None else F.lit(True)
        if i + 1 < len(starts):
            arrived = arrived & F.coalesce(day < starts[i + 1], F.lit(True))
        (records.where(arrived).select(*MESSAGE_COLUMNS).repartition(files)
         .write.mode("append").parquet(path))
    return files


def read_archive_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A staged archive as a stream of topic records."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                      extra_options: dict[str, str] | None = None) -> DataFrame:
    """The topic itself, through Spark's Kafka source (needs the connector on the classpath).

    ``starting_offsets`` is ``earliest`` or the JSON made by
    ``kafka_starting_offsets``, which must name all partitions that the topic has;
    those that are added later are read from their beginning. Offsets lost to
    retention fail the query (Spark's default) rather than silently
    undercounting; ``extra_options`` can relax that.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets).option("subscribe", topic))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


# What the Kafka source takes for the beginning of a partition.
KAFKA_EARLIEST = -2


def kafka_starting_offsets(starts: DataFrame, topic: str | None = None, partitions: int = 0) -> str:
    """Saved positions as the Kafka source's ``startingOffsets`` JSON.

    ``starts`` has one row per saved topic partition, so it is small by
    construction (bounded by the topic's partition count). Of the ``partitions`` that ``topic``
    has, those without a saved position start at their earliest offset.
    """
    offsets: dict[str, dict[str, int]] = {}
    if topic:
        offsets[topic] = {str(p): KAFKA_EARLIEST for p in range(partitions)}
    for row in starts.select("topic", "partition", "start_offset").collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(offsets)


def from_start_positions(stream: DataFrame, starts: DataFrame, broadcast_max_rows: int,
                         others: bool = False) -> DataFrame:
    """Records at or after each saved start offset.

    Partitions without a saved position are left out, or read from their beginning with ``others``.
    A stream-static join with the start positions, broadcast after a size
    check; the stream side is never shuffled.
    """
    return (stream.join(for_join(starts, broadcast_max_rows), ["topic", "partition"], "left" if others else "inner")
            .where(F.coalesce(F.col("offset") >= F.col("start_offset"), F.lit(others)))
            .select(*MESSAGE_COLUMNS))
