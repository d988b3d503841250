"""The live job as deployed: the topic through Kafka, a 3-second trigger, capped intake.

``run_live_job`` starts the metrics query and the rejects quarantine. Each
start with a fresh checkpoint is a *run* with a folder of its own under the
output root:

* while a run's checkpoint exists, a restart goes on from it;
* without it, the next run starts from the positions that the last run saved, and
  its counters continue the totals that belong to these positions;
* the very first run starts from the consumer group's positions in the ledger
  table, if it has any, and otherwise from the earliest offset. Its counters continue those in
  ``stored_counters``, which another job may have left.

Partitions without a saved position are always read from their beginning. The intake
cap is the per-partition rate times the trigger interval times the number of
partitions, given to Kafka as ``maxOffsetsPerTrigger``.

Counters go to the versioned table of the run and, when a client factory is
given, to a key-value server as absolute values. ``export`` gets the changed
counter rows of every micro-batch. With ``report_tables``, the changed rows of the hourly and the failure
report are merged into database tables after every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargewise.session import in_file_system
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sinks.counter_store import KeyValueClient, KeyValueCounterStore
from chargewise.sinks.relational import ReportTables
from chargewise.sinks.versioned import BATCH_COLUMN, BEFORE_FIRST_BATCH
from chargewise.sources.dictionary import province_dictionary, read_dictionary_text
from chargewise.sources.ledger import start_positions
from chargewise.sources.topic import kafka_starting_offsets, read_kafka_stream
from chargewise.streaming.metrics import REJECT_SCHEMA, MetricsOutputs, start_metrics_stream, start_rejects_stream

METRICS_QUERY, REJECTS_QUERY = "live-metrics", "live-rejects"


@dataclass(frozen=True)
class LiveJobConfig:
    output_root: str
    bootstrap_servers: str = ""
    topic: str = ""
    partitions: int = 1
    ledger_commits: str | None = None
    # A table of (key, field, value) whose counters the very first run continues.
    stored_counters: str | None = None
    # Without it, the job starts a new run from its saved positions even where a checkpoint exists.
    use_checkpoint: bool = True
    report_tables: ReportTables | None = None
    dictionary_path: str | None = None
    key_value_client: Callable[[], KeyValueClient] | None = None
    export: Callable[[DataFrame, int], None] | None = None
    kafka_options: dict | None = None
    rocksdb_state: bool = True


ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class LiveJob:
    metrics: StreamingQuery
    rejects: StreamingQuery
    outputs: MetricsOutputs

    def stop(self) -> None:
        self.metrics.stop()
        self.rejects.stop()


def saved_starts(spark: SparkSession, commits_path: str | None, group_id: str) -> DataFrame | None:
    """A group's positions in the ledger table, or None without any."""
    if not commits_path:
        return None
    starts = start_positions(spark.read.parquet(commits_path), group_id)
    return None if starts.isEmpty() else starts


def starting_offsets(spark: SparkSession, commits_path: str | None, group_id: str) -> str:
    """The Kafka ``startingOffsets`` for a group: its saved positions, else ``earliest``."""
    starts = saved_starts(spark, commits_path, group_id)
    return "earliest" if starts is None else kafka_starting_offsets(starts)


def live_source(spark: SparkSession, config: LiveJobConfig, starts: DataFrame | None,
                settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The topic from the given positions on, or from its beginning."""
    cap = settings.max_records_per_partition_per_batch * config.partitions
    offsets = "earliest" if starts is None else kafka_starting_offsets(starts, config.topic, config.partitions)
    return read_kafka_stream(spark, config.bootstrap_servers, config.topic, offsets, cap, config.kafka_options)


def _exists(spark: SparkSession, path: str) -> bool:
    files, place = in_file_system(spark, path)
    return files.exists(place)


def open_run(spark: SparkSession, config: LiveJobConfig,
             settings: ChargeSettings = DEFAULT_SETTINGS) -> tuple[MetricsOutputs, DataFrame | None]:
    """The outputs of the run to go on with or to begin, and where to read from if it has no checkpoint."""
    def outputs(number: int) -> MetricsOutputs:
        return MetricsOutputs(f"{config.output_root.rstrip('/')}/run-{number}", settings.group_id, settings)

    number = 0
    # A run's positions are written after its counters, so a run that has them began in full.
    while _exists(spark, f"{outputs(number + 1).changes.path}/{BATCH_COLUMN}={BEFORE_FIRST_BATCH}/_SUCCESS"):
        number += 1
    if number == 0:
        stored = spark.read.parquet(config.stored_counters) if config.stored_counters else None
        return outputs(1).create(spark, stored), saved_starts(spark, config.ledger_commits, settings.group_id)
    last = outputs(number)
    saved = last.current_ledger(spark).select("topic", "partition", F.col("until_offset").alias("start_offset"))
    starts = saved_starts(spark, config.ledger_commits, settings.group_id) if saved.isEmpty() else saved
    if config.use_checkpoint and _exists(spark, last.checkpoint(METRICS_QUERY)):
        return last, starts
    return outputs(number + 1).continue_from(spark, last), starts


def run_live_job(spark: SparkSession, config: LiveJobConfig, settings: ChargeSettings = DEFAULT_SETTINGS,
                 source: Callable[[DataFrame | None], DataFrame] | None = None,
                 trigger: dict | None = None, after_publish: Callable[[int], None] | None = None,
                 dictionary: DataFrame | None = None) -> LiveJob:
    """Starts the live metrics job; returns the running queries.

    ``source`` makes the stream of topic records from the saved positions
    (``topic, partition, start_offset``, or None for all records); by default it
    is the Kafka topic. A query with a checkpoint reads on from there in any case.
    ``after_publish`` is called in every micro-batch once its counters and reports are out, before its positions are saved.
    ``dictionary`` gives the reports' province names in place of the configured text file.

    State lives in RocksDB by default, so it can outgrow executor memory
    (one row per hour and province, kept for ever) and commits only the
    changed rows each micro-batch. The provider must stay the same across
    restarts of one checkpoint.
    """
    if config.rocksdb_state:
        for key, value in ROCKSDB_STATE.items():
            spark.conf.set(key, value)
    outputs, starts = open_run(spark, config, settings)
    if starts is not None:
        starts = starts.checkpoint(eager=True)
    stream = source(starts) if source else live_source(spark, config, starts, settings)
    store = KeyValueCounterStore(config.key_value_client) if config.key_value_client else None
    trigger = trigger or {"processingTime": settings.trigger_interval}
    if dictionary is None and config.dictionary_path:
        dictionary = province_dictionary(read_dictionary_text(spark, config.dictionary_path)).checkpoint(eager=True)
    metrics = start_metrics_stream(stream, outputs, settings, trigger, counter_store=store, export=config.export,
                                   after_publish=after_publish, report_dictionary=dictionary, name=METRICS_QUERY,
                                   compact_every=settings.compact_every, report_tables=config.report_tables)
    rejects = start_rejects_stream(stream, outputs, settings, trigger, name=REJECTS_QUERY)
    return LiveJob(metrics, rejects, outputs)


def quarantine(spark: SparkSession, config: LiveJobConfig) -> DataFrame:
    """Every rejected record of all runs once; a run may have read records that the run before it had read."""
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{config.output_root.rstrip('/')}/run-*/rejects").distinct()
