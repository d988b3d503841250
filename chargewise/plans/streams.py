"""Streaming queries over the landed topic records.

Each function replays the landed ``charge_messages`` table as the topic: the
records are staged once as a replayable archive (one copy per position, in
position order), read with the file-stream source, where the intake cap matters
in files that hold no more than it allows per trigger,
run to completion with an ``availableNow`` trigger and the result read back
from what the job published. The same jobs run continuously on the Kafka
source with a 3-second trigger (``chargewise.plans.live``).

All state, checkpoints and outputs live in a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

import math
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise.operators.metrics import MONEY_TYPE
from chargewise.plans.live import LiveJob, LiveJobConfig, open_run, run_live_job
from chargewise.session import new_run_dir
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sinks.counter_store import COUNTER_SCHEMA
from chargewise.sinks.versioned import BATCH_COLUMN, VersionedTable
from chargewise.sources import ledger as ledger_src
from chargewise.sources import tables
from chargewise.sources.dictionary import province_dictionary
from chargewise.sources.topic import (ArchiveInfo, from_start_positions, read_archive_stream,
                                      stage_by_arrival, stage_topic_archive, topic_partition_count)
from chargewise.streaming.bounded import BoundedTotals, start_bounded_metrics
from chargewise.streaming.facts import FactOutputs, start_fact_stream
from chargewise.streaming.ingest import intake_sizes, order_tables, start_intake_report, start_order_intake
from chargewise.streaming.metrics import MetricsOutputs, start_metrics_stream, start_rejects_stream
from chargewise.streaming.progress import RETENTION_CONF, progress_frame
from chargewise.streaming.windows import WINDOW_SCHEMA, start_custom_metrics, start_watermarked_hourly

RUN_TO_END = {"availableNow": True}
# Replays that model the live job read no more records per trigger than the
# intake cap of all topic partitions; replays whose result does not depend on batch
# boundaries read this many, in fewer and larger micro-batches.
REPLAY_FILES_PER_PARTITION = 10
# Records of a capped micro-batch that one file holds and one state partition takes, so that small batches
# don't spend their time on opening files.
RECORDS_PER_CAPPED_FILE = 10_000
# Days of arrivals that a replay in order of arrival reads per trigger.
REPLAY_DAYS_PER_BATCH = 5


def _stage(spark: SparkSession, base_dir: str, path: str, settings: ChargeSettings,
           where=None, capped: bool = True, starts: DataFrame | None = None) -> ArchiveInfo:
    """Stage the landed topic; only replays under the intake cap need small files."""
    messages = tables.charge_messages(spark, base_dir)
    if where is not None:
        messages = messages.where(where)
    if starts is not None:
        messages = from_start_positions(messages, starts, settings.broadcast_max_rows)
    if not capped:
        return stage_topic_archive(messages, path)
    cap = settings.max_records_per_partition_per_batch * max(topic_partition_count(messages), 1)
    return stage_topic_archive(messages, path, cap // math.ceil(cap / RECORDS_PER_CAPPED_FILE))


def _files_per_batch(archive: ArchiveInfo, settings: ChargeSettings) -> int | None:
    """How many files of an archive staged for capped replays make up the cap; None for other archives."""
    if archive.records_per_file is None:
        return None
    return max(1, settings.max_records_per_partition_per_batch * archive.partitions // archive.records_per_file)


def _stream(spark: SparkSession, archive: ArchiveInfo, settings: ChargeSettings, path: str | None = None,
            capped: bool = True) -> DataFrame:
    files = max(archive.partitions, 1) * (1 if capped else REPLAY_FILES_PER_PARTITION)
    return read_archive_stream(spark, path or archive.path, _files_per_batch(archive, settings) or files)


def _dictionary_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The province dictionary, read once at start and cut from its lineage."""
    return province_dictionary(tables.province_lines(spark, base_dir)).checkpoint(eager=True)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


@contextmanager
def _keep_progress(spark: SparkSession, batches: int):
    """Keep the progress reports of at least ``batches`` micro-batches on the query."""
    previous = spark.conf.get(RETENTION_CONF)
    spark.conf.set(RETENTION_CONF, str(max(int(previous), batches)))
    try:
        yield
    finally:
        spark.conf.set(RETENTION_CONF, previous)


@contextmanager
def _state_partitions(spark: SparkSession, most: int | None = None):
    """Start streams with as many state partitions as the cluster has cores, or at most ``most``.

    A stateful query keeps the shuffle partition count it first started
    with for the life of its checkpoint, and adaptive execution does not
    coalesce stateful shuffles. Each replay here starts a fresh checkpoint,
    so it is sized to the cluster instead of the session default; the
    session setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(min(cores, most or cores)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _run_metrics(spark: SparkSession, base_dir: str, name: str, settings: ChargeSettings,
                 resume: bool = False, export=None, reports: bool = False, capped: bool = True,
                 quarantine: bool = False) -> MetricsOutputs:
    run = new_run_dir(spark, name)
    starts = None
    if resume:
        saved = ledger_src.start_positions(tables.offset_commits(spark, base_dir),
                                           settings.group_id).checkpoint(eager=True)
        starts = None if saved.isEmpty() else saved
    archive = _stage(spark, base_dir, f"{run}/archive", settings, capped=capped, starts=starts)
    stream = _stream(spark, archive, settings, capped=capped)
    outputs = MetricsOutputs(f"{run}/out", settings.group_id).create(spark)
    dictionary = _dictionary_once(spark, base_dir) if reports else None
    with _state_partitions(spark, _files_per_batch(archive, settings)):
        queries = [start_metrics_stream(stream, outputs, settings, RUN_TO_END, export=export,
                                        report_dictionary=dictionary)]
        if quarantine:
            queries.append(start_rejects_stream(stream, outputs, settings, RUN_TO_END))
    _await(*queries)
    return outputs


def stream_progress(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Micro-batch figures of the live job over the landed topic under the intake cap.

    One row per non-empty micro-batch: records read, records per second,
    batch duration and the rows the running totals hold in state, which grow
    with the hours and provinces seen and never shrink.
    """
    run = new_run_dir(spark, "stream-progress")
    archive = _stage(spark, base_dir, f"{run}/archive", settings)
    outputs = MetricsOutputs(f"{run}/out", settings.group_id).create(spark)
    files = spark.read.parquet(archive.path).inputFiles()
    with _keep_progress(spark, len(files) + 10):
        with _state_partitions(spark, _files_per_batch(archive, settings)):
            query = start_metrics_stream(_stream(spark, archive, settings), outputs, settings, RUN_TO_END)
        query.awaitTermination()
        return progress_frame(spark, query)


def realtime_charge_metrics(spark: SparkSession, base_dir: str,
                            settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The live job over the landed topic: counters after every record is read.

    Resumes from the consumer group's saved positions when it has any, and
    exports the hourly and failure reports every micro-batch.
    """
    outputs = _run_metrics(spark, base_dir, "realtime-charge-metrics", settings, resume=True, reports=True,
                           quarantine=True)
    return outputs.counters.current(spark)


def offset_ledger_write(spark: SparkSession, base_dir: str,
                        settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ledger the live job leaves after reading the topic from the earliest position."""
    outputs = _run_metrics(spark, base_dir, "offset-ledger-write", settings, capped=False)
    return outputs.current_ledger(spark)


def stream_running_totals(spark: SparkSession, base_dir: str,
                          settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The seven metrics as running totals, latest value per group."""
    outputs = _run_metrics(spark, base_dir, "stream-running-totals", settings, capped=False)
    return outputs.rollup(spark)


def stream_hourly(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-hour orders and money maintained by the stream."""
    outputs = _run_metrics(spark, base_dir, "stream-hourly", settings, capped=False)
    return outputs.hourly(spark).select("hour", "orders", "money")


def stream_late_data(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-hour orders and how many of them arrived after their hour ended."""
    outputs = _run_metrics(spark, base_dir, "stream-late-data", settings, capped=False)
    return outputs.hourly(spark).select("hour", "orders", "late_orders")


def stream_resume(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stops the metrics stream half way and restarts it from its checkpoint.

    The first run sees the records that arrived before the middle of the
    landed period; the rest arrives while the job is down. The restart reuses
    the checkpoint, so the final counters cover every record exactly once.
    """
    run = new_run_dir(spark, "stream-resume")
    messages = tables.charge_messages(spark, base_dir)
    bounds = messages.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    outputs = MetricsOutputs(f"{run}/out", settings.group_id).create(spark)
    source = f"{run}/topic"
    if lo is None:
        return outputs.counters.current(spark)
    middle = lo + (hi - lo) / 2
    first = _stage(spark, base_dir, f"{source}/first", settings, F.col("timestamp") < F.lit(middle), capped=False)
    pattern = f"{source}/*"
    with _state_partitions(spark):
        _await(start_metrics_stream(_stream(spark, first, settings, pattern), outputs, settings, RUN_TO_END))
    _stage(spark, base_dir, f"{source}/second", settings, F.col("timestamp") >= F.lit(middle), capped=False)
    _await(start_metrics_stream(_stream(spark, first, settings, pattern), outputs, settings, RUN_TO_END))
    return outputs.counters.current(spark)


class _FailOnce:
    """Raises after the given batch's counters are published, the first time only."""

    def __init__(self, batch_id: int):
        self.batch_id = batch_id
        self.failed = False

    def __call__(self, batch_id: int) -> None:
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError(f"failure injected after publishing batch {batch_id}")


def replay_idempotent_publish(spark: SparkSession, base_dir: str,
                              settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A batch fails after publishing its counters and is replayed on restart.

    The failure comes after the counters are written and before the read
    positions are saved, so the restarted query processes the same batch
    again. Counters are absolute values keyed by (key, field), so the store
    ends exactly as if the batch had run once.
    """
    run = new_run_dir(spark, "replay-idempotent-publish")
    archive = _stage(spark, base_dir, f"{run}/archive", settings, capped=False)
    outputs = MetricsOutputs(f"{run}/out", settings.group_id).create(spark)
    failing = _FailOnce(batch_id=1)
    with _state_partitions(spark):
        query = start_metrics_stream(_stream(spark, archive, settings), outputs, settings, RUN_TO_END,
                                     after_publish=failing)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        pass
    _await(start_metrics_stream(_stream(spark, archive, settings), outputs, settings, RUN_TO_END))
    return outputs.counters.current(spark)


def live_job_recovery(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The live job dies between counters and positions, loses its stream's progress, and is started again.

    It begins with counters that another job left. When it dies, only a part of the topic has landed, and one
    partition hasn't landed at all. The second start knows only what the job itself has saved.
    """
    run = new_run_dir(spark, "live-job-recovery")
    messages = tables.charge_messages(spark, base_dir)
    seen = messages.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"), F.min("partition").alias("first"),
                        F.max("partition").alias("last")).first()
    config = LiveJobConfig(f"{run}/live", stored_counters=tables.table_path(base_dir, tables.COUNTER_SNAPSHOT))
    names = _dictionary_once(spark, base_dir)
    if seen["lo"] is None:
        return open_run(spark, config, settings)[0].counters.current(spark)
    early = F.col("timestamp") < F.lit(seen["lo"] + (seen["hi"] - seen["lo"]) / 2)
    if seen["first"] < seen["last"]:
        early = early & (F.col("partition") < seen["last"])

    def start(files: int, use_checkpoint: bool, after_publish=None) -> LiveJob:
        def source(starts: DataFrame | None) -> DataFrame:
            stream = read_archive_stream(spark, f"{run}/topic/*", files)
            return stream if starts is None else from_start_positions(stream, starts, settings.broadcast_max_rows, True)

        with _state_partitions(spark):
            return run_live_job(spark, replace(config, use_checkpoint=use_checkpoint), settings, source, RUN_TO_END,
                                after_publish, names)

    files = stage_by_arrival(messages.where(early), f"{run}/topic/early")
    job = start(files * REPLAY_DAYS_PER_BATCH, True, _FailOnce(batch_id=1))
    try:
        job.metrics.awaitTermination()
    except StreamingQueryException:
        pass
    job.rejects.awaitTermination()
    stage_by_arrival(messages.where(~early), f"{run}/topic/late")
    job = start(files * REPLAY_DAYS_PER_BATCH, False)
    _await(job.metrics, job.rejects)
    return job.outputs.counters.current(spark)


def stream_ingest(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Validated accepted orders from the topic read from the earliest position."""
    run = new_run_dir(spark, "stream-ingest")
    archive = _stage(spark, base_dir, f"{run}/archive", settings, capped=False)
    with _state_partitions(spark):
        _await(start_order_intake(_stream(spark, archive, settings, capped=False), f"{run}/out", f"{run}/checkpoints/ingest",
                                  settings, RUN_TO_END))
    orders, _ = order_tables(f"{run}/out")
    return orders.history(spark).where(F.col(BATCH_COLUMN) >= 0).drop(BATCH_COLUMN)


def stream_bounded_intake(spark: SparkSession, base_dir: str,
                          settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Micro-batch sizes under the intake cap (records per partition per batch times partitions)."""
    run = new_run_dir(spark, "stream-bounded-intake")
    archive = _stage(spark, base_dir, f"{run}/archive", settings)
    _await(start_intake_report(_stream(spark, archive, settings), f"{run}/out", f"{run}/checkpoints/intake", RUN_TO_END))
    return intake_sizes(spark, f"{run}/out")


def order_fact_stream(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order-fact summaries per request hour and province name, kept by a stream."""
    run = new_run_dir(spark, "order-fact-stream")
    archive = _stage(spark, base_dir, f"{run}/archive", settings, capped=False)
    outputs = FactOutputs(f"{run}/out").create(spark)
    dictionary = _dictionary_once(spark, base_dir)
    with _state_partitions(spark):
        _await(start_fact_stream(_stream(spark, archive, settings, capped=False), outputs, dictionary, settings, RUN_TO_END))
    return outputs.summary.current(spark)


def watermarked_hourly_stream(spark: SparkSession, base_dir: str, lateness: str = "6 hours",
                              settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hourly orders and money over event-time windows with a lateness bound.

    The topic is replayed in the order of arrival, a day at a time, so an
    order is only dropped if it arrived later than the bound.
    """
    return watermarked_hourly_replay(spark, tables.charge_messages(spark, base_dir), lateness, settings)


def watermarked_hourly_replay(spark: SparkSession, messages: DataFrame, lateness: str = "6 hours",
                              settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hourly windows of the given landed records, replayed as they arrived."""
    run = new_run_dir(spark, "watermarked-hourly")
    table = VersionedTable(f"{run}/out/windows", WINDOW_SCHEMA, ["window_start", "window_end", "hour"]).create(spark)
    if messages.isEmpty():
        return table.current(spark)
    files = stage_by_arrival(messages, f"{run}/archive")
    with _state_partitions(spark):
        _await(start_watermarked_hourly(read_archive_stream(spark, f"{run}/archive", files), table,
                                        f"{run}/checkpoints/windows", lateness, settings, RUN_TO_END))
    return table.current(spark)


def bounded_state_metrics(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Totals per hour and province from a stream that holds only open hours; late orders reach theirs all the same.

    The topic is replayed in the order of arrival. One batch fails between its two writes, and the restart repeats it.
    """
    run = new_run_dir(spark, "bounded-state-metrics")
    totals = BoundedTotals(f"{run}/out").create(spark)
    messages = tables.charge_messages(spark, base_dir)
    if messages.isEmpty():
        return totals.current(spark)
    files = stage_by_arrival(messages, f"{run}/archive") * REPLAY_DAYS_PER_BATCH
    failing = _FailOnce(batch_id=1)
    try:
        start_bounded_metrics(read_archive_stream(spark, f"{run}/archive", files), totals, f"{run}/checkpoint",
                              settings=settings, trigger=RUN_TO_END, between_writes=failing).awaitTermination()
    except StreamingQueryException:
        _await(start_bounded_metrics(read_archive_stream(spark, f"{run}/archive", files), totals, f"{run}/checkpoint",
                                     settings=settings, trigger=RUN_TO_END))
    return totals.current(spark)


def daily_province_metric_set(orders: DataFrame) -> DataFrame:
    """An example metric set: orders, successes and money per day and province."""
    return (orders.groupBy(F.substring("hour", 1, 8).alias("day"), "province_code")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_success").alias("successes"),
                 F.coalesce(F.sum(F.when(F.col("is_success"), F.col("fee"))), F.lit(0)).cast(MONEY_TYPE)
                 .alias("money")))


def custom_metrics(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs a user-supplied metric set (here: daily province totals) over the order stream."""
    run = new_run_dir(spark, "custom-metrics")
    archive = _stage(spark, base_dir, f"{run}/archive", settings, capped=False)
    schema = T.StructType([
        T.StructField("day", T.StringType()), T.StructField("province_code", T.IntegerType()),
        T.StructField("orders", T.LongType()), T.StructField("successes", T.LongType()),
        T.StructField("money", T.DecimalType(28, 2)),
    ])
    table = VersionedTable(f"{run}/out/metrics", schema, ["day", "province_code"]).create(spark)
    with _state_partitions(spark):
        _await(start_custom_metrics(_stream(spark, archive, settings, capped=False), daily_province_metric_set, table,
                                    f"{run}/checkpoints/custom", settings, RUN_TO_END))
    return table.current(spark)


def custom_export(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Calls a user-supplied export once per micro-batch with its changed counter rows.

    The example export appends each batch's rows to an export log; the result
    is one row per call: batch_id, the number of changed counter rows, and the
    all-time order total published by that batch.
    """
    run = new_run_dir(spark, "custom-export")
    log = VersionedTable(f"{run}/export-log", COUNTER_SCHEMA, ["key", "field"]).create(spark)
    _run_metrics(spark, base_dir, "custom-export-job", settings, capped=False,
                 export=lambda rows, batch_id: log.write(rows, batch_id))
    history = log.history(spark).where(F.col(BATCH_COLUMN) >= 0)
    return (history.groupBy(F.col(BATCH_COLUMN).alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("changed_rows"),
                 F.max(F.when(F.col("key") == f"{settings.key_prefix}orders", F.col("value").try_cast("bigint")))
                 .alias("orders_total")))
