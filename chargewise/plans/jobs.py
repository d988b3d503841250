"""Batch jobs that write: backfill, relational export and replay to a new target.

Each job takes its output folder as an argument. The registered query of the
same name runs it into a fresh folder under the session's checkpoint folder
and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.functions.keys import topic_partition_field
from chargewise.functions.times import MILLIS_PER_DAY, day_bucket
from chargewise.operators import metrics as metric_ops
from chargewise.operators import reports as report_ops
from chargewise.operators.counters import counter_snapshot_merge as counter_snapshot_merge_rows
from chargewise.operators.mending import MENDED, with_mended_orders
from chargewise.operators.positions import positions_at
from chargewise.operators.validate import (ACCEPTED, REJECT_REASONS, accepted_orders, classify,
                                           distinct_positions, parse_records)
from chargewise.plans import batch
from chargewise.session import new_run_dir
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sinks.counter_store import TableCounterStore
from chargewise.sinks.relational import latest_version, merge_by_key, read_table_or, replace_table
from chargewise.sources import tables
from chargewise.sources.dictionary import for_join, province_dictionary

POSITION = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class BackfillPaths:
    root: str

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def hourly_report(self) -> str:
        return f"{self.root}/hourly_report"

    @property
    def failure_report(self) -> str:
        return f"{self.root}/failure_report"


def stage_classified(messages: DataFrame, path: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Classify every distinct position once and write the narrow result.

    Only rejected records keep their payload text, so the written table is a
    small fraction of the input; every output of the backfill reads it
    instead of parsing the payloads again.
    """
    rows = classify(parse_records(messages, ["timestamp"]), settings)
    narrow = rows.select(
        *POSITION, "timestamp", "disposition", "result_code", "fee", "notify_time", "hour",
        "province_code", "request_id", "is_success",
        F.when(F.col("disposition").isin(REJECT_REASONS), F.col("value").cast("string")).alias("value_text"))
    distinct_positions(narrow).write.mode("errorifexists").parquet(path)
    return messages.sparkSession.read.parquet(path)


def charge_metrics_backfill_job(spark: SparkSession, messages: DataFrame, dictionary: DataFrame,
                                out: BackfillPaths, scratch: str,
                                settings: ChargeSettings = DEFAULT_SETTINGS) -> None:
    """Recompute every metric over landed records and write them as counter rows.

    Replaces earlier output: the counter table, the rejects table and the
    hourly and failure reports. Running it twice writes the same rows.
    """
    staged = stage_classified(messages, f"{scratch}/classified", settings)
    orders = staged.where(F.col("disposition") == ACCEPTED)
    counters = metric_ops.counter_rows(metric_ops.metrics_rollup(orders), settings)
    counters.write.mode("overwrite").parquet(out.counters)
    (staged.where(F.col("disposition").isin(REJECT_REASONS))
     .select(*POSITION, "timestamp", F.col("disposition").alias("reason"), "value_text")
     .write.mode("overwrite").parquet(out.rejects))
    report_ops.hourly_report(orders).write.mode("overwrite").parquet(out.hourly_report)
    report_ops.failure_report(orders, dictionary, settings).write.mode("overwrite").parquet(out.failure_report)


def charge_metrics_backfill(spark: SparkSession, base_dir: str,
                            settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Backfill over the landed table; returns the written counter rows."""
    run = new_run_dir(spark, "charge-metrics-backfill")
    out = BackfillPaths(f"{run}/out")
    dictionary = province_dictionary(tables.province_lines(spark, base_dir))
    charge_metrics_backfill_job(spark, batch.spreaded_messages(spark, base_dir), dictionary, out,
                                f"{run}/scratch", settings)
    return spark.read.parquet(out.counters)


def export_reports(spark: SparkSession, hourly: DataFrame, failures: DataFrame,
                   hourly_target: str, failure_target: str, seed_hourly: DataFrame,
                   staging: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> None:
    """Keyed merge of the hourly and failure reports into their target tables.

    The new rows are first written to a staging table (as a relational
    export stages rows before its MERGE), then merged by key. Written rows
    get the current time in ``updated_at``; rows the export does not touch
    keep theirs. Unknown province names are stored as the placeholder name,
    since relational targets often declare names NOT NULL.
    """
    now = F.current_timestamp()
    (hourly.select("hour", "orders", F.col("money").cast("decimal(28,2)").alias("money"), now.alias("updated_at"))
     .write.mode("errorifexists").parquet(f"{staging}/hourly"))
    (failures.select("hour", "province_code",
                     F.coalesce(F.col("province_name"), F.lit(settings.unknown_province_name)).alias("province_name"),
                     "failures", now.alias("updated_at"))
     .write.mode("errorifexists").parquet(f"{staging}/failures"))
    staged_hourly = spark.read.parquet(f"{staging}/hourly")
    staged_failures = spark.read.parquet(f"{staging}/failures")

    seed = seed_hourly.select("hour", "orders", F.col("money").cast("decimal(28,2)").alias("money"), "updated_at")
    current_hourly = read_table_or(spark, hourly_target, seed).select(*seed.columns)
    merged_hourly = merge_by_key(current_hourly, staged_hourly, ["hour"], ["orders", "money", "updated_at"],
                                 flag="written")
    replace_table(merged_hourly, hourly_target)

    current_failures = read_table_or(spark, failure_target, staged_failures.limit(0))
    merged_failures = merge_by_key(current_failures.select(*staged_failures.columns), staged_failures,
                                   ["hour", "province_code"], ["province_name", "failures", "updated_at"])
    replace_table(merged_failures, failure_target)


def relational_report_export(spark: SparkSession, base_dir: str,
                             settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Exports the reports over the existing relational report rows.

    The payloads are parsed once, into the few typed columns that both
    reports read. Exporting again leaves the same rows. Returns the hourly
    target with the ``written`` flag of the export.
    """
    run = new_run_dir(spark, "relational-report-export")
    batch.report_orders(spark, base_dir).write.parquet(f"{run}/orders")
    orders = spark.read.parquet(f"{run}/orders")
    dictionary = province_dictionary(tables.province_lines(spark, base_dir))
    hourly = report_ops.hourly_report(orders)
    failures = report_ops.failure_report(orders, dictionary, settings)
    store = tables.hourly_report_store(spark, base_dir)
    hourly_target, failure_target = f"{run}/hourly_report", f"{run}/failure_report"
    export_reports(spark, hourly, failures, hourly_target, failure_target, store, f"{run}/staging", settings)
    return (spark.read.parquet(latest_version(spark, hourly_target))
            .select("hour", "orders", "money", "written"))


def incremental_report_update_job(hourly_target: str, seed: DataFrame, orders: DataFrame,
                                  settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds the orders that arrived since each row of the hourly report table was written; returns the table.

    ``seed`` stands for the table before its first update. Only hours with new orders are written anew, by keyed
    merge; running it again with the same orders adds nothing.
    """
    spark = orders.sparkSession
    columns = ["orders", "money", "added_orders", "updated_at"]
    stored = read_table_or(spark, hourly_target, seed.select(
        "hour", "orders", F.col("money").cast(metric_ops.MONEY_TYPE).alias("money"),
        F.lit(0).cast("bigint").alias("added_orders"), "updated_at"))
    updates = report_ops.updated_hourly_report(stored, orders, settings)
    replace_table(merge_by_key(stored.withColumn("added_orders", F.lit(0).cast("bigint")), updates, ["hour"], columns),
                  hourly_target)
    return spark.read.parquet(latest_version(spark, hourly_target)).select("hour", *columns)


def incremental_report_update(spark: SparkSession, base_dir: str,
                              settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The stored hourly report with the orders that arrived since each of its rows was written."""
    orders = accepted_orders(batch.spreaded_messages(spark, base_dir), settings, carry=["timestamp"],
                             columns=["hour", "fee", "is_success"])
    target = f"{new_run_dir(spark, 'incremental-report-update')}/hourly_report"
    return incremental_report_update_job(target, tables.hourly_report_store(spark, base_dir), orders, settings)


def counter_snapshot_merge(spark: SparkSession, base_dir: str,
                           settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Continues the stored counters with the landed records and publishes the result.

    The merged rows are upserted into a counter store keyed by (key, field);
    returns the store's content.
    """
    store = TableCounterStore(f"{new_run_dir(spark, 'counter-snapshot-merge')}/counters").create(spark)
    store.publish(batch.counter_snapshot_merge(spark, base_dir), 0)
    return store.current(spark)


def restore_store(store: str, snapshot: DataFrame, messages: DataFrame, moment: dt.datetime,
                  settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sets a stored counter table back to a moment, and with it the read positions to go on from; returns the table.

    ``snapshot`` holds the counters from before the first of ``messages``. The past is what lies before the restart
    positions, so going on from them neither loses a record nor counts one twice. Counters and positions are one new
    version of the table, which takes the place of the old one when it is complete.
    """
    starts = positions_at(messages, moment)
    past = (messages.join(for_join(starts, settings.broadcast_max_rows), ["topic", "partition"])
            .where(F.col("offset") < F.col("start_offset")))
    orders = accepted_orders(past, settings, columns=metric_ops.METRIC_INPUT_COLUMNS)
    counters = counter_snapshot_merge_rows(snapshot.where(F.col("key") != settings.group_id),
                                           metric_ops.counter_rows(metric_ops.metrics_rollup(orders), settings), settings)
    positions = starts.select(F.lit(settings.group_id).alias("key"),
                              topic_partition_field(F.col("topic"), F.col("partition")).alias("field"),
                              F.col("start_offset").cast("string").alias("value"))
    replace_table(counters.unionByName(positions), store)
    return messages.sparkSession.read.parquet(latest_version(messages.sparkSession, store))


def point_in_time_restore(spark: SparkSession, base_dir: str, moment: dt.datetime | None = None,
                          settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The counter store and its read positions as of a moment, by default the start of 16 March 2026 in UTC."""
    moment = moment or dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    return restore_store(f"{new_run_dir(spark, 'point-in-time-restore')}/store", tables.counter_snapshot(spark, base_dir),
                         batch.spreaded_messages(spark, base_dir), moment, settings)


ORDER_TABLE_COLUMNS = "topic string, partition int, offset bigint, hour string, province_code int, fee decimal(18,2), " \
                      "is_success boolean, day string, arrival_day date"


def load_order_table(messages: DataFrame, table: str, rejects: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> None:
    """Adds the records of whole arrival days to a table of orders kept by notification day.

    Within a notification day, each arrival day has a folder of its own, which a run replaces. So a run can be repeated,
    runs can come in any order, and late orders join their day beside the rows that are there. Rejected records go to
    ``rejects``, by arrival day. ``messages`` must hold all records of the arrival days that it has any of.
    """
    rows = classify(parse_records(messages, ["timestamp"]), settings)
    narrow = rows.select(*POSITION, "timestamp", "disposition", "hour", "province_code", "fee", "is_success",
                         F.when(F.col("disposition").isin(REJECT_REASONS), F.col("value").cast("string")).alias("value_text"))
    arrival_day = F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / MILLIS_PER_DAY).cast("int"))
    staged = f"{new_run_dir(messages.sparkSession, 'order-table-load')}/classified"
    distinct_positions(narrow).withColumn("arrival_day", arrival_day).write.parquet(staged)
    staged_rows = messages.sparkSession.read.parquet(staged)

    def replace_folders(rows: DataFrame, folders: list[str], path: str) -> None:
        # Gathered by folder, so that a run doesn't leave a file per task in each; adaptive execution splits large ones.
        (rows.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*folders).parquet(path))

    orders = staged_rows.where(F.col("disposition") == ACCEPTED)
    replace_folders(orders.select(*POSITION, "hour", "province_code", "fee", "is_success",
                                  day_bucket(F.col("hour")).alias("day"), "arrival_day"), ["day", "arrival_day"], table)
    replace_folders(staged_rows.where(F.col("disposition").isin(REJECT_REASONS))
                    .select(*POSITION, "timestamp", F.col("disposition").alias("reason"), "value_text", "arrival_day"),
                    ["arrival_day"], rejects)


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    """The orders; a condition on ``day`` or ``arrival_day`` reads only the folders that it needs."""
    return (spark.read.schema(ORDER_TABLE_COLUMNS).parquet(table)
            .select(*POSITION, "day", "arrival_day", "hour", "province_code", "fee", "is_success"))


def order_table_load(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Loads the landed records into the order table in three runs, the second of them twice; returns the table."""
    run = new_run_dir(spark, "order-table")
    messages = batch.spreaded_messages(spark, base_dir)
    third = F.floor(F.unix_millis("timestamp") / MILLIS_PER_DAY) % 3
    for part in (2, 0, 0, 1):
        load_order_table(messages.where(third == part), f"{run}/orders", f"{run}/rejects", settings)
    return read_order_table(spark, f"{run}/orders")


def recover_quarantine(messages: DataFrame, hourly_target: str, quarantine: str,
                       settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Counts rejected notifications that can be mended; returns every rejected record and what became of it.

    The hourly report over accepted and recovered orders is merged into ``hourly_target``, and ``quarantine`` keeps the
    records that couldn't be mended. Both are computed from the records anew, so another run adds nothing.
    """
    spark = messages.sparkSession
    rows = with_mended_orders(classify(parse_records(messages, ["timestamp"]), settings))
    lost = F.col("disposition").isin(REJECT_REASONS) & ~F.col("recovered")
    staged = f"{new_run_dir(spark, 'quarantine-recovery')}/records"
    distinct_positions(rows.select(*POSITION, "timestamp", "disposition", "recovered", *MENDED,
                                   F.when(lost, F.col("value").cast("string")).alias("value_text"))).write.parquet(staged)
    records = spark.read.parquet(staged)
    report = report_ops.hourly_report(records.where((F.col("disposition") == ACCEPTED) | F.col("recovered")))
    columns = ["orders", "money"]
    replace_table(merge_by_key(read_table_or(spark, hourly_target, report.limit(0)), report, ["hour"], columns), hourly_target)
    reason = F.col("disposition").alias("reason")
    replace_table(records.where(lost).select(*POSITION, "timestamp", reason, "value_text"), quarantine)
    return records.where(F.col("disposition").isin(REJECT_REASONS)).select(*POSITION, reason, "recovered", *MENDED)


def quarantine_recovery(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rejected notifications, mended and counted where possible."""
    run = new_run_dir(spark, "quarantine-recovery-reports")
    return recover_quarantine(batch.spreaded_messages(spark, base_dir), f"{run}/hourly_report", f"{run}/quarantine", settings)


def resume_from_ledger_job(spark: SparkSession, base_dir: str, target: str,
                           settings: ChargeSettings = DEFAULT_SETTINGS) -> None:
    """Hourly report over the records the group has not processed, into a new target.

    The target must not exist: replayed totals never overwrite published ones.
    """
    remaining = batch.resumed_messages(spark, base_dir, settings)
    orders = accepted_orders(remaining, settings, columns=metric_ops.METRIC_INPUT_COLUMNS)
    report_ops.hourly_report(orders).write.mode("errorifexists").parquet(target)


def resume_from_ledger(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hourly report over the records after the consumer group's saved positions."""
    target = f"{new_run_dir(spark, 'resume-from-ledger')}/hourly_report"
    resume_from_ledger_job(spark, base_dir, target, settings)
    return spark.read.parquet(target)
