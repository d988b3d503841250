"""The live metrics job: running totals, counter publishing and the offset ledger.

One streaming aggregation keeps everything the job publishes. Each record
adds a *ledger cell* keyed by its topic partition (the exclusive end offset
read so far); each accepted order also adds one *metric cell* per grain
(hour and province, hour, all time). Because both live in the same
aggregation, every micro-batch hands ``foreachBatch`` the changed metrics
and the new end offsets together, and the handler can publish the counters
first and save the read positions after them, as the live job must.

State holds one row per (hour, province) plus one per hour and one per topic
partition; nothing expires, so late records always update their own hour.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chargewise.functions.keys import topic_partition_field
from chargewise.functions.times import MILLIS_PER_HOUR, hour_start_millis
from chargewise.operators.counters import counter_snapshot_merge, stored_failures, stored_hourly_report
from chargewise.operators.metrics import MONEY_TYPE, ROLLUP_COLUMNS, counter_cells, counter_rows
from chargewise.operators.validate import ACCEPTED, REJECT_REASONS, classify, parse_records
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sinks.counter_store import CounterStore, TableCounterStore
from chargewise.sinks.relational import ReportTables
from chargewise.sinks.versioned import BATCH_COLUMN, BEFORE_FIRST_BATCH, VersionedTable
from chargewise.sources.dictionary import for_join

LEDGER_GRAIN = -1

CHANGE_SCHEMA = T.StructType([
    T.StructField("grain", T.IntegerType()), T.StructField("hour", T.StringType()),
    T.StructField("province_code", T.IntegerType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("orders", T.LongType()),
    T.StructField("successes", T.LongType()), T.StructField("failures", T.LongType()),
    T.StructField("money", T.DecimalType(28, 2)), T.StructField("late_orders", T.LongType()),
    T.StructField("until_offset", T.LongType()),
])
CHANGE_KEYS = ["grain", "hour", "province_code", "topic", "partition"]
LEDGER_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("field", T.StringType()),
    T.StructField("until_offset", T.LongType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("hour", T.StringType()),
    T.StructField("province_code", T.IntegerType()), T.StructField("province_name", T.StringType()),
    T.StructField("orders", T.LongType()), T.StructField("money", T.DecimalType(28, 2)),
    T.StructField("failures", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("value_text", T.StringType()),
])


@dataclass
class MetricsOutputs:
    """Where the job publishes, and the views read back from it.

    Per micro-batch the job writes, in order: the counters (the published
    store), the exported hourly and failure report rows (when report export
    is on), and last the batch's changed groups, which include the ledger
    cells holding the end offsets read. The rollup, the hourly report and the
    ledger are views over the changed groups: the latest emitted row of each
    group.
    """

    root: str
    group_id: str = DEFAULT_SETTINGS.group_id
    settings: ChargeSettings = DEFAULT_SETTINGS
    counters: TableCounterStore = field(init=False)
    changes: VersionedTable = field(init=False)
    reports: VersionedTable = field(init=False)

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.counters = TableCounterStore(f"{r}/counters")
        self.changes = VersionedTable(f"{r}/changes", CHANGE_SCHEMA, CHANGE_KEYS)
        self.reports = VersionedTable(f"{r}/reports", REPORT_SCHEMA, ["report", "hour", "province_code"])

    @property
    def rejects_path(self) -> str:
        return f"{self.root.rstrip('/')}/rejects"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def create(self, spark: SparkSession, stored: DataFrame | None = None) -> MetricsOutputs:
        """Make the outputs exist; the counters go on from those in ``stored``, or from zero.

        The totals are there from the start, also if no record ever comes.
        """
        nothing = spark.createDataFrame([(3, 0, 0, 0)], "grain int, orders bigint, successes bigint, failures bigint")
        nothing = nothing.select(*[(F.col(f.name) if f.name in nothing.columns else F.lit(None)).cast(f.dataType)
                                   .alias(f.name) for f in CHANGE_SCHEMA])
        zeros = counter_rows(rollup_rows(nothing), self.settings)
        self.counters.create(spark, zeros if stored is None else counter_snapshot_merge(stored, zeros, self.settings))
        self.changes.create(spark, nothing)
        return self

    def continue_from(self, spark: SparkSession, earlier: MetricsOutputs) -> MetricsOutputs:
        """Start these outputs with the counters and positions that an earlier stream left.

        Counters and positions both come from the earlier stream's changed
        groups, which are written together, so they belong to the same records
        even if that stream died between publishing and saving. A batch
        whose groups were not written to the end counts as not saved.
        """
        saved = earlier.changes.current(spark, earlier.changes.complete_batches(spark))
        counters = counter_snapshot_merge(earlier.base_counters(spark), counter_rows(rollup_rows(saved), self.settings),
                                          self.settings)
        self.counters.table.write(counters, BEFORE_FIRST_BATCH)
        self.changes.write(saved.where(F.col("grain") == LEDGER_GRAIN), BEFORE_FIRST_BATCH)
        return self

    def compact(self, spark: SparkSession, before: int) -> None:
        """Gather the folders of batches before ``before``, which must not run again."""
        for table in (self.counters.table, self.reports, self.changes):
            table.compact(spark, before)

    def base_counters(self, spark: SparkSession) -> DataFrame:
        """The counters that this stream started with: zeros, or those that it continues."""
        return (self.counters.table.history(spark).where(F.col(BATCH_COLUMN) == BEFORE_FIRST_BATCH)
                .select("key", "field", "value"))

    def exported_hourly(self, spark: SparkSession) -> DataFrame:
        """The hourly report as exported batch by batch."""
        return (self.reports.current(spark).where(F.col("report") == "hourly")
                .select("hour", "orders", "money"))

    def exported_failures(self, spark: SparkSession) -> DataFrame:
        """The failure report as exported batch by batch."""
        return (self.reports.current(spark).where(F.col("report") == "failure")
                .select("hour", "province_code", "province_name", "failures"))

    def rollup(self, spark: SparkSession) -> DataFrame:
        return rollup_rows(self.changes.current(spark))

    def hourly(self, spark: SparkSession) -> DataFrame:
        """Hourly orders, money (0.00 without a success) and late orders."""
        return (self.changes.current(spark).where(F.col("grain") == 1)
                .select("hour", "orders", F.coalesce(F.col("money"), F.lit(0)).cast(MONEY_TYPE).alias("money"),
                        "late_orders"))

    def failure_report(self, spark: SparkSession, dictionary: DataFrame) -> DataFrame:
        return (self.rollup(spark).where((F.col("grain") == 0) & (F.col("failures") > 0))
                .join(dictionary, "province_code", "left")
                .select("hour", "province_code", "province_name", "failures"))

    def current_ledger(self, spark: SparkSession) -> DataFrame:
        """Latest saved end offset per topic partition (never moves backwards)."""
        return ledger_rows(self.changes.current(spark), self.group_id)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(REJECT_SCHEMA).parquet(self.rejects_path)


def classified_stream(messages: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every streamed record with its disposition and typed order fields."""
    return classify(parse_records(messages, ["timestamp"]), settings)


def _cell(grain: int, hour: Column | None, code: Column | None, topic: Column | None,
          partition: Column | None, orders: Column, successes: Column, failures: Column,
          money: Column | None, late: Column | None, end_offset: Column | None) -> Column:
    def typed(c: Column | None, t: str) -> Column:
        return (c if c is not None else F.lit(None)).cast(t)

    return F.struct(
        F.lit(grain).alias("grain"), typed(hour, "string").alias("hour"),
        typed(code, "int").alias("province_code"), typed(topic, "string").alias("topic"),
        typed(partition, "int").alias("partition"), orders.cast("bigint").alias("orders"),
        successes.cast("bigint").alias("successes"), failures.cast("bigint").alias("failures"),
        typed(money, "decimal(18,2)").alias("money"), typed(late, "bigint").alias("late"),
        typed(end_offset, "bigint").alias("end_offset"))


def metric_cells(records: DataFrame) -> DataFrame:
    """One row per (record, grain): three metric cells per order, one ledger cell per record."""
    ok = F.col("disposition") == ACCEPTED
    success = F.col("is_success")
    one = F.lit(1)
    s, f = success.cast("int"), (~success).cast("int")
    money = F.when(success, F.col("fee"))
    hour_end = hour_start_millis(F.col("hour")) + MILLIS_PER_HOUR
    late = F.when(hour_end.isNotNull(), (F.unix_millis("timestamp") >= hour_end).cast("int"))
    zero = F.lit(0)
    cells = F.array(
        F.when(ok, _cell(0, F.col("hour"), F.col("province_code"), None, None, one, s, f, money, None, None)),
        F.when(ok, _cell(1, F.col("hour"), None, None, None, one, s, f, money, late, None)),
        # Every record adds to the totals, so these exist, as zeros, before the first order.
        _cell(3, None, None, None, None, ok.cast("int"), F.when(ok, s).otherwise(0), F.when(ok, f).otherwise(0),
              F.when(ok, money), None, None),
        _cell(LEDGER_GRAIN, None, None, F.col("topic"), F.col("partition"), zero, zero, zero, None, None,
              F.col("offset") + 1),
    )
    return records.select(F.inline(F.filter(cells, lambda c: c.isNotNull())))


def running_totals(records: DataFrame) -> DataFrame:
    """The streaming aggregation over metric and ledger cells."""
    return (metric_cells(records)
            .groupBy("grain", "hour", "province_code", "topic", "partition")
            .agg(F.sum("orders").alias("orders"), F.sum("successes").alias("successes"),
                 F.sum("failures").alias("failures"), F.sum("money").alias("money"),
                 F.sum("late").alias("late_orders"), F.max("end_offset").alias("until_offset")))


def rollup_columns() -> list[Column]:
    """The columns of ``metrics_rollup``, over changed groups."""
    money = F.coalesce(F.col("money"), F.lit(0)).cast(MONEY_TYPE).alias("money")
    return [money if name == "money" else F.col(name) for name in ROLLUP_COLUMNS]


def rollup_rows(changed: DataFrame) -> DataFrame:
    """Changed metric groups in the shape of ``metrics_rollup``."""
    return changed.where("grain >= 0").select(*rollup_columns())


def ledger_rows(changed: DataFrame, group_id: str) -> DataFrame:
    return (changed.where(F.col("grain") == LEDGER_GRAIN)
            .select(F.lit(group_id).alias("group_id"), "topic", "partition",
                    topic_partition_field(F.col("topic"), F.col("partition")).alias("field"),
                    "until_offset"))


def counters_of_changed_groups(base: DataFrame, changed: DataFrame,
                               settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A batch's counters, continued from ``base``, with all counters of the groups that changed.

    A group may have a counter only in ``base``, such as an hour's money when its new orders all failed. It
    belongs to what the reports say about the group, so it comes along unchanged.
    """
    p, key = settings.key_prefix, F.col("key")
    sibling = (F.when(key == f"{p}orderPH", F.lit(f"{p}moneyPH"))
               .when(key.startswith(f"{p}orderP"), F.concat(F.lit(f"{p}failorderP"), key.substr(len(p) + 7, 1 << 20))))
    wanted = changed.select(F.explode(F.array_compact(F.array(key, sibling))).alias("key"), "field").distinct()
    return counter_snapshot_merge(base.join(wanted, ["key", "field"], "left_semi"), changed, settings)


def report_rows(counters: DataFrame, names: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hourly and failure report over counters, in one table shape."""
    hourly = stored_hourly_report(counters, settings).select(
        F.lit("hourly").alias("report"), "hour", F.lit(None).cast("int").alias("province_code"),
        F.lit(None).cast("string").alias("province_name"), "orders", "money",
        F.lit(None).cast("bigint").alias("failures"))
    failures = (stored_failures(counters, settings).join(names, "province_code", "left")
                .select(F.lit("failure").alias("report"), "hour", "province_code", "province_name",
                        F.lit(None).cast("bigint").alias("orders"),
                        F.lit(None).cast(MONEY_TYPE).alias("money"), "failures"))
    return hourly.unionByName(failures)


@dataclass
class MetricsBatchHandler:
    """Publishes one micro-batch of changed groups: counters first, positions after.

    ``report_names`` (a province dictionary already sized for the join) turns
    on the per-batch export of the hourly and failure reports;
    ``counter_store`` is an extra store to publish to (for example a
    key-value server); ``export`` receives each batch's counter rows;
    ``report_tables`` are database tables that the changed report rows are merged into.
    """

    outputs: MetricsOutputs
    settings: ChargeSettings = DEFAULT_SETTINGS
    counter_store: CounterStore | None = None
    export: Callable[[DataFrame, int], None] | None = None
    after_publish: Callable[[int], None] | None = None
    report_names: DataFrame | None = None
    # Counters from before the stream's first record, which its totals continue.
    base: DataFrame | None = None
    # Gather the outputs' folders after so many batches; None keeps a folder per batch.
    compact_every: int | None = None
    report_tables: ReportTables | None = None

    def __post_init__(self):
        # Made once: building these expressions takes longer than a small batch's work on them.
        self.rollup_columns, self.counter_cells = rollup_columns(), counter_cells(self.settings)
        self.change_columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA]

    def write_reports(self, counters: DataFrame, batch_id: int) -> None:
        """Merge the report rows over ``counters`` into the report tables."""
        self.outputs.reports.write(report_rows(counters, self.report_names, self.settings), batch_id)
        if self.report_tables is not None:
            written = counters.sparkSession.read.schema(REPORT_SCHEMA).parquet(self.outputs.reports.folder(batch_id))
            self.report_tables.merge(written.where("report = 'hourly'"), written.where("report = 'failure'"))

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        if self.compact_every and batch_id % self.compact_every == 0:
            # Batches before this one are committed, so none of them runs again.
            self.outputs.compact(changed.sparkSession, batch_id)
        changed = changed.persist()
        try:
            counters = changed.where("grain >= 0").select(*self.rollup_columns).select(self.counter_cells)
            if self.base is not None:
                counters = counters_of_changed_groups(self.base, counters, self.settings)
            self.outputs.counters.publish(counters, batch_id)
            if self.counter_store is not None:
                self.counter_store.publish(counters, batch_id)
            if self.export is not None:
                self.export(counters, batch_id)
            if self.report_names is not None:
                self.write_reports(counters, batch_id)
            if self.after_publish is not None:
                self.after_publish(batch_id)
            self.outputs.changes.write(changed.select(*self.change_columns), batch_id)
        finally:
            changed.unpersist()


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


def start_metrics_stream(messages: DataFrame, outputs: MetricsOutputs,
                         settings: ChargeSettings = DEFAULT_SETTINGS, trigger: dict | None = None,
                         counter_store: CounterStore | None = None,
                         export: Callable[[DataFrame, int], None] | None = None,
                         after_publish: Callable[[int], None] | None = None,
                         report_dictionary: DataFrame | None = None,
                         name: str = "metrics", compact_every: int | None = None,
                         report_tables: ReportTables | None = None) -> StreamingQuery:
    """Starts the metrics query over a stream of topic records.

    With ``report_dictionary`` the hourly and failure reports are exported
    every micro-batch, after those over the counters that the outputs start with;
    the dictionary is sized for the join once, here. The published counters continue the ones that the outputs hold;
    ``compact_every`` bounds the folders of the outputs in a job that runs for long.
    """
    trigger = trigger or {"processingTime": settings.trigger_interval}
    names = (for_join(report_dictionary, settings.broadcast_max_rows)
             if report_dictionary is not None else None)
    spark = messages.sparkSession
    base = outputs.base_counters(spark).where(F.col("value").try_cast("double") != 0)
    handler = MetricsBatchHandler(outputs, settings, counter_store, export, after_publish, names,
                                  None if base.isEmpty() else base, compact_every, report_tables)
    if names is not None and BEFORE_FIRST_BATCH not in outputs.reports.complete_batches(spark):
        handler.write_reports(outputs.base_counters(spark), BEFORE_FIRST_BATCH)
    totals = running_totals(classified_stream(messages, settings))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", outputs.checkpoint(name))
              .foreachBatch(handler))
    return _trigger(writer, trigger).start()


def start_rejects_stream(messages: DataFrame, outputs: MetricsOutputs,
                         settings: ChargeSettings = DEFAULT_SETTINGS, trigger: dict | None = None,
                         name: str = "rejects") -> StreamingQuery:
    """Quarantines records that cannot be processed; they never stop the metrics."""
    trigger = trigger or {"processingTime": settings.trigger_interval}
    rejects = (classified_stream(messages, settings)
               .where(F.col("disposition").isin(REJECT_REASONS))
               .select("topic", "partition", "offset", "timestamp", F.col("disposition").alias("reason"),
                       F.col("value").cast("string").alias("value_text")))
    writer = (rejects.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", outputs.checkpoint(name))
              .option("path", outputs.rejects_path))
    return _trigger(writer, trigger).start()
