"""Totals per hour and province for a job that runs for years: only open hours are held as state.

An hour closes some time after it has ended. Each micro-batch adds its orders to the totals of the open hours, then
moves the hours that have closed to a lasting table. Orders that come later still go the same way: their hour is closed
already, so they are added to its stored totals at once. Nothing is dropped for being late.

Both tables keep absolute totals under the number of the micro-batch that wrote them, computed from what
earlier batches left. A batch that is repeated after a failure, wherever it stopped, therefore writes the same rows
again. The clock that closes hours is the latest arrival so far. It decides where a total is kept, never what it is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chargewise.functions.times import MILLIS_PER_HOUR, hour_start_millis
from chargewise.operators.metrics import MONEY_TYPE
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sinks.versioned import VersionedTable
from chargewise.streaming.windows import accepted_stream

KEYS = ["hour", "province_code"]
COUNTS = ["orders", "successes", "failures", "late_orders"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("hour", T.StringType()), T.StructField("province_code", T.IntegerType()),
    T.StructField("orders", T.LongType()), T.StructField("successes", T.LongType()),
    T.StructField("failures", T.LongType()), T.StructField("money", T.DecimalType(28, 2)),
    T.StructField("late_orders", T.LongType()),
])
# The latest arrival so far, on every row of the open totals; a row without an hour keeps it when none is open.
OPEN_SCHEMA = T.StructType([*TOTALS_SCHEMA, T.StructField("clock", T.LongType())])


def closing_millis(hour: Column, grace_hours: int) -> Column:
    """When an hour closes, in epoch milliseconds; NULL for text that isn't an hour, which is closed from the start."""
    return hour_start_millis(hour) + (1 + grace_hours) * MILLIS_PER_HOUR


def batch_totals(orders: DataFrame, grace_hours: int) -> DataFrame:
    """Totals per hour and province, with the orders that arrived after their hour had closed and the last arrival."""
    success, arrived = F.col("is_success"), F.unix_millis("timestamp")
    late = F.coalesce(arrived >= closing_millis(F.col("hour"), grace_hours), F.lit(True))
    return (orders.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(success).alias("successes"),
                 F.count_if(~success).alias("failures"),
                 F.coalesce(F.sum(F.when(success, F.col("fee"))), F.lit(0)).cast(MONEY_TYPE).alias("money"),
                 F.count_if(late).alias("late_orders"), F.max(arrived).alias("clock")))


def _added_up(one: DataFrame, other: DataFrame, *more: Column) -> DataFrame:
    return (one.unionByName(other).groupBy(*KEYS)
            .agg(*(F.sum(c).alias(c) for c in COUNTS), F.sum("money").cast(MONEY_TYPE).alias("money"), *more))


@dataclass
class BoundedTotals:
    """The totals of open hours, which are the job's state, and those of closed hours."""

    root: str
    open: VersionedTable = field(init=False)
    closed: VersionedTable = field(init=False)

    def __post_init__(self):
        root = self.root.rstrip("/")
        self.open = VersionedTable(f"{root}/open", OPEN_SCHEMA, KEYS)
        self.closed = VersionedTable(f"{root}/closed", TOTALS_SCHEMA, KEYS)

    def create(self, spark: SparkSession) -> BoundedTotals:
        self.closed.create(spark)
        self.open.create(spark, spark.createDataFrame([(None, None, 0, 0, 0, None, 0, None)], OPEN_SCHEMA))
        return self

    def open_totals(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The state that the last complete batch (before the given one) left."""
        last = max(b for b in self.open.complete_batches(spark) if before is None or b < before)
        return spark.read.schema(OPEN_SCHEMA).parquet(self.open.folder(last))

    def current(self, spark: SparkSession) -> DataFrame:
        """Totals of all hours, open and closed."""
        still_open = self.open_totals(spark).where("hour is not null").drop("clock")
        return _added_up(still_open, self.closed.current(spark)).select(*TOTALS_SCHEMA.fieldNames())


def start_bounded_metrics(messages: DataFrame, totals: BoundedTotals, checkpoint: str, grace_hours: int = 24,
                          settings: ChargeSettings = DEFAULT_SETTINGS, trigger: dict | None = None,
                          between_writes: Callable[[int], None] | None = None) -> StreamingQuery:
    """Keeps the totals of a stream of topic records; hours close ``grace_hours`` after they end.

    ``between_writes`` is called in every batch once the closed hours are stored, before the open ones are.
    """
    def add(orders: DataFrame, batch_id: int) -> None:
        spark = orders.sparkSession
        if batch_id and batch_id % settings.compact_every == 0:
            totals.closed.compact(spark, batch_id)
        merged = _added_up(totals.open_totals(spark, batch_id), batch_totals(orders, grace_hours),
                           F.max("clock").alias("clock")).persist()
        try:
            clock = merged.agg(F.max("clock")).first()[0]
            has_closed = F.col("hour").isNotNull() & F.coalesce(
                closing_millis(F.col("hour"), grace_hours) <= F.lit(clock), F.lit(True))
            leaving = merged.where(has_closed).drop("clock")
            earlier = [b for b in totals.closed.complete_batches(spark) if b < batch_id]
            stored = totals.closed.current(spark, earlier).join(leaving.select(*KEYS), KEYS, "left_semi")
            totals.closed.write(_added_up(stored, leaving), batch_id)
            if between_writes is not None:
                between_writes(batch_id)
            totals.open.write(merged.where(~has_closed).withColumn("clock", F.lit(clock).cast("bigint")), batch_id)
            # A batch may be repeated, and then needs the state that the one before it left.
            totals.open.forget(spark, batch_id - 1)
        finally:
            merged.unpersist()

    return (accepted_stream(messages, settings).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(add).trigger(**(trigger or {"processingTime": settings.trigger_interval})).start())
