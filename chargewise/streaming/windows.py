"""Event-time hourly metrics with a lateness bound, and user-defined metric sets.

The live job never drops a late record, so its state grows by one row per
hour and province for ever. Where bounded state matters more than very late
records, ``start_watermarked_hourly`` keeps tumbling one-hour windows on the
notification time with a watermark: Spark drops a window's state once the
watermark passes its end and discards records later than the bound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chargewise.functions.times import compact_timestamp
from chargewise.operators.metrics import MONEY_TYPE
from chargewise.operators.validate import ACCEPTED
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sinks.versioned import VersionedTable
from chargewise.streaming.metrics import classified_stream

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("hour", T.StringType()), T.StructField("orders", T.LongType()),
    T.StructField("money", T.DecimalType(28, 2)),
])


def accepted_stream(messages: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Accepted orders of a record stream, with the landing timestamp."""
    return classified_stream(messages, settings).where(F.col("disposition") == ACCEPTED)


def watermarked_hourly(orders: DataFrame, lateness: str) -> DataFrame:
    """Orders and money per one-hour event-time window, with a watermark.

    Orders whose notification time is not a valid time have no event time
    and no window.
    """
    timed = (orders.withColumn("notify_ts", compact_timestamp(F.col("notify_time")))
             .where(F.col("notify_ts").isNotNull())
             .withWatermark("notify_ts", lateness))
    return (timed.groupBy(F.window("notify_ts", "1 hour").alias("w"), "hour")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum(F.when(F.col("is_success"), F.col("fee"))), F.lit(0)).cast(MONEY_TYPE)
                 .alias("money"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "hour", "orders", "money"))


def start_watermarked_hourly(messages: DataFrame, table: VersionedTable, checkpoint: str,
                             lateness: str = "6 hours", settings: ChargeSettings = DEFAULT_SETTINGS,
                             trigger: dict | None = None) -> StreamingQuery:
    """Runs the windowed aggregate in update mode into a table keyed by window."""
    trigger = trigger or {"processingTime": settings.trigger_interval}
    windows = watermarked_hourly(accepted_stream(messages, settings), lateness)
    return (windows.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: table.write(df, batch_id))
            .trigger(**trigger).start())


def start_custom_metrics(messages: DataFrame, metric_set: Callable[[DataFrame], DataFrame],
                         table: VersionedTable, checkpoint: str,
                         settings: ChargeSettings = DEFAULT_SETTINGS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Runs a user-supplied metric set over the accepted order stream.

    ``metric_set`` is a ``DataFrame -> DataFrame`` function (an aggregation
    over the order columns) applied with ``DataFrame.transform``; its changed
    groups are upserted into ``table`` by the table's keys each micro-batch.
    """
    trigger = trigger or {"processingTime": settings.trigger_interval}
    metrics = accepted_stream(messages, settings).transform(metric_set)
    return (metrics.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: table.write(df, batch_id))
            .trigger(**trigger).start())
