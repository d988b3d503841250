"""Order facts: realised fee, times, duration and province name per order,
and their summary per request hour and province name.

The request time is the 17-digit prefix of ``RequestId``; the duration of a
successful order is notification minus request time in milliseconds (kept
when negative), and zero for a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.times import compact_millis, request_millis
from chargewise.operators.metrics import MONEY_TYPE

FACT_COLUMNS = ["topic", "partition", "offset", "request_hour", "orders", "money",
                "province_name", "successes", "duration_ms"]
SUMMARY_COLUMNS = ["request_hour", "province_name", "orders", "money", "successes", "duration_ms"]


def with_realised_fee(orders: DataFrame) -> DataFrame:
    """Adds the fee on success and 0.00 on failure."""
    realised = F.when(F.col("is_success"), F.col("fee")).otherwise(F.lit(0).cast("decimal(18,2)"))
    return orders.withColumn("realised_fee", realised.cast("decimal(18,2)"))


def with_epoch_millis(orders: DataFrame) -> DataFrame:
    """Adds notify_ms and request_ms (strict compact times, UTC)."""
    return orders.select("*", compact_millis(F.col("notify_time")).alias("notify_ms"),
                         request_millis(F.col("request_id")).alias("request_ms"))


def with_duration(orders: DataFrame) -> DataFrame:
    """Adds duration_ms: request to notification on success, 0 on failure."""
    timed = orders if "notify_ms" in orders.columns else with_epoch_millis(orders)
    duration = (F.when(F.col("is_success"), F.col("notify_ms") - F.col("request_ms"))
                .otherwise(F.lit(0).cast("bigint")))
    return timed.withColumn("duration_ms", duration)


def request_hour() -> F.Column:
    """First ten characters of the request id, NULL when shorter or missing."""
    rid = F.col("request_id")
    return F.when(F.length(rid) >= 10, F.substring(rid, 1, 10))


def order_facts(named_orders: DataFrame) -> DataFrame:
    """One fact per order; expects orders already joined to province names."""
    facts = with_duration(with_realised_fee(named_orders))
    return facts.select(
        "topic", "partition", "offset",
        request_hour().alias("request_hour"),
        F.lit(1).cast("bigint").alias("orders"),
        F.col("realised_fee").alias("money"),
        "province_name",
        F.col("is_success").cast("bigint").alias("successes"),
        "duration_ms",
    )


def order_fact_summary(facts: DataFrame) -> DataFrame:
    """Sums per (request_hour, province_name); NULL keys form their own groups."""
    return (facts.groupBy("request_hour", "province_name")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.coalesce(F.sum("money"), F.lit(0)).cast(MONEY_TYPE).alias("money"),
                 F.sum("successes").cast("bigint").alias("successes"),
                 F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("duration_ms")))
