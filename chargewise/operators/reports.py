"""Reports over accepted orders.

Each report aggregates first and attaches province names afterwards, so the
name lookup joins a small aggregate rather than every order. Aggregates are
all partially computed on the map side (counts, sums, HyperLogLog and
quantile sketches), so a hot hour or province is merged from per-task
partials instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.functions.times import MILLIS_PER_HOUR, compact_millis, day_bucket, hour_start_millis
from chargewise.operators.enrich import with_province_name
from chargewise.operators.facts import with_duration
from chargewise.operators.metrics import MONEY_TYPE, failures_by_hour_province
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sources.dictionary import for_join

# Rank accuracy of the quantile sketches: 1/ACCURACY of the group's count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _money_of_successes():
    return F.coalesce(F.sum(F.when(F.col("is_success"), F.col("fee"))), F.lit(0)).cast(MONEY_TYPE)


def hourly_report(orders: DataFrame) -> DataFrame:
    """Orders per hour and money from its successes (0.00 when none), in one pass."""
    return (orders.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("orders"), _money_of_successes().alias("money")))


def resend_corrected_report(orders: DataFrame) -> DataFrame:
    """The hourly report next to its figures with each distinct payload counted once.

    Expects ``payload_id``, which is equal for orders whose payloads are equal byte for byte: a notification that the
    producer sent again. Such orders have the same hour, fee and outcome, so they collapse to one row with a count, partly in
    every task, before the hours are summed up.
    """
    once = F.when(F.col("is_success"), F.col("fee"))
    payloads = (orders.groupBy("hour", "payload_id", "fee", "is_success").agg(F.count(F.lit(1)).alias("copies")))

    def money(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)

    return (payloads.groupBy("hour")
            .agg(F.sum("copies").alias("orders"), F.count(F.lit(1)).alias("unique_orders"),
                 money(once * F.col("copies")).alias("money"), money(once).alias("unique_money")))


def failure_report(orders: DataFrame, dictionary: DataFrame,
                   settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Failures per hour and province with the province name (NULL when unlisted)."""
    failures = failures_by_hour_province(orders)
    return (with_province_name(failures, dictionary, settings)
            .select("hour", "province_code", "province_name", "failures"))


def province_success_rate(orders: DataFrame, dictionary: DataFrame,
                          settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Orders, successes, failures and success rate per hour and province."""
    counts = (orders.groupBy("hour", "province_code")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if(~F.col("is_success")).alias("failures"))
              .withColumn("successes", F.col("orders") - F.col("failures"))
              .withColumn("success_rate", F.col("successes").cast("double") / F.col("orders")))
    return (with_province_name(counts, dictionary, settings)
            .select("hour", "province_code", "province_name", "orders", "successes", "failures",
                    "success_rate"))


def daily_province_summary(orders: DataFrame) -> DataFrame:
    """Orders, successes and money per day (``yyyyMMdd`` prefix) and province."""
    return (orders.groupBy(day_bucket(F.col("hour")).alias("day"), "province_code")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_success").alias("successes"),
                 _money_of_successes().alias("money")))


def failure_code_breakdown(orders: DataFrame) -> DataFrame:
    """Failures per hour and result code exactly as received."""
    return (orders.where(~F.col("is_success")).groupBy("hour", "result_code")
            .agg(F.count(F.lit(1)).alias("failures")))


def cross_hour_orders(orders: DataFrame) -> DataFrame:
    """Per hour, orders with a request id and those requested in another hour."""
    rid = F.col("request_id")
    return (orders.where(F.length(rid) >= 10)
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.substring(rid, 1, 10) != F.col("hour")).alias("cross_hour")))


def unmapped_province_orders(orders: DataFrame, dictionary: DataFrame,
                             settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Orders and money per hour for province codes the dictionary lacks (0 included)."""
    per_code = (orders.groupBy("hour", "province_code")
                .agg(F.count(F.lit(1)).alias("orders"), _money_of_successes().alias("money")))
    known = for_join(dictionary.select("province_code"), settings.broadcast_max_rows)
    return per_code.join(known, "province_code", "left_anti").select(
        "hour", "province_code", "orders", "money")


def resent_requests(orders: DataFrame) -> DataFrame:
    """Request ids held by two or more accepted orders (distinct positions).

    Expects one row per position with its landing ``timestamp``.
    """
    return (orders.where(F.col("request_id").isNotNull())
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_success").alias("successes"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .where(F.col("orders") >= 2))


def hourly_distinct_requests(orders: DataFrame) -> DataFrame:
    """Exact orders and an estimated count of distinct request ids per hour."""
    return (orders.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("request_id", DISTINCT_RSD).alias("distinct_requests")))


def delivery_delay_quantiles(orders: DataFrame) -> DataFrame:
    """Per notification day, the median and 99th percentile of arrival delay.

    Expects the landing ``timestamp``; delay is arrival minus notification in
    milliseconds, over orders with a valid notification time.
    """
    timed = orders.withColumn("notify_ms", compact_millis(F.col("notify_time"))).where(F.col("notify_ms").isNotNull())
    delay = F.unix_millis("timestamp") - F.col("notify_ms")
    q = F.percentile_approx(delay, [0.5, 0.99], QUANTILE_ACCURACY)
    return (timed.groupBy(day_bucket(F.col("hour")).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("day", "orders", F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p99_ms")))


def duration_quantiles_by_province(orders: DataFrame, dictionary: DataFrame,
                                   settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per province, median and 95th percentile duration of successful orders."""
    timed = with_duration(orders.where(F.col("is_success"))).where(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95], QUANTILE_ACCURACY)
    per_code = (timed.groupBy("province_code")
                .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
                .select("province_code", "orders", F.col("q")[0].cast("bigint").alias("p50_ms"),
                        F.col("q")[1].cast("bigint").alias("p95_ms")))
    return (with_province_name(per_code, dictionary, settings)
            .select("province_code", "province_name", "orders", "p50_ms", "p95_ms"))


def late_orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders per hour and those that arrived at or after the hour ended.

    ``late_orders`` is NULL for an hour text that is not a valid UTC hour.
    Expects the landing ``timestamp``.
    """
    hour_end = hour_start_millis(F.col("hour")) + MILLIS_PER_HOUR
    late = F.when(hour_end.isNotNull(), (F.unix_millis("timestamp") >= hour_end).cast("bigint"))
    return (orders.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(late).cast("bigint").alias("late_orders")))


def hourly_report_drift(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Hours where the stored hourly report disagrees with a recomputation.

    One row per hour present on either side whose orders or money differ
    (a missing side counts as NULL; stored NULL money differs from any
    recomputed money). One aggregation by hour over the union of both sides.
    """
    both = (recomputed.select("hour", F.col("orders").alias("orders"), F.col("money").cast(MONEY_TYPE).alias("money"),
                              F.lit(True).alias("fresh"))
            .unionByName(stored.select("hour", "orders", F.col("money").cast(MONEY_TYPE).alias("money"),
                                       F.lit(False).alias("fresh"))))
    side = (both.groupBy("hour")
            .agg(F.max(F.when(F.col("fresh"), F.col("orders"))).alias("recomputed_orders"),
                 F.max(F.when(~F.col("fresh"), F.col("orders"))).alias("stored_orders"),
                 F.max(F.when(F.col("fresh"), F.col("money"))).alias("recomputed_money"),
                 F.max(F.when(~F.col("fresh"), F.col("money"))).alias("stored_money"),
                 F.max(F.col("fresh")).alias("in_recomputed"), F.max(~F.col("fresh")).alias("in_stored")))
    differs = (~F.col("in_recomputed") | ~F.col("in_stored")
               | ~F.col("recomputed_orders").eqNullSafe(F.col("stored_orders"))
               | ~F.col("recomputed_money").eqNullSafe(F.col("stored_money")))
    return side.where(differs).select("hour", "stored_orders", "recomputed_orders", "stored_money",
                                      "recomputed_money")


def updated_hourly_report(stored: DataFrame, orders: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The hours that got new orders since their stored row was written, with these added to it.

    An order is new if it arrived after its hour's ``updated_at``, or if its hour isn't stored. ``added_orders`` counts
    the new ones; ``updated_at`` becomes the latest arrival among them, so the same orders are never added again. Stored
    money that is NULL stays so, as its earlier part is unknown. Expects the landing ``timestamp``.
    """
    rows = stored.select("hour", F.col("orders").alias("stored_orders"), F.col("money").alias("stored_money"),
                         F.col("updated_at").alias("stored_at"))
    bounds = for_join(rows.select("hour", "stored_at"), settings.broadcast_max_rows)
    added = (orders.join(bounds, "hour", "left")
             .where(F.col("stored_at").isNull() | (F.col("timestamp") > F.col("stored_at")))
             .groupBy("hour").agg(F.count(F.lit(1)).alias("added_orders"), _money_of_successes().alias("added_money"),
                                  F.max("timestamp").alias("updated_at")))
    money = F.when(F.col("stored_at").isNull(), F.col("added_money")).otherwise(
        F.col("stored_money") + F.col("added_money"))
    return (added.join(rows, "hour", "left")
            .select("hour", (F.coalesce("stored_orders", F.lit(0)) + F.col("added_orders")).cast("bigint").alias("orders"),
                    money.cast(MONEY_TYPE).alias("money"), "added_orders", "updated_at"))
