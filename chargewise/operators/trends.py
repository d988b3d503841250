"""Where and when top-ups fail: rates against the day before, gateways, and outages.

Orders are first reduced to one row per group and hour, or per gateway and millisecond, with partial aggregation
in every task. The windows then run over these small tables, cut into pieces where one gateway may hold much
of the traffic, so that no task has to take a busy group whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.times import MILLIS_PER_HOUR, compact_millis, hour_start_millis
from chargewise.operators.enrich import with_province_name
from chargewise.operators.metrics import MONEY_TYPE
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings

# A gateway's orders are put in order piece by piece; each covers so much time.
OUTAGE_PIECE_MILLIS = 600_000


def province_failure_trend(orders: DataFrame, dictionary: DataFrame, hours: int = 24,
                           settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Failure rate per hour and province, next to that of the province's ``hours`` clock hours before.

    The window is a range over clock hours, so an hour without orders takes up its place in it. Hours that are not
    valid calendar hours (``yyyyMMddHH``) have no place on the clock and are left out.
    """
    counts = (orders.groupBy("hour", "province_code")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if(~F.col("is_success")).alias("failures"))
              .withColumn("clock", (hour_start_millis(F.col("hour")) / MILLIS_PER_HOUR).cast("bigint"))
              .where(F.col("clock").isNotNull()))
    before = Window.partitionBy("province_code").orderBy("clock").rangeBetween(-hours, -1)

    def prior(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0)).cast("bigint").alias(f"prior_{column}")

    def rate(failures: str, of: str) -> Column:
        return F.when(F.col(of) > 0, F.col(failures).cast("double") / F.col(of))

    trend = counts.select("hour", "province_code", "orders", "failures", prior("orders"), prior("failures"))
    return (with_province_name(trend, dictionary, settings)
            .select("hour", "province_code", "province_name", "orders", "failures",
                    rate("failures", "orders").alias("failure_rate"), "prior_orders", "prior_failures",
                    rate("prior_failures", "prior_orders").alias("prior_failure_rate")))


def gateway_failure_breakdown(orders: DataFrame) -> DataFrame:
    """Failed and all orders per hour and gateway, for those with a failure; no gateway is a group of its own."""
    return (orders.groupBy("hour", "gateway")
            .agg(F.count_if(~F.col("is_success")).alias("failures"), F.count(F.lit(1)).alias("orders"))
            .where(F.col("failures") > 0))


def gateway_outages(orders: DataFrame, least: int = 3, piece_millis: int = OUTAGE_PIECE_MILLIS) -> DataFrame:
    """Unbroken runs of at least ``least`` failed orders of a gateway, by notification time.

    Orders without a gateway or a valid notification time take no part; at equal times successes come first. What sets
    one run apart from the next is the success between them. So each failure looks for the successes around it: first
    within its piece of time, then in a summary of the pieces before and after.
    """
    moments = (orders.select("gateway", "is_success", "fee", compact_millis(F.col("notify_time")).alias("ms"))
               .where(F.col("gateway").isNotNull() & F.col("ms").isNotNull())
               .groupBy("gateway", "ms")
               .agg(F.max(F.when(F.col("is_success"), F.col("ms"))).alias("success"),
                    F.count_if(~F.col("is_success")).alias("failures"),
                    F.sum(F.when(~F.col("is_success"), F.col("fee"))).alias("failed_money"))
               .withColumn("piece", F.floor(F.col("ms") / piece_millis)))

    def around(keys: list[str], order: str, earlier: Column, up_to: int, later: Column) -> tuple[Column, Column]:
        """The last success up to a row, and the first one after it."""
        window = Window.partitionBy(*keys).orderBy(order)
        return (F.max(earlier).over(window.rowsBetween(Window.unboundedPreceding, up_to)),
                F.min(later).over(window.rowsBetween(1, Window.unboundedFollowing)))

    last, following = around(["gateway", "piece"], "ms", F.col("success"), 0, F.col("success"))
    inside = moments.select("*", last.alias("last"), following.alias("next")).where(F.col("failures") > 0)
    pieces = moments.groupBy("gateway", "piece").agg(F.min("success").alias("first_success"),
                                                     F.max("success").alias("last_success"))
    last, following = around(["gateway"], "piece", F.col("last_success"), -1, F.col("first_success"))
    outside = pieces.select("gateway", "piece", last.alias("last_before"), following.alias("next_after"))
    return (inside.join(outside, ["gateway", "piece"])
            .groupBy("gateway", F.coalesce("last", "last_before").alias("last"),
                     F.coalesce("next", "next_after").alias("resumed_ms"))
            .agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.sum("failures").alias("failures"),
                 F.sum("failed_money").cast(MONEY_TYPE).alias("failed_money"))
            .where(F.col("failures") >= least)
            .select("gateway", "first_ms", "last_ms", "resumed_ms", "failures", "failed_money"))
