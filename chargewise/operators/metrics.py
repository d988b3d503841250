"""The seven running metrics over accepted orders, and their counter-store form.

=====  ===============  ==========================================
grain  keys             metrics
=====  ===============  ==========================================
3      (all time)       orders, successes, money
1      hour             orders, money (hours with a success)
0      hour, province   orders, failures (groups with a failure)
=====  ===============  ==========================================

All three grains come from one ``rollup(hour, province_code)``: partial
aggregation on the map side keeps one row per group per task, so a hot
province or hour never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings

MONEY_TYPE = "decimal(28,2)"
ROLLUP_COLUMNS = ["grain", "hour", "province_code", "orders", "successes", "failures", "money"]


def _money(amount: Column) -> Column:
    """A money sum as DECIMAL(28,2), 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def _measures() -> list[Column]:
    success = F.col("is_success")
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(success).alias("successes"),
        F.count_if(~success).alias("failures"),
        _money(F.when(success, F.col("fee"))).alias("money"),
    ]


def total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("orders"))


def total_successes(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_if("is_success").alias("successes"))


def total_money(orders: DataFrame) -> DataFrame:
    return orders.agg(_money(F.when(F.col("is_success"), F.col("fee"))).alias("money"))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("hour").agg(F.count(F.lit(1)).alias("orders"))


def orders_by_hour_province(orders: DataFrame) -> DataFrame:
    return orders.groupBy("hour", "province_code").agg(F.count(F.lit(1)).alias("orders"))


def money_by_hour(orders: DataFrame) -> DataFrame:
    """Money per hour; an hour with only failures has no row."""
    return (orders.where(F.col("is_success")).groupBy("hour")
            .agg(F.sum("fee").cast(MONEY_TYPE).alias("money")))


def failures_by_hour_province(orders: DataFrame) -> DataFrame:
    """Failures per hour and province; a group with no failure has no row."""
    return (orders.where(~F.col("is_success")).groupBy("hour", "province_code")
            .agg(F.count(F.lit(1)).alias("failures")))


def metrics_rollup(orders: DataFrame) -> DataFrame:
    """All seven metrics in one result at the three grains.

    One ``rollup`` pass over the orders. The total row must exist even for
    empty input, so a zero seed is added to the (small) rollup output and
    the groups are summed once more; the input is never scanned twice.
    """
    rolled = (orders.rollup("hour", "province_code")
              .agg(F.grouping_id().cast("int").alias("grain"), *_measures())
              .select(*ROLLUP_COLUMNS))
    seed = orders.sparkSession.range(1).select(
        F.lit(3).alias("grain"), F.lit(None).cast("string").alias("hour"),
        F.lit(None).cast("int").alias("province_code"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("orders", "successes", "failures")],
        F.lit(0).cast(MONEY_TYPE).alias("money"))
    return (rolled.unionByName(seed)
            .groupBy("grain", "hour", "province_code")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("orders", "successes", "failures")],
                 F.sum("money").cast(MONEY_TYPE).alias("money"))
            .select(*ROLLUP_COLUMNS))


METRIC_INPUT_COLUMNS = ["hour", "province_code", "fee", "is_success"]


def counter_rows(rollup: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The rollup laid out as (key, field, value) rows of the counter store."""
    return rollup.select(counter_cells(settings))


def counter_cells(settings: ChargeSettings = DEFAULT_SETTINGS) -> Column:
    """The (key, field, value) rows that one row of the rollup turns into.

    Counts are plain integers and money has exactly two decimals; all-time
    keys have an empty field. Sparse keys follow the live job: money per hour
    only for hours with a success, failures only where there was one.
    """
    p = settings.key_prefix
    grain, hour = F.col("grain"), F.col("hour")
    code = F.col("province_code").cast("string")

    def row(cond: Column, key: Column, field: Column, value: Column) -> Column:
        return F.when(cond, F.struct(key.alias("key"), field.alias("field"),
                                     value.cast("string").alias("value")))

    cells = F.array(
        row(grain == 3, F.lit(f"{p}orders"), F.lit(""), F.col("orders")),
        row(grain == 3, F.lit(f"{p}succorder"), F.lit(""), F.col("successes")),
        row(grain == 3, F.lit(f"{p}money"), F.lit(""), F.col("money")),
        row(grain == 1, F.lit(f"{p}orderPH"), hour, F.col("orders")),
        row((grain == 1) & (F.col("successes") > 0), F.lit(f"{p}moneyPH"), hour, F.col("money")),
        row(grain == 0, F.concat(F.lit(f"{p}orderP"), hour), code, F.col("orders")),
        row((grain == 0) & (F.col("failures") > 0), F.concat(F.lit(f"{p}failorderP"), hour), code,
            F.col("failures")),
    )
    return F.inline(F.filter(cells, lambda c: c.isNotNull()))
