"""Reading, checking and continuing the published counter store.

The store holds ``(key, field, value)`` rows: all-time keys with an empty
field, the hourly series keyed by hour, and one key per hour keyed by
province. Values are text; money may carry floating-point noise such as
``4250.000000001`` and is read as an exact decimal and rounded half up to
cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.functions.text import number_text, strict_bigint, strict_int
from chargewise.operators.enrich import with_province_name
from chargewise.operators.metrics import MONEY_TYPE
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings


def _cents(value: Column) -> Column:
    return F.round(number_text(value), 2)


def distinct_counters(snapshot: DataFrame) -> DataFrame:
    """One row per (key, field); stored copies of a counter collapse."""
    return snapshot.groupBy("key", "field").agg(F.any_value("value").alias("value"))


def counter_readback(snapshot: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The stored hourly order and money series as (series, hour, value)."""
    p = settings.key_prefix
    series = (F.when(F.col("key") == f"{p}orderPH", F.lit("orders"))
              .when(F.col("key") == f"{p}moneyPH", F.lit("money")))
    return (distinct_counters(snapshot.where(F.col("key").isin(f"{p}orderPH", f"{p}moneyPH")))
            .select(series.alias("series"), F.col("field").alias("hour"),
                    F.col("value").try_cast("double").alias("value")))


def stored_hourly_report(snapshot: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hourly orders and money from the stored series, aligned by hour.

    One aggregation over both series instead of a join; hours only in the
    money series are dropped and missing money is 0.00.
    """
    p = settings.key_prefix
    is_orders = F.col("key") == f"{p}orderPH"
    is_money = F.col("key") == f"{p}moneyPH"
    return (snapshot.where(is_orders | is_money)
            .groupBy(F.col("field").alias("hour"))
            .agg(F.max(is_orders).alias("has_orders"),
                 F.max(F.when(is_orders, strict_bigint(F.col("value")))).alias("orders"),
                 F.max(F.when(is_money, _cents(F.col("value")))).alias("money"))
            .where(F.col("has_orders"))
            .select("hour", "orders", F.coalesce(F.col("money"), F.lit(0)).cast(MONEY_TYPE).alias("money")))


def stored_failures(snapshot: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Failures per hour and province code from the stored per-hour failure keys."""
    prefix = f"{settings.key_prefix}failorderP"
    return (distinct_counters(snapshot.where(F.col("key").startswith(prefix)))
            .select(F.substring(F.col("key"), len(prefix) + 1, 1 << 20).alias("hour"),
                    strict_int(F.col("field")).alias("province_code"),
                    strict_bigint(F.col("value")).alias("failures")))


def stored_failure_report(snapshot: DataFrame, dictionary: DataFrame,
                          settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The stored failures with province names."""
    return (with_province_name(stored_failures(snapshot, settings), dictionary, settings)
            .select("hour", "province_code", "province_name", "failures"))


def counter_invariants(snapshot: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Checks that the stored counters agree across the three grains.

    One global aggregate computes every side; absent keys count 0. Money is
    compared after rounding each value to cents, allowing 0.01 per hour.
    """
    p = settings.key_prefix
    key = F.col("key")
    num = number_text(F.col("value"))
    is_hour_province = key.startswith(f"{p}orderP") & (key != f"{p}orderPH")

    def total(cond: Column, value: Column = num) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("decimal(38,2)")

    sides = distinct_counters(snapshot).agg(
        total(key == f"{p}orders").alias("orders"),
        total(key == f"{p}orderPH").alias("hourly_orders"),
        total(is_hour_province).alias("province_orders"),
        total(key == f"{p}succorder").alias("successes"),
        total(key.startswith(f"{p}failorderP")).alias("failures"),
        total(key == f"{p}money", _cents(F.col("value"))).alias("money"),
        total(key == f"{p}moneyPH", _cents(F.col("value"))).alias("hourly_money"),
        F.count_if(key == f"{p}moneyPH").alias("money_hours"),
    )

    def check(name: str, left: Column, right: Column, holds: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), left.alias("left_value"),
                        right.alias("right_value"), holds.alias("holds"))

    c = F.col
    outcomes = c("successes") + c("failures")
    tolerance = c("money_hours").cast("decimal(38,2)") * F.lit(0.01).cast("decimal(38,2)")
    checks = F.array(
        check("orders_vs_hourly", c("orders"), c("hourly_orders"), c("orders") == c("hourly_orders")),
        check("hourly_vs_province", c("hourly_orders"), c("province_orders"),
              c("hourly_orders") == c("province_orders")),
        check("orders_vs_outcomes", c("orders"), outcomes.cast("decimal(38,2)"), c("orders") == outcomes),
        check("money_vs_hourly", c("money"), c("hourly_money"),
              F.abs(c("money") - c("hourly_money")) <= tolerance),
    )
    return sides.select(F.inline(checks)).select(
        "check", F.col("left_value").cast("decimal(38,2)").alias("left_value"),
        F.col("right_value").cast("decimal(38,2)").alias("right_value"), "holds")


def counter_snapshot_merge(snapshot: DataFrame, new_rows: DataFrame,
                           settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds newly computed counter rows onto a stored snapshot, key by key.

    A union and one aggregation by (key, field) stand in for a full outer
    join: each side contributes 0 where it lacks a counter, stored copies
    collapse (max of identical values) and new rows add up.
    """
    p = settings.key_prefix
    is_money = F.col("key").isin(f"{p}money", f"{p}moneyPH")
    # Each branch is cast to DECIMAL(38,2) on its own: a CASE over (38,2) and
    # (38,0) would widen to (38,0) and drop the cents.
    amount = F.when(is_money, _cents(F.col("value")).cast("decimal(38,2)")).otherwise(
        number_text(F.col("value")).cast("decimal(38,0)").cast("decimal(38,2)"))
    both = (snapshot.select("key", "field", amount.alias("stored"), F.lit(None).cast("decimal(38,2)").alias("added"))
            .unionByName(new_rows.select("key", "field", F.lit(None).cast("decimal(38,2)").alias("stored"),
                                         amount.alias("added"))))
    merged = (both.groupBy("key", "field")
              .agg((F.coalesce(F.max("stored"), F.lit(0)) + F.coalesce(F.sum("added"), F.lit(0)))
                   .alias("total")))
    value = F.when(is_money, F.col("total").cast("decimal(38,2)").cast("string")).otherwise(
        F.col("total").cast("decimal(38,0)").cast("string"))
    return merged.select("key", "field", value.alias("value"))
