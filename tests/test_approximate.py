"""Sketch-based queries against exact brute-force answers at the smallest scale."""

from __future__ import annotations

import numpy as np
import support
from pyspark.sql import functions as F

from chargewise.operators import facts, reports, validate
from chargewise.plans import batch
from chargewise.sources import tables


def _rank_ok(values, estimate, quantile, tolerance=0.01):
    ordered = np.sort(np.asarray(values))
    n = len(ordered)
    low = np.searchsorted(ordered, estimate, side="left")
    high = np.searchsorted(ordered, estimate, side="right")
    target = quantile * n
    slack = max(tolerance * n, 1)
    return low - slack <= target <= high + slack


def test_delivery_delay_quantiles_within_one_percent_rank(spark):
    folder = support.data_dir("sf0.001")
    orders = validate.accepted_orders(tables.charge_messages(spark, folder), carry=["timestamp"])
    timed = facts.with_epoch_millis(orders).where(F.col("notify_ms").isNotNull())
    delays = {}
    for r in timed.select(F.substring("hour", 1, 8).alias("day"),
                          (F.unix_millis("timestamp") - F.col("notify_ms")).alias("d")).collect():
        delays.setdefault(r.day, []).append(r.d)
    result = reports.delivery_delay_quantiles(orders).collect()
    assert {r.day: r.orders for r in result} == {d: len(v) for d, v in delays.items()}
    for r in result:
        assert _rank_ok(delays[r.day], r.p50_ms, 0.5)
        assert _rank_ok(delays[r.day], r.p99_ms, 0.99)


def test_duration_quantiles_within_one_percent_rank(spark):
    folder = support.data_dir("sf0.001")
    orders = validate.accepted_orders(tables.charge_messages(spark, folder))
    durations = {}
    for r in (facts.with_duration(orders).where(F.col("is_success") & F.col("duration_ms").isNotNull())
              .select("province_code", "duration_ms").collect()):
        durations.setdefault(r.province_code, []).append(r.duration_ms)
    result = batch.duration_quantiles_by_province(spark, folder).collect()
    assert {r.province_code: r.orders for r in result} == {k: len(v) for k, v in durations.items()}
    for r in result:
        assert _rank_ok(durations[r.province_code], r.p50_ms, 0.5)
        assert _rank_ok(durations[r.province_code], r.p95_ms, 0.95)


def test_distinct_requests_within_two_percent_for_most_hours(spark):
    folder = support.data_dir("sf0.01")
    orders = validate.accepted_orders(tables.charge_messages(spark, folder))
    exact = {r.hour: (r.orders, r.n) for r in orders.groupBy("hour").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("request_id").alias("n")).collect()}
    result = batch.hourly_distinct_requests(spark, folder).collect()
    assert {r.hour: r.orders for r in result} == {h: v[0] for h, v in exact.items()}
    good = sum(1 for r in result if abs(r.distinct_requests - exact[r.hour][1]) <= 0.02 * max(exact[r.hour][1], 1))
    assert good >= 0.95 * len(result)
