"""Write-side jobs: repeatable backfill and export, keyed merges and upserts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import golden
import pytest
import support
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chargewise.operators import counters, metrics, reports, validate
from chargewise.plans import batch, jobs
from chargewise.sinks.relational import (latest_version, merge_by_key, merge_from_staging_statement, read_table_or, replace_table,
                                         upsert_statement, write_upsert_partition)
from chargewise.sources import tables
from chargewise.sources.dictionary import province_dictionary
from chargewise.sources.topic import MESSAGE_SCHEMA


def _rows(df):
    return support.spark_rows(df)


def test_backfill_is_repeatable_and_equals_counter_rows(spark, scratch_dir):
    messages = golden.messages_df(spark)
    dictionary = province_dictionary(golden.dictionary_lines_df(spark))
    out = jobs.BackfillPaths(f"{scratch_dir}/out")
    jobs.charge_metrics_backfill_job(spark, messages, dictionary, out, f"{scratch_dir}/s1")
    first = _rows(spark.read.parquet(out.counters))
    jobs.charge_metrics_backfill_job(spark, messages, dictionary, out, f"{scratch_dir}/s2")
    assert _rows(spark.read.parquet(out.counters)) == first
    expected = metrics.counter_rows(metrics.metrics_rollup(validate.accepted_orders(messages)))
    assert first == _rows(expected)
    assert spark.read.parquet(out.rejects).count() == 5
    assert spark.read.parquet(out.hourly_report).count() == 4
    failures = {(r.hour, r.province_code): r.province_name for r in spark.read.parquet(out.failure_report).collect()}
    assert failures == {("2024010110", 200): "Beta", ("2024010112", 999): None}


def test_merge_by_key_prefers_updates_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("h1", 1), ("h2", 2)], "hour string, orders bigint")
    updates = spark.createDataFrame([("h2", 20), ("h3", 30)], "hour string, orders bigint")
    merged = {r.hour: (r.orders, r.written) for r in merge_by_key(target, updates, ["hour"], ["orders"], "written").collect()}
    assert merged == {"h1": (1, False), "h2": (20, True), "h3": (30, True)}


def test_relational_export_is_repeatable(spark):
    folder = support.data_dir("sf0.001")
    first = _rows(jobs.relational_report_export(spark, folder))
    hours = [r[0] for r in first]
    assert len(hours) == len(set(hours))
    store = {r.hour for r in tables.hourly_report_store(spark, folder).collect()}
    fresh = {r.hour for r in batch.hourly_report(spark, folder).collect()}
    assert set(hours) == store | fresh
    assert {r[0] for r in first if r[3]} == fresh


def test_export_replaces_unknown_names_with_the_placeholder(spark, scratch_dir):
    orders = validate.accepted_orders(golden.messages_df(spark), columns=metrics.METRIC_INPUT_COLUMNS)
    dictionary = province_dictionary(golden.dictionary_lines_df(spark))
    store = spark.createDataFrame([("2023123123", 4, None, dt.datetime(2024, 1, 1))],
                                  "hour string, orders bigint, money decimal(18,2), updated_at timestamp")
    jobs.export_reports(spark, reports.hourly_report(orders), reports.failure_report(orders, dictionary),
                        f"{scratch_dir}/hourly", f"{scratch_dir}/failures", store, f"{scratch_dir}/staging")
    names = {r.province_code: r.province_name for r in spark.read.parquet(f"{scratch_dir}/failures").collect()}
    assert names == {200: "Beta", 999: "UNKNOWN"}
    kept = spark.read.parquet(f"{scratch_dir}/hourly").where(F.col("hour") == "2023123123").first()
    assert (kept.orders, kept.money, kept.written) == (4, None, False)


def test_a_failed_write_leaves_the_target_readable(spark, scratch_dir):
    target, nothing = f"{scratch_dir}/target", spark.createDataFrame([], "id bigint")
    assert read_table_or(spark, target, nothing).isEmpty()
    replace_table(spark.range(3), target)
    stored = read_table_or(spark, target, nothing)
    with pytest.raises(PySparkException):
        replace_table(stored.select(F.when(F.col("id") == 2, F.raise_error(F.lit("broken"))).cast("bigint").alias("id")), target)
    assert read_table_or(spark, target, nothing).count() == 3
    replace_table(stored.where("id > 0"), target)
    assert {r.id for r in read_table_or(spark, target, nothing).collect()} == {1, 2}


def test_upsert_statements():
    assert upsert_statement("mysql", "hourly", ["hour"], ["orders", "money"]) == (
        "INSERT INTO hourly (hour, orders, money) VALUES (%s, %s, %s) "
        "ON DUPLICATE KEY UPDATE orders = VALUES(orders), money = VALUES(money)")
    assert upsert_statement("postgres", "hourly", ["hour"], ["orders"]) == (
        "INSERT INTO hourly (hour, orders) VALUES (%s, %s) ON CONFLICT (hour) DO UPDATE SET orders = excluded.orders")


class RecordingConnection:
    """A made-up DB-API connection that applies upserts to a dict keyed by the first field."""

    def __init__(self):
        self.table, self.commits = {}, 0

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        for row in rows:
            self.table[row[0]] = row[1:]

    def commit(self):
        self.commits += 1


def test_upsert_partition_sends_absolute_rows_twice_without_change():
    rows = [{"hour": "h1", "orders": 5}, {"hour": "h2", "orders": 7}]
    connection = RecordingConnection()
    statement = upsert_statement("mysql", "hourly", ["hour"], ["orders"])
    assert write_upsert_partition(iter(rows), connection, statement, ["hour", "orders"], batch_size=1) == 2
    write_upsert_partition(iter(rows), connection, statement, ["hour", "orders"])
    assert connection.table == {"h1": (5,), "h2": (7,)} and connection.commits == 2


def test_snapshot_merge_adds_counters_key_by_key(spark):
    # Made-up stored counters, including money with floating-point noise.
    snapshot = spark.createDataFrame(
        [("RTC:orders", "", "10"), ("RTC:money", "", "100.004999"), ("RTC:moneyPH", "2026020100", "4250.000000001"),
         ("RTC:orderPH", "2026-02-14", "3")], "key string, field string, value string")
    new_rows = spark.createDataFrame([("RTC:orders", "", "8"), ("RTC:money", "", "220.50"),
                                      ("RTC:orderPH", "2024010110", "5")], "key string, field string, value string")
    merged = {(r.key, r.field): r.value for r in counters.counter_snapshot_merge(snapshot, new_rows).collect()}
    assert merged == {("RTC:orders", ""): "18", ("RTC:money", ""): "320.50",
                      ("RTC:moneyPH", "2026020100"): "4250.00", ("RTC:orderPH", "2026-02-14"): "3",
                      ("RTC:orderPH", "2024010110"): "5"}


def test_counter_invariants_on_a_consistent_snapshot(spark):
    rows = metrics.counter_rows(metrics.metrics_rollup(validate.accepted_orders(golden.messages_df(spark))))
    checks = {r.check: r.holds for r in counters.counter_invariants(rows).collect()}
    assert checks == {"orders_vs_hourly": True, "hourly_vs_province": True, "orders_vs_outcomes": True,
                      "money_vs_hourly": True}


def test_merge_from_staging_statements():
    assert merge_from_staging_statement("mysql", "failure_report", "failure_report_staging",
                                        ["hour", "province_code"], ["failures"]) == (
        "INSERT INTO failure_report (hour, province_code, failures) SELECT hour, province_code, failures "
        "FROM failure_report_staging ON DUPLICATE KEY UPDATE failures = VALUES(failures)")
    assert merge_from_staging_statement("ansi", "hourly", "hourly_staging", ["hour"], ["orders"]) == (
        "MERGE INTO hourly t USING hourly_staging s ON (t.hour = s.hour) "
        "WHEN MATCHED THEN UPDATE SET orders = s.orders "
        "WHEN NOT MATCHED THEN INSERT (hour, orders) VALUES (s.hour, s.orders)")


def test_mended_notifications_are_counted_once(spark, scratch_dir):
    # Made-up faults: fees with commas, bad fees, a province that is no number, times and request ids that are too short.
    order = ('{"serviceName":"reChargeNotifyReq","bussinessRst":"%s","chargefee":%s,"receiveNotifyTime":"%s","provinceCode":"%s",'
             '"RequestId":"%s"}')
    good, early = "20260301120000000", "20260301115900000"
    faults = [("0000", '"1,234.5"', good, "NA", ""), ("1001", '"abc"', "2026", "7", early), ("0000", '"abc"', good, "7", early),
              ("0000", '"12,34"', good, "7", early), ("0000", "5", "2026", "7", "x"), ("1001", "null", good, "7", ""),
              ("0000", "2.50", good, "7", early)]
    values = [order % f for f in faults] + ["{", '{"bussinessRst":"0000"}']
    messages = spark.createDataFrame([(None, v.encode(), "t", 0, i, golden.BASE_TIME, 1) for i, v in enumerate(values)],
                                     MESSAGE_SCHEMA)
    for _ in range(2):
        found = jobs.recover_quarantine(messages, f"{scratch_dir}/hourly", f"{scratch_dir}/quarantine").collect()
        assert {r.offset: (r.reason, r.hour, r.province_code, r.fee, r.is_success) for r in found if r.recovered} == {
            0: ("bad_fee", "2026030112", 0, Decimal("1234.50"), True), 1: ("bad_fee", "2026030111", 7, 0, False),
            5: ("bad_fee", "2026030112", 7, 0, False)}
        assert {r.offset for r in found if not r.recovered} == {2, 3, 4, 7, 8}
        hourly = spark.read.parquet(latest_version(spark, f"{scratch_dir}/hourly")).collect()
        assert {tuple(r) for r in hourly} == {("2026030112", 3, Decimal("1237.00")), ("2026030111", 1, Decimal("0.00"))}
        assert spark.read.parquet(latest_version(spark, f"{scratch_dir}/quarantine")).count() == 5


def test_days_load_in_any_order_and_again(spark, scratch_dir):
    rows = [(*golden.message_rows([i])[0][:5], golden.BASE_TIME + dt.timedelta(days=i % 3), 1) for i in range(16)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    day = lambda n: messages.where(F.dayofmonth("timestamp") == 2 + n)
    for n in (1, 0, 1, 2, 0):
        jobs.load_order_table(day(n), f"{scratch_dir}/orders", f"{scratch_dir}/rejects")
    table = jobs.read_order_table(spark, f"{scratch_dir}/orders")
    expected = validate.accepted_orders(messages)
    columns = ["offset", "hour", "province_code", "fee", "is_success"]
    assert _rows(table.select(*columns)) == _rows(expected.select(*columns))
    assert {r.day for r in table.collect()} == {"20240101", "20240102"}
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 5


def test_a_restored_store_goes_on_without_loss(spark, scratch_dir):
    messages = golden.messages_df(spark)
    snapshot = spark.createDataFrame([("RTC:orders", "", "10"), ("charge-rt", "charge-logs-0", "3")],
                                     "key string, field string, value string")
    moment = (golden.BASE_TIME + dt.timedelta(seconds=5)).replace(tzinfo=dt.timezone.utc)
    store = jobs.restore_store(f"{scratch_dir}/store", snapshot, messages, moment)
    assert [(r.field, r.value) for r in store.where("key = 'charge-rt'").collect()] == [("charge-logs-0", "5")]
    rows = lambda of: metrics.counter_rows(metrics.metrics_rollup(validate.accepted_orders(of)))
    restored = store.where("key <> 'charge-rt'")
    continued = counters.counter_snapshot_merge(restored, rows(messages.where("offset >= 5")))
    assert _rows(continued) == _rows(counters.counter_snapshot_merge(snapshot.where("key <> 'charge-rt'"), rows(messages)))
