"""Golden cases: the sixteen hand-written messages and their expected metrics."""

from __future__ import annotations

from decimal import Decimal

import golden
import pytest
from pyspark.sql import functions as F

from chargewise.functions.times import hour_bucket
from chargewise.operators import facts, metrics, quality, reports, validate
from chargewise.operators.enrich import with_province_name
from chargewise.sources.dictionary import province_dictionary


def _orders(spark):
    return validate.accepted_orders(golden.messages_df(spark))


def test_dispositions_follow_the_rule_order(spark):
    rows = validate.classified_records(golden.messages_df(spark)).select("offset", "disposition").collect()
    assert {r.offset: r.disposition for r in rows} == golden.EXPECTED_DISPOSITION


def test_totals(spark):
    orders = _orders(spark)
    assert metrics.total_orders(orders).first().orders == golden.TOTALS["orders"]
    assert metrics.total_successes(orders).first().successes == golden.TOTALS["successes"]
    assert metrics.total_money(orders).first().money == golden.TOTALS["money"]


def test_totals_of_empty_input_are_one_zero_row(spark):
    orders = validate.accepted_orders(golden.messages_df(spark, offsets=[]))
    assert [tuple(r) for r in metrics.total_orders(orders).collect()] == [(0,)]
    assert [tuple(r) for r in metrics.total_money(orders).collect()] == [(Decimal("0.00"),)]
    rollup = metrics.metrics_rollup(orders).collect()
    assert [(r.grain, r.orders, r.money) for r in rollup] == [(3, 0, Decimal("0.00"))]


def test_hour_grains(spark):
    orders = _orders(spark)
    assert {r.hour: r.orders for r in metrics.orders_by_hour(orders).collect()} == golden.ORDERS_BY_HOUR
    assert {r.hour: r.money for r in metrics.money_by_hour(orders).collect()} == golden.MONEY_BY_HOUR
    by_province = {(r.hour, r.province_code): r.orders for r in metrics.orders_by_hour_province(orders).collect()}
    assert by_province == golden.ORDERS_BY_HOUR_PROVINCE
    failures = {(r.hour, r.province_code): r.failures
                for r in metrics.failures_by_hour_province(orders).collect()}
    assert failures == golden.FAILURES_BY_HOUR_PROVINCE


def test_hourly_report_shows_zero_money_for_an_hour_without_success(spark):
    report = {r.hour: (r.orders, r.money) for r in reports.hourly_report(_orders(spark)).collect()}
    assert report["2024010112"] == (1, Decimal("0.00"))
    assert report["2024010110"] == (5, Decimal("120.50"))


def test_rollup_equals_the_seven_separate_metrics(spark):
    orders = _orders(spark)
    rows = metrics.metrics_rollup(orders).collect()
    total = [r for r in rows if r.grain == 3]
    assert [(r.orders, r.successes, r.failures, r.money) for r in total] == [(8, 6, 2, Decimal("220.50"))]
    hours = {r.hour: r.orders for r in rows if r.grain == 1}
    assert hours == golden.ORDERS_BY_HOUR
    cells = {(r.hour, r.province_code): r.orders for r in rows if r.grain == 0}
    assert cells == golden.ORDERS_BY_HOUR_PROVINCE
    assert all(r.province_code is not None for r in rows if r.grain == 0)


def test_counter_rows(spark):
    rows = {(r.key, r.field): r.value for r in metrics.counter_rows(metrics.metrics_rollup(_orders(spark))).collect()}
    assert rows[("RTC:orders", "")] == "8"
    assert rows[("RTC:succorder", "")] == "6"
    assert rows[("RTC:money", "")] == "220.50"
    assert rows[("RTC:orderPH", "2024010110")] == "5"
    assert rows[("RTC:moneyPH", "2024010200")] == "0.00"
    assert ("RTC:moneyPH", "2024010112") not in rows
    assert rows[("RTC:orderP2024010200", "0")] == "1"
    assert rows[("RTC:failorderP2024010112", "999")] == "1"
    assert ("RTC:failorderP2024010110", "100") not in rows


def test_rejects_carry_the_first_failing_reason(spark):
    rows = validate.rejected_events(golden.messages_df(spark)).collect()
    assert {r.offset: r.reason for r in rows} == {
        11: "malformed_json", 12: "missing_service", 13: "bad_fee", 14: "bad_province", 15: "bad_time"}
    assert all(r.value_text == golden.MESSAGES[r.offset] for r in rows)


def test_dispositions_account_for_every_record(spark):
    counts = {r.disposition: (r.records, r.landed_rows)
              for r in quality.message_disposition_counts(golden.messages_df(spark)).collect()}
    assert counts["accepted"] == (8, 8)
    assert counts["filtered"] == (3, 3)
    assert sum(records for records, _ in counts.values()) == len(golden.MESSAGES)


def test_identical_landed_copies_count_once(spark):
    rows = golden.message_rows()
    doubled = spark.createDataFrame(rows + rows[:4], golden.MESSAGE_SCHEMA)
    orders = validate.accepted_orders(doubled)
    assert metrics.total_orders(orders).first().orders == golden.TOTALS["orders"]
    counts = {r.disposition: (r.records, r.landed_rows)
              for r in quality.message_disposition_counts(doubled).collect()}
    assert counts["accepted"] == (8, 12)


def test_dictionary_later_line_wins_and_extra_tokens_are_ignored(spark):
    names = {r.province_code: r.province_name
             for r in province_dictionary(golden.dictionary_lines_df(spark)).collect()}
    assert names == {100: "Alpha", 200: "Beta", 300: "Gamma"}


def test_enrichment_keeps_every_order(spark):
    orders = _orders(spark)
    named = with_province_name(orders, province_dictionary(golden.dictionary_lines_df(spark)))
    assert named.count() == orders.count()
    assert {r.province_code: r.province_name for r in named.collect()}[999] is None


def test_order_fact_summary(spark):
    named = with_province_name(_orders(spark), province_dictionary(golden.dictionary_lines_df(spark)))
    summary = {(r.request_hour, r.province_name): (r.orders, r.money, r.successes, r.duration_ms)
               for r in facts.order_fact_summary(facts.order_facts(named)).collect()}
    assert summary == golden.FACT_SUMMARY


def test_order_durations(spark):
    rows = {r.offset: r.duration_ms for r in facts.with_duration(_orders(spark)).collect()}
    assert rows == {0: 1500, 1: 1999, 2: 0, 3: 3000, 4: 0, 5: 500, 9: 1000, 10: 1500}


def test_strict_mode_fails_on_a_reject_and_passes_clean_input(spark):
    with pytest.raises(Exception, match="rejected record: (malformed_json|missing_service|bad_fee|bad_province|bad_time)"):
        validate.strict_orders(golden.messages_df(spark)).collect()
    clean = golden.messages_df(spark, offsets=list(range(11)))
    assert validate.strict_orders(clean).count() == golden.TOTALS["orders"]


def test_hour_bucket_keeps_junk_prefixes(spark):
    df = spark.createDataFrame([("2026-03-05 10:11:12",), ("short",)], "notify_time string")
    got = [r[0] for r in df.select(hour_bucket(F.col("notify_time"))).collect()]
    assert got == ["2026-03-05", "short"]
