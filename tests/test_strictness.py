"""Input that looks almost right: strict JSON, strict numbers, and late orders. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from chargewise.functions.keys import split_topic_partition
from chargewise.functions.text import strict_decimal, strict_int
from chargewise.functions.times import compact_millis
from chargewise.operators.validate import accepted_orders, parse_events
from chargewise.plans.streams import daily_province_metric_set, watermarked_hourly_replay
from chargewise.sinks.versioned import VersionedTable
from chargewise.sources.topic import MESSAGE_SCHEMA, read_archive_stream, stage_topic_archive
from chargewise.streaming.metrics import MetricsOutputs, start_metrics_stream
from chargewise.streaming.windows import start_custom_metrics

ARRIVED = dt.datetime(2026, 3, 1, 12)


def _records(spark, payloads):
    return spark.createDataFrame([(None, p.encode(), "t", 0, i, ARRIVED, 1) for i, p in enumerate(payloads)],
                                 MESSAGE_SCHEMA)


def test_only_one_json_object_is_a_payload(spark):
    good = ['{"chargefee":"1"}', '{"chargefee":"1","ext":{"a":{}}}', ' {"chargefee":"1"} \n', '{"chargefee":"1","x":"}{"}']
    bad = ['{"chargefee":"1"} tail', '{"chargefee":"1"}{"chargefee":"2"}', '{"chargefee":"1"},{"a":1}', "{'chargefee':'1'}",
           '{"chargefee":NaN}', '{"chargefee":', '[]', '', '{"chargefee":"1"}}']
    rows = parse_events(_records(spark, good + bad)).orderBy("offset").collect()
    assert [r.is_object for r in rows] == [True] * len(good) + [False] * len(bad)
    assert {r.fee_text for r in rows[:len(good)]} == {"1"} and {r.fee_text for r in rows[len(good):]} == {None}


def test_numbers_keep_their_text(spark):
    order = ('{{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":{},"provinceCode":{},'
             '"receiveNotifyTime":"20260301120000000"{}}}').format
    # A long note with digits, escapes and brackets must neither slow the reader down nor be taken for numbers.
    note = ', "retMsg": "' + 'paid 12, 3.50} \\"7\\" é\\\\' * 2_000 + '", "ext": {"a": [1, 2.50, -3e4]}'
    fees = ["12345678.90", "10000000.0", "0.0005", "1E2", "30", "-7.005", "0.10"]
    rows = parse_events(_records(spark, [order(f, " 250 ", note) for f in fees])).orderBy("offset").collect()
    assert [(r.fee_text, r.province_text) for r in rows] == [(f, "250") for f in fees]
    accepted = accepted_orders(_records(spark, [order(f, "250", "") for f in fees])).orderBy("offset").collect()
    assert [r.fee for r in accepted] == [Decimal(f) for f in ("12345678.90", "10000000.00", "0.00", "30.00", "-7.01", "0.10")]
    # None of these is JSON, with or without quotes around its numbers.
    broken = ['{1:2}', '{1 :2}', '{"a":01}', '{"a":1.}', '{"a":.5}', '{"a":+1}', '{"a":-}', '{"a":1 2}', '{"a" 1}', '{1}']
    assert not any(r.is_object for r in parse_events(_records(spark, broken)).collect())


def test_a_final_newline_is_not_part_of_a_number_or_time(spark):
    row = spark.range(1).select(
        strict_decimal(F.lit("30\n")).alias("fee"), strict_int(F.lit("250\n")).alias("province"),
        compact_millis(F.lit("20260301120000000\n")).alias("time"),
        split_topic_partition(F.lit("topic-3\n"))[1].alias("partition")).first()
    assert tuple(row) == (None,) * 4


def _order(partition, offset, notified, arrived):
    payload = {"serviceName": "reChargeNotifyReq", "bussinessRst": "0000", "chargefee": "1.00", "provinceCode": "100",
               "receiveNotifyTime": notified.strftime("%Y%m%d%H%M%S") + "000"}
    return None, json.dumps(payload).encode(), "t", partition, offset, arrived, 1


def _two_weeks_in_two_partitions():
    """Orders every five hours in both partitions; each arrives two hours later."""
    start = dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(hours=5 * i) for i in range(60)]
    return [_order(p, i, t, t + dt.timedelta(hours=2)) for p in (0, 1) for i, t in enumerate(times)]


def test_only_orders_later_than_the_bound_are_dropped(spark):
    rows = _two_weeks_in_two_partitions()
    late = _order(1, 1000, dt.datetime(2026, 3, 2, 2, 30), dt.datetime(2026, 3, 9))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            windows = watermarked_hourly_replay(spark, spark.createDataFrame([*rows, late], MESSAGE_SCHEMA)).collect()
            assert sum(w.orders for w in windows) == len(rows)
            assert "2026030202" not in {w.hour for w in windows}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_stream_of_rejects_publishes_zeros(spark, scratch_dir):
    _records(spark, ["{", "{}"]).write.parquet(f"{scratch_dir}/topic")
    outputs = MetricsOutputs(f"{scratch_dir}/out").create(spark)
    start_metrics_stream(read_archive_stream(spark, f"{scratch_dir}/topic"), outputs,
                         trigger={"availableNow": True}).awaitTermination()
    assert {(r.key, r.field, r.value) for r in outputs.counters.current(spark).collect()} == {
        ("RTC:orders", "", "0"), ("RTC:succorder", "", "0"), ("RTC:money", "", "0.00")}


def test_custom_metrics_equal_the_same_totals_in_batch(spark, scratch_dir):
    messages = spark.createDataFrame(_two_weeks_in_two_partitions(), MESSAGE_SCHEMA)
    archive = stage_topic_archive(messages, f"{scratch_dir}/topic")
    # Without a cap the number of files follows the shuffle and not the number of records.
    assert len(spark.read.parquet(archive.path).inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    expected = daily_province_metric_set(accepted_orders(messages))
    table = VersionedTable(f"{scratch_dir}/totals", expected.schema, ["day", "province_code"]).create(spark)
    start_custom_metrics(read_archive_stream(spark, archive.path, 1), daily_province_metric_set, table,
                         f"{scratch_dir}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    found = {tuple(r) for r in table.current(spark).collect()}
    assert found == {tuple(r) for r in expected.collect()}
    assert sum(r[-1] for r in found) == Decimal("120.00")
