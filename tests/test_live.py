"""The live job: where it starts, and what it publishes over restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import sqlite3
from contextlib import closing
from dataclasses import replace
from decimal import Decimal

import golden
import pytest
import support
from pyspark.errors import StreamingQueryException

from chargewise.operators.counters import counter_snapshot_merge, stored_failure_report, stored_hourly_report
from chargewise.operators.metrics import counter_rows, metrics_rollup
from chargewise.operators.validate import accepted_orders
from chargewise.plans.live import LiveJobConfig, quarantine, run_live_job, starting_offsets
from chargewise.settings import ChargeSettings
from chargewise.sinks.relational import ReportTables
from chargewise.sources.dictionary import province_dictionary
from chargewise.sources.topic import (MESSAGE_SCHEMA, from_start_positions, kafka_starting_offsets,
                                      read_archive_stream)


def test_saved_positions_become_starting_offsets(spark, scratch_dir):
    t = dt.datetime(2026, 3, 1)
    commits = spark.createDataFrame(
        [(1, "charge-rt", "topup-notify-0", "120", t), (2, "charge-rt", "topup-notify-0", "150", t + dt.timedelta(1)),
         (3, "charge-rt", "topup-notify-1", "", t), (4, "charge-audit", "topup-notify-2", "7", t),
         (5, "charge-rt", "topup-notify-3", "42", t)],
        "write_id bigint, group_id string, field string, until_offset string, written_at timestamp")
    path = f"{scratch_dir}/offset_commits.parquet"
    commits.write.parquet(path)
    offsets = json.loads(starting_offsets(spark, path, "charge-rt"))
    assert offsets == {"topup-notify": {"0": 150, "3": 42}}
    assert starting_offsets(spark, path, "nobody") == "earliest"
    assert starting_offsets(spark, None, "charge-rt") == "earliest"


def test_starting_offsets_json_groups_by_topic(spark):
    starts = spark.createDataFrame([("a-b", 0, 5), ("a-b", 1, 7), ("c", 2, 9)],
                                   "topic string, partition int, start_offset bigint")
    assert json.loads(kafka_starting_offsets(starts)) == {"a-b": {"0": 5, "1": 7}, "c": {"2": 9}}


@pytest.mark.parametrize("keep_checkpoint", [True, False])
def test_restart_continues_the_published_totals(spark, scratch_dir, keep_checkpoint):
    exported, started_from = [], []

    def source(starts):
        started_from.append(None if starts is None else [tuple(r) for r in starts.collect()])
        stream = read_archive_stream(spark, f"{scratch_dir}/topic/*")
        return stream if starts is None else from_start_positions(stream, starts, 1000)

    config = LiveJobConfig(f"{scratch_dir}/live", rocksdb_state=False,
                           export=lambda rows, batch_id: exported.append({(r.key, r.field): r.value for r in rows.collect()}))

    def run_to_end(offsets):
        golden.messages_df(spark, offsets).coalesce(1).write.parquet(f"{scratch_dir}/topic/from-{offsets[0]}")
        job = run_live_job(spark, config, source=source, trigger={"availableNow": True})
        job.metrics.awaitTermination()
        job.rejects.awaitTermination()
        return {(r.key, r.field): r.value for r in job.outputs.counters.current(spark).collect()}

    assert run_to_end(list(range(9)))["RTC:orders", ""] == "6"
    if not keep_checkpoint:
        shutil.rmtree(f"{scratch_dir}/live/run-1/checkpoints")
    counters = run_to_end(list(range(9, 16)))
    totals = {name: counters[f"RTC:{name}", ""] for name in ("orders", "succorder", "money")}
    assert totals == {"orders": "8", "succorder": "6", "money": "220.50"}
    assert {f: v for (k, f), v in counters.items() if k == "RTC:orderPH"} == {
        hour: str(n) for hour, n in golden.ORDERS_BY_HOUR.items()}
    assert exported[-1]["RTC:orders", ""] == "8"
    assert started_from == [None, [("charge-logs", 0, 9)]]


def _start(spark, config, folder, offsets, files_per_trigger=1, **options):
    """Land one more file of messages, then run the live job over all that has landed."""
    if offsets:
        golden.messages_df(spark, offsets).coalesce(1).write.parquet(f"{folder}/topic/from-{offsets[0]:02}")

    def source(starts):
        stream = read_archive_stream(spark, f"{folder}/topic/*", files_per_trigger)
        return stream if starts is None else from_start_positions(stream, starts, 1000, others=True)

    return run_live_job(spark, config, source=source, trigger={"availableNow": True},
                        dictionary=province_dictionary(golden.dictionary_lines_df(spark)), **options)


@pytest.mark.parametrize("dies_in_batch", [0, 1, 2])
def test_a_lost_stream_continues_counters_that_another_job_left(spark, scratch_dir, dies_in_batch):
    # Made-up counters. The hour 2024010112 has money only here; its new order fails.
    stored = spark.createDataFrame(
        [("RTC:orders", "", "10"), ("RTC:money", "", "100.000000001"), ("RTC:orderPH", "2024010112", "2"),
         ("RTC:moneyPH", "2024010112", "7.5"), ("RTC:failorderP2024010110", "200", "4"), ("RTC:orderPH", "2023010100", "9")],
        "key string, field string, value string")
    stored.write.parquet(f"{scratch_dir}/stored")
    database = f"{scratch_dir}/reports.db"
    with closing(sqlite3.connect(database)) as connection:
        connection.execute("CREATE TABLE hourly_report (hour TEXT PRIMARY KEY, orders INT, money TEXT)")
        connection.execute("CREATE TABLE failure_report (hour TEXT, province_code INT, province_name TEXT, failures INT, "
                           "PRIMARY KEY (hour, province_code))")

    def connect():
        sqlite3.register_adapter(Decimal, str)
        return sqlite3.connect(database, timeout=60)

    config = LiveJobConfig(f"{scratch_dir}/live", stored_counters=f"{scratch_dir}/stored", rocksdb_state=False,
                           report_tables=ReportTables(connect, "sqlite"))

    def die(batch_id):
        if batch_id == dies_in_batch:
            raise RuntimeError("made-up failure for the test")

    for offsets in (range(5), range(5, 9)):
        golden.messages_df(spark, list(offsets)).coalesce(1).write.parquet(f"{scratch_dir}/topic/from-{offsets[0]:02}")
    job = _start(spark, config, scratch_dir, list(range(9, 12)), after_publish=die)
    with pytest.raises(StreamingQueryException):
        job.metrics.awaitTermination()
    job.rejects.awaitTermination()
    # More records arrive, the last of them in a partition that is new.
    spark.createDataFrame(golden.message_rows([0, 2], partition=1), MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{scratch_dir}/topic/new-partition")
    job = _start(spark, replace(config, use_checkpoint=False), scratch_dir, list(range(12, 16)))
    job.metrics.awaitTermination()
    job.rejects.awaitTermination()

    topic = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch_dir}/topic/*")
    expected = counter_snapshot_merge(stored, counter_rows(metrics_rollup(accepted_orders(topic))))
    counters = job.outputs.counters.current(spark)
    assert support.spark_rows(counters) == support.spark_rows(expected)
    names = province_dictionary(golden.dictionary_lines_df(spark))
    hourly, failures = stored_hourly_report(expected), stored_failure_report(expected, names)
    assert support.spark_rows(job.outputs.exported_hourly(spark)) == support.spark_rows(hourly)
    assert support.spark_rows(job.outputs.exported_failures(spark)) == support.spark_rows(failures)
    with closing(connect()) as connection:
        assert set(connection.execute("SELECT * FROM hourly_report")) == {
            (r.hour, r.orders, str(r.money)) for r in hourly.collect()}
        assert set(connection.execute("SELECT * FROM failure_report")) == set(map(tuple, failures.collect()))
    rejected = quarantine(spark, config).collect()
    assert sorted(r.offset for r in rejected) == [11, 12, 13, 14, 15]


def test_an_empty_topic_has_totals_of_zero(spark, scratch_dir):
    golden.messages_df(spark, []).coalesce(1).write.parquet(f"{scratch_dir}/topic/none")
    job = _start(spark, LiveJobConfig(f"{scratch_dir}/live", rocksdb_state=False), scratch_dir, [])
    job.metrics.awaitTermination()
    job.rejects.awaitTermination()
    nothing = metrics_rollup(accepted_orders(golden.messages_df(spark, [])))
    assert support.spark_rows(job.outputs.rollup(spark)) == support.spark_rows(nothing)
    assert support.spark_rows(job.outputs.counters.current(spark)) == support.spark_rows(counter_rows(nothing))


def test_partitions_without_a_saved_position_start_at_their_earliest_offset(spark):
    starts = spark.createDataFrame([("t", 1, 7)], "topic string, partition int, start_offset bigint")
    assert json.loads(kafka_starting_offsets(starts, "t", 3)) == {"t": {"0": -2, "1": 7, "2": -2}}


def test_intake_cap_follows_the_trigger_unit():
    cap = lambda interval: ChargeSettings(trigger_interval=interval).max_records_per_partition_per_batch
    assert [cap(i) for i in ("3 seconds", "1 minute", "500 milliseconds")] == [300, 6_000, 50]


def test_folders_do_not_grow_with_the_number_of_batches(spark, scratch_dir):
    offsets = list(range(16))
    for i in offsets:
        golden.messages_df(spark, [i]).coalesce(1).write.parquet(f"{scratch_dir}/topic/{i:02}")
    job = run_live_job(spark, LiveJobConfig(f"{scratch_dir}/live", rocksdb_state=False), ChargeSettings(compact_every=4),
                       source=lambda starts: read_archive_stream(spark, f"{scratch_dir}/topic/*", 1),
                       trigger={"availableNow": True})
    job.metrics.awaitTermination()
    job.rejects.awaitTermination()
    assert job.metrics.lastProgress["batchId"] >= 15
    for table in (job.outputs.counters.table, job.outputs.changes):
        # The table's start, the first batch, the gathered ones, and up to four since.
        assert len([f for f in os.listdir(table.path) if f.startswith("batch_id=")]) <= 7
    counters = {(r.key, r.field): r.value for r in job.outputs.counters.current(spark).collect()}
    assert (counters["RTC:orders", ""], counters["RTC:money", ""]) == ("8", "220.50")
    assert {f: v for (k, f), v in counters.items() if k == "RTC:orderPH"} == {
        hour: str(n) for hour, n in golden.ORDERS_BY_HOUR.items()}
    assert {r.until_offset for r in job.outputs.current_ledger(spark).collect()} == {16}
