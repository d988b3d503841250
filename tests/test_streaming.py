"""Streaming scenarios over the golden messages: one landed file per trigger.

File one holds offsets 0-8 (messages 1-9), file two offsets 9-15.
"""

from __future__ import annotations

from decimal import Decimal

import golden
import pytest
import support
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chargewise.operators import facts, metrics, validate
from chargewise.operators.enrich import with_province_name
from chargewise.plans.streams import stream_progress
from chargewise.sinks.versioned import BATCH_COLUMN
from chargewise.sources.dictionary import province_dictionary
from chargewise.sources.ledger import offset_keys
from chargewise.sources.topic import from_start_positions, read_archive_stream
from chargewise.streaming.facts import FactOutputs, start_fact_stream
from chargewise.streaming.metrics import MetricsOutputs, start_metrics_stream, start_rejects_stream

RUN = {"availableNow": True}
FILE_ONE, FILE_TWO = list(range(9)), list(range(9, 16))


def _land(spark, folder, offsets, name):
    golden.messages_df(spark, offsets).coalesce(1).write.parquet(f"{folder}/{name}")


def _source(spark, folder, files_per_trigger=1):
    return read_archive_stream(spark, f"{folder}/*", files_per_trigger)


def _totals_by_batch(spark, outputs):
    rows = (outputs.changes.history(spark).where(F.col("grain") == 3)
            .select(BATCH_COLUMN, "orders", "successes", "money").collect())
    return {r[BATCH_COLUMN]: (r.orders, r.successes, r.money) for r in rows if r[BATCH_COLUMN] >= 0}


def _counters(spark, outputs):
    return {(r.key, r.field): r.value for r in outputs.counters.current(spark).collect()}


def _run_two_files(spark, scratch_dir, **kwargs):
    source = f"{scratch_dir}/topic"
    _land(spark, source, FILE_ONE, "one")
    _land(spark, source, FILE_TWO, "two")
    outputs = MetricsOutputs(f"{scratch_dir}/out").create(spark)
    start_metrics_stream(_source(spark, source), outputs, trigger=RUN, **kwargs).awaitTermination()
    return outputs


def test_running_totals_per_trigger(spark, scratch_dir):
    outputs = _run_two_files(spark, scratch_dir)
    assert _totals_by_batch(spark, outputs) == {
        0: (6, 4, Decimal("180.50")), 1: (8, 6, Decimal("220.50"))}


def test_late_records_update_their_own_hour(spark, scratch_dir):
    outputs = _run_two_files(spark, scratch_dir)
    rows = (outputs.changes.history(spark).where((F.col("grain") == 1) & (F.col("hour") == "2024010110"))
            .select(BATCH_COLUMN, "orders", "money").collect())
    assert {r[BATCH_COLUMN]: (r.orders, r.money) for r in rows} == {
        0: (3, Decimal("80.50")), 1: (5, Decimal("120.50"))}


def test_ledger_saves_the_end_offset_of_each_batch(spark, scratch_dir):
    outputs = _run_two_files(spark, scratch_dir)
    history = (outputs.changes.history(spark).where(F.col("grain") == -1)
               .select(BATCH_COLUMN, "until_offset").collect())
    assert {r[BATCH_COLUMN]: r.until_offset for r in history} == {0: 9, 1: 16}
    ledger = outputs.current_ledger(spark).collect()
    assert [(r.group_id, r.topic, r.partition, r.field, r.until_offset) for r in ledger] == [
        ("charge-rt", "charge-logs", 0, "charge-logs-0", 16)]


def test_hyphenated_topic_field_splits_back(spark, scratch_dir):
    outputs = _run_two_files(spark, scratch_dir)
    ledger = outputs.current_ledger(spark).select(F.lit(1).cast("bigint").alias("write_id"), "field")
    split = offset_keys(ledger).collect()
    assert [(r.topic, r.partition, r.rebuilt) for r in split] == [("charge-logs", 0, "charge-logs-0")]


def test_restart_continues_from_the_checkpoint(spark, scratch_dir):
    source = f"{scratch_dir}/topic"
    outputs = MetricsOutputs(f"{scratch_dir}/out").create(spark)
    _land(spark, source, FILE_ONE, "one")
    start_metrics_stream(_source(spark, source), outputs, trigger=RUN).awaitTermination()
    assert _counters(spark, outputs)[("RTC:orders", "")] == "6"
    _land(spark, source, FILE_TWO, "two")
    start_metrics_stream(_source(spark, source), outputs, trigger=RUN).awaitTermination()
    counters = _counters(spark, outputs)
    assert (counters[("RTC:orders", "")], counters[("RTC:succorder", "")], counters[("RTC:money", "")]) == (
        "8", "6", "220.50")


def test_replayed_batch_counts_once(spark, scratch_dir):
    source = f"{scratch_dir}/topic"
    _land(spark, source, FILE_ONE, "one")
    _land(spark, source, FILE_TWO, "two")
    outputs = MetricsOutputs(f"{scratch_dir}/out").create(spark)
    calls = []

    def fail_second_batch_once(batch_id):
        calls.append(batch_id)
        if batch_id == 1 and calls.count(1) == 1:
            raise RuntimeError("made-up failure for the test")

    query = start_metrics_stream(_source(spark, source), outputs, trigger=RUN, after_publish=fail_second_batch_once)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    start_metrics_stream(_source(spark, source), outputs, trigger=RUN).awaitTermination()
    assert calls.count(1) == 1
    counters = _counters(spark, outputs)
    assert (counters[("RTC:orders", "")], counters[("RTC:money", "")]) == ("8", "220.50")
    assert counters[("RTC:orderPH", "2024010110")] == "5"


def test_seek_reads_from_saved_offsets(spark, scratch_dir):
    source = f"{scratch_dir}/topic"
    _land(spark, source, FILE_ONE, "one")
    _land(spark, source, FILE_TWO, "two")
    starts = spark.createDataFrame([("charge-logs", 0, 9)], "topic string, partition int, start_offset bigint")
    stream = from_start_positions(_source(spark, source), starts, 1000)
    outputs = MetricsOutputs(f"{scratch_dir}/out").create(spark)
    start_metrics_stream(stream, outputs, trigger=RUN).awaitTermination()
    counters = _counters(spark, outputs)
    assert (counters[("RTC:orders", "")], counters[("RTC:money", "")]) == ("2", "40.00")


def test_rejects_are_quarantined_without_stopping(spark, scratch_dir):
    source = f"{scratch_dir}/topic"
    _land(spark, source, list(range(16)), "all")
    outputs = MetricsOutputs(f"{scratch_dir}/out").create(spark)
    stream = _source(spark, source)
    start_metrics_stream(stream, outputs, trigger=RUN).awaitTermination()
    start_rejects_stream(stream, outputs, trigger=RUN).awaitTermination()
    reasons = {r.offset: r.reason for r in outputs.rejects(spark).collect()}
    assert reasons == {11: "malformed_json", 12: "missing_service", 13: "bad_fee", 14: "bad_province",
                       15: "bad_time"}
    assert _counters(spark, outputs)[("RTC:orders", "")] == "8"


def test_fact_stream_equals_batch_summary(spark, scratch_dir):
    source = f"{scratch_dir}/topic"
    _land(spark, source, FILE_ONE, "one")
    _land(spark, source, FILE_TWO, "two")
    dictionary = province_dictionary(golden.dictionary_lines_df(spark)).checkpoint(eager=True)
    outputs = FactOutputs(f"{scratch_dir}/out").create(spark)
    start_fact_stream(_source(spark, source), outputs, dictionary, trigger=RUN).awaitTermination()
    streamed = {(r.request_hour, r.province_name): (r.orders, r.money, r.successes, r.duration_ms)
                for r in outputs.summary.current(spark).collect()}
    assert streamed == golden.FACT_SUMMARY
    named = with_province_name(validate.accepted_orders(golden.messages_df(spark)), dictionary)
    assert facts.order_fact_summary(facts.order_facts(named)).count() == len(streamed)


class RecordingClient:
    """A made-up key-value client that applies writes to a dict."""

    store: dict = {}

    def set(self, key, value):
        RecordingClient.store[(key, "")] = value

    def hset(self, key, field, value):
        RecordingClient.store[(key, field)] = value


def test_reports_are_exported_each_batch(spark, scratch_dir):
    dictionary = province_dictionary(golden.dictionary_lines_df(spark)).checkpoint(eager=True)
    outputs = _run_two_files(spark, scratch_dir, report_dictionary=dictionary)
    hourly = {r.hour: (r.orders, r.money) for r in outputs.exported_hourly(spark).collect()}
    assert hourly == {h: (n, golden.MONEY_BY_HOUR.get(h, Decimal("0.00")))
                      for h, n in golden.ORDERS_BY_HOUR.items()}
    failures = {(r.hour, r.province_code): (r.province_name, r.failures)
                for r in outputs.exported_failures(spark).collect()}
    assert failures == {("2024010110", 200): ("Beta", 1), ("2024010112", 999): (None, 1)}
    batches = {r[BATCH_COLUMN] for r in outputs.reports.history(spark).collect()}
    assert batches == {0, 1}


def test_continuous_trigger_picks_up_new_files_until_stopped(spark, scratch_dir):
    source = f"{scratch_dir}/topic"
    _land(spark, source, FILE_ONE, "one")
    outputs = MetricsOutputs(f"{scratch_dir}/out").create(spark)
    query = start_metrics_stream(_source(spark, source), outputs, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert _counters(spark, outputs)[("RTC:orders", "")] == "6"
        _land(spark, source, FILE_TWO, "two")
        query.processAllAvailable()
        assert _counters(spark, outputs)[("RTC:orders", "")] == "8"
        assert query.isActive
    finally:
        query.stop()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=16, max_size=16))
def test_any_batch_split_gives_the_batch_totals(spark, tmp_path_factory, assignment):
    folder = str(tmp_path_factory.mktemp("split"))
    for part in sorted(set(assignment)):
        _land(spark, f"{folder}/topic", [i for i, a in enumerate(assignment) if a == part], f"p{part}")
    outputs = MetricsOutputs(f"{folder}/out").create(spark)
    start_metrics_stream(_source(spark, f"{folder}/topic"), outputs, trigger=RUN).awaitTermination()
    streamed = sorted(tuple(r) for r in outputs.counters.current(spark).collect())
    expected = metrics.counter_rows(metrics.metrics_rollup(validate.accepted_orders(golden.messages_df(spark))))
    assert streamed == sorted(tuple(r) for r in expected.collect())


def test_stream_progress_accounts_for_every_position(spark):
    folder = support.data_dir("sf0.001")
    rows = sorted(stream_progress(spark, folder).collect())
    positions = spark.read.parquet(f"{folder}/charge_messages.parquet").select(
        "topic", "partition", "offset").distinct().count()
    assert sum(r.input_rows for r in rows) == positions
    assert len({r.batch_id for r in rows}) == len(rows)
    states = [r.state_rows for r in rows]
    assert states == sorted(states) and states[-1] > 0


class PipelinedClient:
    """A made-up client with a pipeline that applies queued writes on execute."""

    def __init__(self):
        self.store, self.queued, self.flushes = {}, [], 0

    def pipeline(self, transaction=False):
        return self

    def set(self, key, value):
        self.queued.append(((key, ""), value))

    def hset(self, key, field, value):
        self.queued.append(((key, field), value))

    def execute(self):
        self.store.update(self.queued)
        self.queued, self.flushes = [], self.flushes + 1
