"""Shape of the physical plans: one parse, pruned scans, broadcast lookups, one pass."""

from __future__ import annotations

import contextlib
import io

import support

from chargewise.plans import batch, streams
from chargewise.session import in_file_system
from chargewise.settings import DEFAULT_SETTINGS
from chargewise.sources.tables import FEW_TASKS, spread


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("Location:") and table in line)


def test_payloads_are_parsed_once_and_scans_are_pruned(spark):
    folder = support.data_dir("sf0.001")
    for query in (batch.hourly_report, batch.failure_report, batch.rejected_events, batch.metrics_rollup):
        plan = _plan(query(spark, folder))
        generators = [line for line in plan.splitlines() if line.startswith("Arguments: inline(array(struct(p, ")]
        assert len(generators) == 1 and plan.count("from_json") == generators[0].count("from_json"), query.__name__
        schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<value")]
        assert schemas and all("key:" not in s and "timestampType" not in s for s in schemas), query.__name__


def test_scans_of_many_partitions_are_parsed_where_they_are_read(spark):
    assert "RoundRobinPartitioning" in _plan(spread(spark.range(0, 100, 1, 1)))
    assert "RoundRobinPartitioning" not in _plan(spread(spark.range(0, 100, 1, FEW_TASKS + 1)))


def test_rollup_reads_the_records_once(spark):
    plan = _plan(batch.metrics_rollup(spark, support.data_dir("sf0.001")))
    assert _scans_of(plan, "charge_messages") == 1
    assert plan.count("Expand") >= 1


def test_small_sides_are_broadcast(spark):
    folder = support.data_dir("sf0.001")
    for query in (batch.failure_report, batch.enrich_province, batch.scan_from_offsets,
                  batch.unmapped_province_orders):
        assert "BroadcastHashJoin" in _plan(query(spark, folder)), query.__name__


def test_copy_removal_is_a_hash_aggregate(spark):
    plan = _plan(batch.orders_by_hour(spark, support.data_dir("sf0.001")))
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate") >= 4


def test_streams_of_small_batches_start_with_few_state_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with streams._state_partitions(spark, 1):
        assert spark.conf.get(key) == "1"
    with streams._state_partitions(spark):
        assert spark.conf.get(key) == str(spark.sparkContext.defaultParallelism)
    assert spark.conf.get(key) == before


def test_the_capped_live_job_keeps_its_state_in_few_partitions(spark):
    outputs = streams._run_metrics(spark, support.data_dir("sf0.001"), "few-partitions", DEFAULT_SETTINGS, resume=True)
    files, pattern = in_file_system(spark, f"{outputs.checkpoint('metrics')}/state/0/[0-9]*")
    assert len(files.globStatus(pattern)) == 1
