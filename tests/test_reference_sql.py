"""Every exact batch query against its DuckDB reference SQL.

The SQL parses payloads with DuckDB's JSON reader, so the two sides share no
parser. Runs over the smallest scale and over the copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest
import support

from chargewise.operators import metrics, validate
from chargewise.plans import batch, jobs, streams
from chargewise.plans.reference_sql import reference_sql_names


def _resumed_counter_rows(spark, folder):
    orders = validate.accepted_orders(batch.resumed_messages(spark, folder))
    return metrics.counter_rows(metrics.metrics_rollup(orders))


QUERIES = {name: getattr(batch, name) for name in reference_sql_names() if hasattr(batch, name)}
QUERIES.update({
    "resumed_counter_rows": _resumed_counter_rows,
    "resumed_hourly_report": jobs.resume_from_ledger,
    "merged_hourly_report": jobs.relational_report_export,
    "bounded_state_metrics": streams.bounded_state_metrics,
    "point_in_time_restore": jobs.point_in_time_restore,
    "order_table_load": jobs.order_table_load,
    "quarantine_recovery": jobs.quarantine_recovery,
    "incremental_report_update": jobs.incremental_report_update,
})


def test_every_reference_sql_has_a_query():
    missing = [n for n in reference_sql_names() if n not in QUERIES and n != "final_ledger"]
    assert missing == []


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return support.data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return support.duckdb_over(folder)
