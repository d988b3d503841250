"""A stream whose state holds only open hours, on small made-up orders."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
import support
from pyspark.errors import StreamingQueryException

from chargewise.operators.validate import accepted_orders
from chargewise.sources.topic import MESSAGE_SCHEMA, read_archive_stream
from chargewise.streaming.bounded import TOTALS_SCHEMA, BoundedTotals, batch_totals, start_bounded_metrics

START = dt.datetime(2026, 3, 1)


def _orders():
    """Ten days of orders; a few come days late, and a few have a time that is no hour or lies far ahead."""
    rng = random.Random(2)
    rows = []
    for offset in range(400):
        arrived = START + dt.timedelta(minutes=36 * offset)
        notified = arrived - dt.timedelta(hours=rng.choice([0, 0, 0, 1, 26, 120]))
        time = rng.choice([notified.strftime("%Y%m%d%H%M%S000")] * 12 + ["2026-03-04 10:00:00", "20991231230000000"])
        payload = {"serviceName": "reChargeNotifyReq", "bussinessRst": rng.choice(["0000", "1001"]), "chargefee": "1.50",
                   "provinceCode": rng.choice([100, 200]), "receiveNotifyTime": time}
        rows.append((None, json.dumps(payload).encode(), "t", 0, offset, arrived, 1))
    return rows


@pytest.mark.parametrize("in_order", [True, False])
def test_totals_stay_exact_while_the_state_stops_growing(spark, scratch_dir, in_order):
    rows = _orders()
    batches = [rows[i:i + 40] for i in range(0, 400, 40)]
    if not in_order:
        random.Random(3).shuffle(batches)
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/topic/{i:02}")
    totals, sizes, failed = BoundedTotals(f"{scratch_dir}/out").create(spark), [], []

    def fail_twice(batch_id):
        sizes.append(totals.open_totals(spark).count())
        if batch_id in (0, 4) and batch_id not in failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure for the test")

    def run():
        start_bounded_metrics(read_archive_stream(spark, f"{scratch_dir}/topic/*", 1), totals, f"{scratch_dir}/checkpoint",
                              trigger={"availableNow": True}, between_writes=fail_twice).awaitTermination()

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run()
        totals = BoundedTotals(f"{scratch_dir}/out")
    run()
    expected = batch_totals(accepted_orders(spark.createDataFrame(rows, MESSAGE_SCHEMA), carry=["timestamp"]), 24)
    assert support.spark_rows(totals.current(spark)) == support.spark_rows(expected.select(*TOTALS_SCHEMA.fieldNames()))
    # About 40 orders arrive in a day, and hours stay open for a day.
    assert len(sizes) == 12 and max(sizes) < 100
