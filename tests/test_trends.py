"""Failure trends, outages, re-sends and reports kept up to date, on small made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargewise.operators import positions, reports, trends
from chargewise.plans import jobs
from chargewise.sources.ledger import offset_ledger

NOON = dt.datetime(2026, 3, 1, 12)


def test_hours_without_orders_take_up_room_in_the_trend(spark):
    orders = [("2026030100", True), ("2026030100", False), ("2026030103", False), ("2026030200", False), ("2026030201", True),
              ("2026030305", True), ("2026-03-03", False), ("2026023000", False)]
    rows = spark.createDataFrame([(h, 7, s) for h, s in orders], "hour string, province_code int, is_success boolean")
    names = spark.createDataFrame([(8, "Elsewhere")], "province_code int, province_name string")
    found = {r.hour: (r.prior_orders, r.prior_failures, r.prior_failure_rate)
             for r in trends.province_failure_trend(rows, names).collect()}
    assert found == {"2026030100": (0, 0, None), "2026030103": (2, 1, 0.5), "2026030200": (3, 2, 2 / 3),
                     "2026030201": (2, 2, 1.0), "2026030305": (0, 0, None)}


@pytest.mark.parametrize("piece_millis", [1, 50, 600_000])
def test_outages_do_not_depend_on_how_time_is_cut(spark, piece_millis):
    rng = random.Random(piece_millis)
    rows = [(rng.choice(["a", "b ", None]), rng.random() < 0.3, Decimal(rng.randint(-2, 9)), rng.randint(0, 400))
            for _ in range(500)]
    rows += [("c", False, Decimal(1), t) for t in (5, 5, 5)] + [("d", False, Decimal(1), 5), ("d", False, Decimal(1), 6)]
    start = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    expected = set()
    for gateway in ("a", "b ", "c", "d"):
        run = []
        ordered = sorted((ms, not ok, fee) for g, ok, fee, ms in rows if g == gateway)
        for ms, failed, fee in [*ordered, (None, False, None)]:
            if failed:
                run.append((ms, fee))
                continue
            if len(run) >= 3:
                expected.add((gateway, start + run[0][0], start + run[-1][0], None if ms is None else start + ms, len(run),
                              sum(f for _, f in run)))
            run = []
    table = spark.createDataFrame([(g, ok, fee, f"20260301120000{ms:03}") for g, ok, fee, ms in rows],
                                  "gateway string, is_success boolean, fee decimal(18,2), notify_time string")
    found = trends.gateway_outages(table, piece_millis=piece_millis).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_sending_again_changes_only_the_published_figures(spark):
    first = [("h", b"1", Decimal(5), True), ("h", b"2", Decimal(7), False), ("h", b"3", Decimal(-1), True)]
    schema = "hour string, payload_id binary, fee decimal(18,2), is_success boolean"
    report = lambda rows: tuple(reports.resend_corrected_report(spark.createDataFrame(rows, schema)).first())
    assert report(first) == ("h", 3, 3, Decimal(4), Decimal(4))
    assert report(first + first[:2] * 4) == ("h", 11, 3, Decimal(24), Decimal(4))


def test_a_second_update_adds_nothing(spark, scratch_dir):
    stored = spark.createDataFrame([("a", 10, Decimal(100), NOON), ("b", 5, None, NOON), ("c", 1, Decimal(1), NOON)],
                                   "hour string, orders bigint, money decimal(18,2), updated_at timestamp")
    later = NOON + dt.timedelta(hours=1)
    orders = spark.createDataFrame(
        [("a", Decimal(3), True, NOON), ("a", Decimal(4), True, later), ("b", Decimal(5), True, later),
         ("new", Decimal(6), False, NOON)], "hour string, fee decimal(18,2), is_success boolean, timestamp timestamp")
    update = lambda rows: {r.hour: tuple(r)[1:] for r in jobs.incremental_report_update_job(
        f"{scratch_dir}/hourly", stored, rows).collect()}
    expected = {"a": (11, Decimal(104), 1, later), "b": (6, None, 1, later), "c": (1, Decimal(1), 0, NOON),
                "new": (1, Decimal(0), 1, NOON)}
    assert update(orders) == expected
    assert update(orders) == {hour: (*r[:2], 0, r[3]) for hour, r in expected.items()}
    # One late order is added to its hour; the rest of the hour stays as it is stored.
    after = later + dt.timedelta(hours=1)
    assert update(orders.limit(1).withColumn("timestamp", F.lit(after)))["a"] == (12, Decimal(107), 1, after)


def test_positions_ahead_of_the_topic(spark):
    schema = "write_id bigint, group_id string, field string, until_offset string, written_at timestamp"
    log = lambda rows: spark.createDataFrame([(i, "g", f, o, NOON) for i, (f, o) in enumerate(rows)], schema)
    before = log([("t-a-0", "50"), ("t-a-1", "50"), ("t-a-2", "50"), ("t-a-3", "0"), ("t-a-4", "3"), ("t-a-5", "11")])
    after = log([("t-a-1", "10"), ("t-a-2", ""), ("t-a-05", "99")])
    landed = spark.createDataFrame([("t-a", p, 9) for p in (0, 1, 2, 5)], "topic string, partition int, offset bigint")
    found = positions.ledger_ahead_of_topic(offset_ledger(before, after), positions.landed_ends(landed)).collect()
    assert {(r.partition, r.saved_offset, r.end_offset, r.ahead) for r in found} == {
        (0, 50, 10, 40), (4, 3, None, None), (5, 11, 10, 1)}
