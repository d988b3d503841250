"""Edge cases of the column functions and ledger readers, checked by brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from chargewise.functions.keys import split_topic_partition
from chargewise.functions.text import equals_ignore_case, is_blank, strict_decimal, strict_int
from chargewise.functions.times import compact_millis, hour_start_millis, request_millis, utc_hour
from chargewise.sources.dictionary import malformed_line_counts, province_dictionary
from chargewise.sources.ledger import ledger_rewinds, offset_keys, offset_ledger


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _millis(text):
    t = dt.datetime.strptime(text, "%Y%m%d%H%M%S%f").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def test_compact_millis_is_strict_and_utc(spark):
    values = ["20260301101112123", "20240229235959999", "20260229000000000", "20261301000000000",
              "20260301240000000", "20260301105960000", "2026030110111212", "2026030110111212x", None,
              "19700101000000000"]
    got = _one(spark, compact_millis, values)
    assert got == [_millis("20260301101112123"), _millis("20240229235959999"), None, None, None, None,
                   None, None, None, 0]


def test_request_millis_uses_the_first_17_characters(spark):
    got = _one(spark, request_millis, ["20240101100000000001", "2024010110000000", None])
    assert got == [_millis("20240101100000000"), None, None]


def test_hour_start_and_utc_hour(spark):
    assert _one(spark, hour_start_millis, ["2024010110", "2024010124", "2024-01-01"]) == [
        _millis("20240101100000000"), None, None]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1_704_103_200_123,)], "ms bigint")
        got = df.select(F.unix_millis(utc_hour(F.timestamp_millis("ms")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1_704_103_200_000


def test_strict_decimal_rounds_half_up_and_rejects_loose_forms(spark):
    values = ["30", "30.00", "-1.005", "1.005", "+30", "0.125", "1,000", "", "1e3", " 30", "abc", None, "30."]
    got = _one(spark, strict_decimal, values)
    assert got == [Decimal("30.00"), Decimal("30.00"), Decimal("-1.01"), Decimal("1.01"), Decimal("30.00"),
                   Decimal("0.13"), None, None, None, None, None, None, None]


def test_strict_int(spark):
    assert _one(spark, strict_int, ["250", "-3", "+7", "NA", "2.5", " 1", "99999999999", None]) == [
        250, -3, 7, None, None, None, None, None]


def test_blank_includes_tab_and_ideographic_space(spark):
    values = ["\t", "　", "   ", "", None, " 0000", "0"]
    assert _one(spark, is_blank, values) == [True, True, True, True, True, False, False]


def test_service_match_ignores_case_but_not_spaces(spark):
    values = ["reChargeNotifyReq", "RECHARGENOTIFYREQ", " reChargeNotifyReq", "payNotifyReq", None]
    got = _one(spark, lambda c: equals_ignore_case(c, "reChargeNotifyReq"), values)
    assert got == [True, True, False, False, None]


def test_topic_partition_split_at_the_last_hyphen(spark):
    fields = ["topup-notify-3", "topup-notify", "a-b-c-12", "x-03", "plain", "t-"]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(fields)], "write_id bigint, field string")
    rows = offset_keys(df).orderBy("write_id").collect()
    assert [(r.topic, r.partition, r.rebuilt) for r in rows] == [
        ("topup-notify", 3, "topup-notify-3"), (None, None, None), ("a-b-c", 12, "a-b-c-12"),
        (None, None, None), (None, None, None), (None, None, None)]
    topic, partition = split_topic_partition(F.col("field"))
    assert df.select(topic, partition).count() == len(fields)


def _commits(spark, rows):
    return spark.createDataFrame(rows, "write_id bigint, group_id string, field string, until_offset string, "
                                       "written_at timestamp")


def test_offset_ledger_takes_the_latest_write(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, "g", "t-0", "10", t), (2, "g", "t-0", "5", t + dt.timedelta(hours=1)),
            (3, "g", "t-1", "7", t), (4, "g", "t-1", "", t), (5, "Some(g)", "t-0", "3", t),
            (6, "g", "t", "9", t)]
    ledger = {(r.group_id, r.topic, r.partition): r.until_offset for r in offset_ledger(_commits(spark, rows)).collect()}
    assert ledger == {("g", "t", 0): 5, ("g", "t", 1): None, ("Some(g)", "t", 0): 3}


def _rewinds_by_brute_force(rows):
    frame = pd.DataFrame(rows, columns=["write_id", "group_id", "field", "until_offset", "written_at"])
    out = []
    for _, group in frame.groupby(["group_id", "field"]):
        latest = None
        for r in group.sort_values(["written_at", "write_id"]).itertuples():
            text = r.until_offset
            value = int(text) if text.lstrip("+-").isdigit() and text not in ("", "+", "-") else None
            if value is None:
                out.append((r.write_id, "invalid", None))
            else:
                if latest is not None and value < latest:
                    out.append((r.write_id, "rewind", latest))
                latest = value
    return sorted(out)


def test_ledger_rewinds_match_brute_force_across_segments(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        value = rng.choice(["", "x", str(rng.randint(0, 60)), str(rng.randint(0, 60)), str(rng.randint(0, 60))])
        written = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 3))
        rows.append((i, rng.choice(["g1", "g2"]), rng.choice(["t-0", "t-1"]), value, written))
    rows.append((400, "g1", "t-0", "5", start))
    rows.append((401, "g1", "t-0", "4", start))
    got = sorted((r.write_id, r.kind, r.previous_offset)
                 for r in ledger_rewinds(_commits(spark, rows), segment="2 hours").collect())
    assert got == _rewinds_by_brute_force(rows)


def test_dictionary_drops_and_counts_malformed_lines(spark):
    # Made-up dictionary lines with a carriage return, blanks, a bad code and a missing name.
    lines = ["190 Kesland\r", "", "   ", "abc Nowhere", "380", "380 Morstad", "140 Østervåg", "110  Double",
             "999 Testland"]
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    names = {r.province_code: r.province_name for r in province_dictionary(df).collect()}
    assert names == {190: "Kesland", 380: "Morstad", 140: "Østervåg", 999: "Testland"}
    counts = {r.problem: r.lines for r in malformed_line_counts(df).collect()}
    assert counts == {"blank": 2, "bad_code": 1, "missing_name": 2}
