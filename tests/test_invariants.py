"""Property tests: random landed records against a plain-Python reading of the rules.

Payloads are made up by the strategy below; copies of positions, producer
re-sends, odd codes, fees and times are all drawn.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargewise.operators import metrics, quality, validate
from chargewise.sources.topic import MESSAGE_SCHEMA

SERVICES = ["reChargeNotifyReq", "RECHARGENOTIFYREQ", " reChargeNotifyReq", "sendRechargeReq", None]
RESULTS = ["0000", "0000", "1001", " 0000", "0", "\t", "　", "", None]
FEES = ["30.00", "30", 30, 50.5, "0", "-5.25", "0.125", "abc", "1,000", "", None]
TIMES = ["20260301101112123", "20260301235959999", "2026-03-01 10:11:12", "2026030", None]
PROVINCES = ["250", 250, "0", "999", "NA", None, "400"]
MISSING = object()


def _payload(service, result, fee, time, province, cut):
    fields = {"serviceName": service, "bussinessRst": result, "chargefee": fee,
              "receiveNotifyTime": time, "provinceCode": province, "RequestId": "20260301101100000123456"}
    text = json.dumps({k: v for k, v in fields.items() if v is not MISSING}, ensure_ascii=False)
    return text[: len(text) // 2] if cut else text


record = st.tuples(
    st.sampled_from(SERVICES + [MISSING]), st.sampled_from(RESULTS + [MISSING]), st.sampled_from(FEES),
    st.sampled_from(TIMES), st.sampled_from(PROVINCES + [MISSING]), st.booleans(),
    st.integers(min_value=0, max_value=2), st.integers(min_value=1, max_value=3),
)


def _text(v):
    if v is None or v is MISSING:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _decide(service, result, fee, time, province):
    """Plain-Python reading of the validation rules for one parsed payload."""
    service, result, fee, time, province = map(_text, (service, result, fee, time, province))
    if service is None:
        return "missing_service", None
    if service.lower() != "rechargenotifyreq" or result is None or result.strip(" \t　") == "":
        return "filtered", None
    if fee is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", fee):
        return "bad_fee", None
    if province is not None and not re.fullmatch(r"[+-]?[0-9]+", province):
        return "bad_province", None
    if time is None or len(time) < 10:
        return "bad_time", None
    amount = Decimal(fee).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return "accepted", (time[:10], int(province) if province is not None else 0, amount, result == "0000")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=0, max_size=40))
def test_metrics_match_a_plain_reading(spark, records):
    rows, expected = [], {}
    base = dt.datetime(2026, 3, 1)
    for offset, (service, result, fee, time, province, cut, partition, copies) in enumerate(records):
        payload = _payload(service, result, fee, time, province, cut)
        for _ in range(copies):
            rows.append((None, payload.encode(), "topup-notify", partition, offset, base, 1))
        expected[(partition, offset)] = ("malformed_json", None) if cut else _decide(
            service, result, fee, time, province)
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)

    decided = {(r.partition, r.offset): r.disposition
               for r in validate.classified_records(messages).select("partition", "offset", "disposition").collect()}
    assert decided == {k: v[0] for k, v in expected.items()}

    orders = [v[1] for v in expected.values() if v[0] == "accepted"]
    rollup = metrics.metrics_rollup(validate.accepted_orders(messages)).collect()
    total = [r for r in rollup if r.grain == 3][0]
    assert total.orders == len(orders)
    assert total.successes == sum(1 for o in orders if o[3])
    assert total.money == sum((o[2] for o in orders if o[3]), Decimal("0.00"))
    by_hour = Counter(o[0] for o in orders)
    assert {r.hour: r.orders for r in rollup if r.grain == 1} == dict(by_hour)
    cells = {(r.hour, r.province_code): (r.orders, r.failures) for r in rollup if r.grain == 0}
    assert sum(o for o, _ in cells.values()) == total.orders
    assert total.successes + sum(f for _, f in cells.values()) == total.orders
    assert sum(r.money for r in rollup if r.grain == 1) == total.money

    accounted = quality.message_disposition_counts(messages).agg(F.sum("records"), F.sum("landed_rows")).first()
    assert (accounted[0] or 0, accounted[1] or 0) == (len(expected), len(rows))
