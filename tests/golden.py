"""Hand-written golden messages and dictionary lines with their expected results.

All rows are made up for the tests. Each message is one landed topic record
on topic ``charge-logs``, partition 0, offsets 0-15.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from chargewise.sources.topic import MESSAGE_SCHEMA

TOPIC = "charge-logs"

# Made-up payloads: successes, failures, filtered and rejected records.
MESSAGES = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"30.00","receiveNotifyTime":"20240101100001500","provinceCode":"100","RequestId":"20240101100000000001"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":50.5,"receiveNotifyTime":"20240101105959999","provinceCode":100,"RequestId":"20240101105958000002","extra":{"a":1}}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"1001","chargefee":"20","receiveNotifyTime":"20240101103000000","provinceCode":"200","RequestId":"20240101102955000003"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"100","receiveNotifyTime":"20240101110002000","provinceCode":"200","RequestId":"20240101105959000004"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":" 0000","chargefee":"10","receiveNotifyTime":"20240101120005000","provinceCode":"999","RequestId":"20240101120000000005"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"0","receiveNotifyTime":"20240102000000250","RequestId":"20240101235959750006"}',
    '{"serviceName":"otherReq","bussinessRst":"0000","chargefee":"abc"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"\\t"}',
    '{"serviceName":"reChargeNotifyReq"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"10","receiveNotifyTime":"20240101101501000","provinceCode":"100","RequestId":"20240101101500000010"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"30.00","receiveNotifyTime":"20240101100001500","provinceCode":"100","RequestId":"20240101100000000001"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":',
    '{"bussinessRst":"0000","chargefee":"1","receiveNotifyTime":"20240101100000000","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"1001","receiveNotifyTime":"20240101100000000","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1","receiveNotifyTime":"20240101100000000","provinceCode":"x"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1","receiveNotifyTime":"2024","provinceCode":"100"}',
]

# Made-up dictionary: a code listed twice (the later line wins) and an extra token.
DICTIONARY_LINES = ["100 Alpha", "200 Old", "200 Beta", "300 Gamma extra"]

EXPECTED_DISPOSITION = {
    0: "accepted", 1: "accepted", 2: "accepted", 3: "accepted", 4: "accepted", 5: "accepted",
    6: "filtered", 7: "filtered", 8: "filtered", 9: "accepted", 10: "accepted",
    11: "malformed_json", 12: "missing_service", 13: "bad_fee", 14: "bad_province", 15: "bad_time",
}

TOTALS = {"orders": 8, "successes": 6, "money": Decimal("220.50")}

ORDERS_BY_HOUR = {"2024010110": 5, "2024010111": 1, "2024010112": 1, "2024010200": 1}
MONEY_BY_HOUR = {"2024010110": Decimal("120.50"), "2024010111": Decimal("100.00"),
                 "2024010200": Decimal("0.00")}
ORDERS_BY_HOUR_PROVINCE = {("2024010110", 100): 4, ("2024010110", 200): 1, ("2024010111", 200): 1,
                           ("2024010112", 999): 1, ("2024010200", 0): 1}
FAILURES_BY_HOUR_PROVINCE = {("2024010110", 200): 1, ("2024010112", 999): 1}
FACT_SUMMARY = {
    ("2024010110", "Alpha"): (4, Decimal("120.50"), 4, 5999),
    ("2024010110", "Beta"): (2, Decimal("100.00"), 1, 3000),
    ("2024010112", None): (1, Decimal("0.00"), 0, 0),
    ("2024010123", None): (1, Decimal("0.00"), 1, 500),
}

BASE_TIME = dt.datetime(2024, 1, 2, 12, 0, 0)


def message_rows(offsets: range | list[int] | None = None, partition: int = 0, topic: str = TOPIC) -> list[tuple]:
    """Topic records for the golden messages at the given offsets."""
    picked = range(len(MESSAGES)) if offsets is None else offsets
    return [(None, MESSAGES[i].encode("utf-8"), topic, partition, i, BASE_TIME + dt.timedelta(seconds=i), 1)
            for i in picked]


def messages_df(spark: SparkSession, offsets=None) -> DataFrame:
    return spark.createDataFrame(message_rows(offsets), MESSAGE_SCHEMA)


def dictionary_lines_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(DICTIONARY_LINES)],
                                 "line_no bigint, line string")
