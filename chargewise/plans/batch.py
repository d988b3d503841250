"""Batch queries over a folder of landed tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected. They compose the operators in
``chargewise.operators`` and are the queries a user runs from the command
line (``python -m chargewise <query> <folder>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.operators import counters as counter_ops
from chargewise.operators import facts as fact_ops
from chargewise.operators import metrics as metric_ops
from chargewise.operators import positions as position_ops
from chargewise.operators import quality as quality_ops
from chargewise.operators import reports as report_ops
from chargewise.operators import trends as trend_ops
from chargewise.operators import validate
from chargewise.operators.enrich import with_province_name
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sources import ledger as ledger_src
from chargewise.sources import tables
from chargewise.sources.dictionary import for_join
from chargewise.sources.dictionary import province_dictionary as dictionary_from_lines

POSITION = validate.POSITION


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed records, spread over the cores when the scan is too narrow to parse in parallel."""
    return tables.spread(tables.charge_messages(spark, base_dir))


def _orders(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS,
            carry: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    return validate.accepted_orders(_messages(spark, base_dir), settings, carry, columns)


# Order columns each family of queries reads; only these cross the copy-removing shuffle.
_METRIC_INPUT = metric_ops.METRIC_INPUT_COLUMNS
_DURATION_INPUT = ["is_success", "notify_time", "request_id"]
_MONEY_INPUT = ["fee", "is_success"]


def spreaded_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed records, ready for payload parsing on every core."""
    return _messages(spark, base_dir)


def report_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders with the columns the hourly and failure reports read."""
    return _orders(spark, base_dir, columns=_METRIC_INPUT)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed records as scanned, for queries that do not parse payloads."""
    return tables.charge_messages(spark, base_dir)


def _dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dictionary_from_lines(tables.province_lines(spark, base_dir))


# Records, parsing and validation


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and value bytes as text, one row per topic position."""
    return position_ops.decode_messages(_raw(spark, base_dir))


def dedup_landed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records without identical copies, with the copy count."""
    return position_ops.dedup_landed_records(_raw(spark, base_dir))


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads parsed into the six wire fields as text."""
    return validate.parse_events(_messages(spark, base_dir))


def filter_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the notification interface."""
    parsed = validate.parse_events(_messages(spark, base_dir))
    return validate.filter_service(parsed).select(*POSITION, "service_name", "result_code")


def filter_result_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification records with a non-blank result code."""
    parsed = validate.parse_events(_messages(spark, base_dir))
    return validate.filter_result_present(parsed).select(*POSITION, "result_code")


def hour_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour bucket of every payload's notification time."""
    return position_ops.notification_hours(_messages(spark, base_dir))


def project_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated and typed accepted orders."""
    return validate.project_orders(_messages(spark, base_dir))


def classify_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success or failure of each accepted order."""
    return _orders(spark, base_dir, columns=["result_code", "is_success"]).select(
        *POSITION, "result_code", "is_success")


def realised_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    """The money each accepted order brought in."""
    return fact_ops.with_realised_fee(_orders(spark, base_dir, columns=["is_success", "fee"])).select(
        *POSITION, "is_success", "realised_fee")


def rejected_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be processed, with the first failing check."""
    return validate.rejected_events(_messages(spark, base_dir))


def strict_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders, failing the job on the first rejected record."""
    return validate.strict_orders(_messages(spark, base_dir))


def message_disposition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, filtered and rejected records per topic partition."""
    return quality_ops.message_disposition_counts(_messages(spark, base_dir))


def ingest_rejects_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, filtered and rejected records per arrival hour."""
    return quality_ops.ingest_rejects_by_hour(_messages(spark, base_dir))


def landing_copy_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical landed copies per topic partition and arrival day."""
    return quality_ops.landing_copy_rate(_raw(spark, base_dir))


# Times, durations and facts


def epoch_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification and request times as epoch milliseconds."""
    orders = _orders(spark, base_dir, columns=["notify_time", "request_id"])
    return fact_ops.with_epoch_millis(orders).select(*POSITION, "notify_ms", "request_ms")


def order_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request-to-notification time of successful orders."""
    orders = _orders(spark, base_dir, columns=_DURATION_INPUT)
    return fact_ops.with_duration(orders).select(*POSITION, "is_success", "duration_ms")


def province_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One name per province code from the dictionary lines."""
    return _dictionary(spark, base_dir)


def enrich_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders with their province name."""
    named = with_province_name(_orders(spark, base_dir, columns=["province_code"]), _dictionary(spark, base_dir))
    return named.select(*POSITION, "province_code", "province_name")


def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact per accepted order."""
    orders = _orders(spark, base_dir, columns=[*_DURATION_INPUT, "fee", "province_code"])
    return fact_ops.order_facts(with_province_name(orders, _dictionary(spark, base_dir)))


def order_fact_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order facts summed per request hour and province name."""
    return fact_ops.order_fact_summary(order_facts(spark, base_dir))


# The seven metrics


def total_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_ops.total_orders(_orders(spark, base_dir, columns=[]))


def total_successes(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_ops.total_successes(_orders(spark, base_dir, columns=["is_success"]))


def total_money(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_ops.total_money(_orders(spark, base_dir, columns=_MONEY_INPUT))


def orders_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_ops.orders_by_hour(_orders(spark, base_dir, columns=["hour"]))


def orders_by_hour_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_ops.orders_by_hour_province(_orders(spark, base_dir, columns=["hour", "province_code"]))


def money_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_ops.money_by_hour(_orders(spark, base_dir, columns=["hour", *_MONEY_INPUT]))


def failures_by_hour_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_ops.failures_by_hour_province(
        _orders(spark, base_dir, columns=["hour", "province_code", "is_success"]))


def metrics_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven metrics at three grains in one aggregation."""
    return metric_ops.metrics_rollup(_orders(spark, base_dir, columns=_METRIC_INPUT))


def counter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven metrics as key-value counter rows."""
    return metric_ops.counter_rows(metric_ops.metrics_rollup(_orders(spark, base_dir, columns=_METRIC_INPUT)))


# Reports


def hourly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and money per notification hour."""
    return report_ops.hourly_report(_orders(spark, base_dir, columns=["hour", *_MONEY_INPUT]))


def failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per hour and province with names."""
    return report_ops.failure_report(_orders(spark, base_dir, columns=_METRIC_INPUT), _dictionary(spark, base_dir))


def province_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.province_success_rate(_orders(spark, base_dir, columns=_METRIC_INPUT),
                                            _dictionary(spark, base_dir))


def daily_province_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.daily_province_summary(_orders(spark, base_dir, columns=_METRIC_INPUT))


def failure_code_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.failure_code_breakdown(_orders(spark, base_dir, columns=["hour", "result_code", "is_success"]))


def cross_hour_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.cross_hour_orders(_orders(spark, base_dir, columns=["hour", "request_id"]))


def unmapped_province_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.unmapped_province_orders(_orders(spark, base_dir, columns=_METRIC_INPUT),
                                               _dictionary(spark, base_dir))


def resent_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.resent_requests(_orders(spark, base_dir, carry=["timestamp"], columns=["request_id", "is_success"]))


def hourly_distinct_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.hourly_distinct_requests(_orders(spark, base_dir, columns=["hour", "request_id"]))


def delivery_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.delivery_delay_quantiles(
        _orders(spark, base_dir, carry=["timestamp"], columns=["hour", "notify_time"]))


def duration_quantiles_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = _orders(spark, base_dir, columns=[*_DURATION_INPUT, "province_code"])
    return report_ops.duration_quantiles_by_province(orders, _dictionary(spark, base_dir))


def late_orders_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per hour and those that arrived after their hour ended."""
    return report_ops.late_orders_by_hour(_orders(spark, base_dir, carry=["timestamp"], columns=["hour"]))


def resend_corrected_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and money per hour, with and without notifications that the producer sent again."""
    messages = _messages(spark, base_dir).withColumn("payload_id", F.unhex(F.sha2("value", 256)))
    return report_ops.resend_corrected_report(
        validate.accepted_orders(messages, carry=["payload_id"], columns=["hour", *_MONEY_INPUT]))


def province_failure_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate per hour and province against the 24 hours before."""
    orders = _orders(spark, base_dir, columns=["hour", "province_code", "is_success"])
    return trend_ops.province_failure_trend(orders, _dictionary(spark, base_dir))


def gateway_failure_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed and all orders per hour and gateway."""
    return trend_ops.gateway_failure_breakdown(_orders(spark, base_dir, columns=["hour", "gateway", "is_success"]))


def gateway_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches in which every order of a gateway failed."""
    return trend_ops.gateway_outages(_orders(spark, base_dir, columns=["gateway", "notify_time", *_MONEY_INPUT]))


def hourly_report_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours where the stored relational hourly report differs from the landed records."""
    return report_ops.hourly_report_drift(report_ops.hourly_report(_orders(spark, base_dir, columns=_METRIC_INPUT)),
                                          tables.hourly_report_store(spark, base_dir))


# Offsets and the ledger


def offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return position_ops.offset_ranges(_raw(spark, base_dir))


def offset_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_src.offset_keys(tables.offset_commits(spark, base_dir))


def offset_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_src.offset_ledger(tables.offset_commits(spark, base_dir))


def ledger_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_src.ledger_rewinds(tables.offset_commits(spark, base_dir))


def scan_from_offsets(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Records at or after the consumer group's saved positions."""
    starts = ledger_src.start_positions(tables.offset_commits(spark, base_dir), settings.group_id)
    return position_ops.scan_from_offsets(_raw(spark, base_dir), starts, settings.broadcast_max_rows)


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger = ledger_src.offset_ledger(tables.offset_commits(spark, base_dir))
    return position_ops.consumer_lag(ledger, position_ops.offset_ranges(_raw(spark, base_dir)))


def ledger_ahead_of_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved positions that lie beyond the landed topic, by the ledger with its latest writes."""
    ledger = ledger_src.offset_ledger(tables.offset_commits(spark, base_dir), tables.recent_commits(spark, base_dir))
    return position_ops.ledger_ahead_of_topic(ledger, position_ops.landed_ends(_raw(spark, base_dir)))


def resumed_messages(spark: SparkSession, base_dir: str, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Landed records a consumer group has not yet processed (all columns)."""
    starts = ledger_src.start_positions(tables.offset_commits(spark, base_dir), settings.group_id)
    return (_raw(spark, base_dir)
            .join(for_join(starts, settings.broadcast_max_rows), ["topic", "partition"], "inner")
            .where(F.col("offset") >= F.col("start_offset"))
            .drop("start_offset"))


# The counter store


def counter_readback(spark: SparkSession, base_dir: str) -> DataFrame:
    return counter_ops.counter_readback(tables.counter_snapshot(spark, base_dir))


def stored_hourly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return counter_ops.stored_hourly_report(tables.counter_snapshot(spark, base_dir))


def stored_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return counter_ops.stored_failure_report(tables.counter_snapshot(spark, base_dir),
                                             _dictionary(spark, base_dir))


def counter_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    return counter_ops.counter_invariants(tables.counter_snapshot(spark, base_dir))


def counter_snapshot_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records' counters added onto the stored snapshot."""
    return counter_ops.counter_snapshot_merge(tables.counter_snapshot(spark, base_dir),
                                              counter_rows(spark, base_dir))
