"""Parsing, validation and typing of landed topic records.

Every record is decided once, in this order:

1. ``malformed_json``  - the payload is not one JSON object;
2. ``missing_service`` - ``serviceName`` is missing or null;
3. ``filtered``        - another service, or a blank or missing result code;
4. ``bad_fee``         - the fee is not a plain decimal;
5. ``bad_province``    - a province is given but is not an integer;
6. ``bad_time``        - the notification time is missing or under ten characters;
7. ``accepted``        - an order, typed for the metrics.

The filters run before the typed checks, so a filtered record with a bad fee
is not an error. The same decision serves batch and streaming jobs.

Scale: the payload is parsed and typed on the map side, and only the narrow
typed columns cross the shuffle that removes identical landed copies of a
topic position. That shuffle keeps partial aggregation, so even a position
landed many times never gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.functions.payload import is_json_object, parse_payload, payload_columns, payload_text
from chargewise.functions.text import equals_ignore_case, is_blank, strict_decimal, strict_int
from chargewise.functions.times import hour_bucket
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sources.tables import tasks_for_records

POSITION = ["topic", "partition", "offset"]

ACCEPTED = "accepted"
FILTERED = "filtered"
REJECT_REASONS = ["malformed_json", "missing_service", "bad_fee", "bad_province", "bad_time"]

PARSED_FIELDS = ["service_name", "result_code", "fee_text", "notify_time", "province_text", "request_id"]

# Fields that some reports read beside the order columns.
EXTRA_FIELDS = ["gateway"]

ORDER_COLUMNS = ["topic", "partition", "offset", "result_code", "fee", "notify_time", "hour",
                 "province_code", "request_id", "is_success"]


def disposition(settings: ChargeSettings = DEFAULT_SETTINGS) -> Column:
    """The first rule a parsed record meets, as text (see the module doc)."""
    service, result = F.col("service_name"), F.col("result_code")
    fee, province, notify = F.col("fee_text"), F.col("province_text"), F.col("notify_time")
    fee_ok = strict_decimal(fee).isNotNull()
    province_ok = province.isNull() | strict_int(province).isNotNull()
    return (F.when(~F.col("is_object"), F.lit("malformed_json"))
            .when(service.isNull(), F.lit("missing_service"))
            .when(~equals_ignore_case(service, settings.service_name) | is_blank(result), F.lit(FILTERED))
            .when(~fee_ok, F.lit("bad_fee"))
            .when(~province_ok, F.lit("bad_province"))
            .when(notify.isNull() | (F.length(notify) < 10), F.lit("bad_time"))
            .otherwise(F.lit(ACCEPTED)))


def typed_order_columns(settings: ChargeSettings = DEFAULT_SETTINGS) -> list[Column]:
    """Typed fields of an accepted order (meaningful only when accepted)."""
    return [
        strict_decimal(F.col("fee_text")).alias("fee"),
        hour_bucket(F.col("notify_time")).alias("hour"),
        F.coalesce(strict_int(F.col("province_text")), F.lit(0)).alias("province_code"),
        (F.col("result_code") == F.lit(settings.success_code)).alias("is_success"),
    ]


def parse_records(messages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each landed row with its payload parsed into the wire fields.

    The parse runs inside a generator so the optimizer cannot copy the JSON
    parser into every pushed-down predicate: each payload is parsed once.
    ``carry`` lists extra columns to keep (for example ``timestamp``).
    """
    carry = carry or []
    parsed = F.inline(F.array(F.struct(parse_payload(payload_text(F.col("value"))).alias("p"))))
    return (messages.select(*POSITION, *carry, "value", parsed)
            .select(*POSITION, *carry, "value",
                    is_json_object(F.col("p")).alias("is_object"),
                    *payload_columns(F.col("p"))))


def classify(parsed: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds ``disposition`` and the typed order fields to parsed records."""
    return parsed.select("*", disposition(settings).alias("disposition"), *typed_order_columns(settings))


def distinct_positions(df: DataFrame, count_copies: bool = False, whole_records: bool = False) -> DataFrame:
    """One row per (topic, partition, offset); identical landed copies collapse.

    Copies of a position are identical rows, and every derived column is a
    deterministic function of the row, so grouping on all columns is the
    same as grouping on the position. Grouping keys keep the aggregation a
    hash aggregate with a map-side partial step (an aggregate that carried
    text in its buffer would fall back to sorting). ``copies`` counts the
    landed rows of the position when asked. Rows that carry ``whole_records``, payload text
    included, are first dealt to as many tasks as their volume takes, so that no task holds more as the topic grows.
    """
    if whole_records and (tasks := tasks_for_records(df)):
        df = df.repartition(*tasks, *POSITION)
    if count_copies:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return df.distinct()


def classified_records(messages: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS,
                       carry: list[str] | None = None, keep_value: bool = False) -> DataFrame:
    """One classified row per distinct topic position (all dispositions)."""
    rows = classify(parse_records(messages, carry), settings)
    if not keep_value:
        rows = rows.drop("value", *EXTRA_FIELDS)
    return distinct_positions(rows)


def accepted_orders(messages: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS,
                    carry: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Accepted orders, one per distinct topic position.

    ``columns`` names the order columns the caller needs (all by default);
    only those and the position cross the copy-removing shuffle. The filter
    runs before that shuffle, so only accepted orders are exchanged.
    """
    carry = carry or []
    wanted = [c for c in (ORDER_COLUMNS if columns is None else columns) if c not in POSITION]
    rows = (classify(parse_records(messages, carry), settings)
            .where(F.col("disposition") == ACCEPTED)
            .select(*POSITION, *wanted, *[c for c in carry if c not in wanted]))
    return distinct_positions(rows)


def project_orders(messages: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Validated, typed accepted orders (the columns the metrics read)."""
    return accepted_orders(messages, settings).select(*ORDER_COLUMNS)


def parse_events(messages: DataFrame) -> DataFrame:
    """One row per distinct position with the six payload fields as text."""
    return distinct_positions(parse_records(messages).select(*POSITION, "is_object", *PARSED_FIELDS), whole_records=True)


def filter_service(parsed: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Records of the notification interface, matched ignoring case."""
    return parsed.where(F.col("is_object") & equals_ignore_case(F.col("service_name"), settings.service_name))


def filter_result_present(parsed: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Notification records whose result code is present and not blank."""
    return filter_service(parsed, settings).where(~is_blank(F.col("result_code")))


def rejected_events(messages: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Records that cannot be processed, with the first reason they fail."""
    rows = (classify(parse_records(messages, ["timestamp"]), settings)
            .where(F.col("disposition").isin(REJECT_REASONS))
            .select(*POSITION, "timestamp", F.col("disposition").alias("reason"),
                    payload_text(F.col("value")).alias("value_text")))
    return distinct_positions(rows, whole_records=True).select(*POSITION, "timestamp", "reason", "value_text")


def strict_orders(messages: DataFrame, settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Accepted orders, failing the job on the first record that would be rejected.

    The check is fused into the same scan: each rejected record raises with
    its reason, so nothing is published from an input with rejects.
    """
    rows = classify(parse_records(messages), settings)
    guarded = F.when(
        F.col("disposition").isin(REJECT_REASONS),
        F.raise_error(F.concat(F.lit("rejected record: "), F.col("disposition"),
                               F.lit(" at "), F.col("topic"), F.lit("-"),
                               F.col("partition").cast("string"), F.lit("@"),
                               F.col("offset").cast("string"))),
    ).otherwise(F.col("disposition"))
    checked = rows.select("*", guarded.alias("checked")).where(F.col("checked") == ACCEPTED)
    return distinct_positions(checked.select(*ORDER_COLUMNS)).select(*ORDER_COLUMNS)
