"""Topic positions: decoding, copies, consumed ranges, resumption and lag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.payload import parse_payload, payload_text
from chargewise.functions.times import hour_bucket
from chargewise.operators.validate import POSITION, distinct_positions
from chargewise.sources.dictionary import for_join
from chargewise.sources.topic import MESSAGE_COLUMNS


def dedup_landed_records(messages: DataFrame) -> DataFrame:
    """One row per topic position with all its columns and its landed copy count.

    Producer re-sends (the same payload at another offset) are separate
    positions and all stay.
    """
    return distinct_positions(messages.select(*MESSAGE_COLUMNS), count_copies=True, whole_records=True).select(
        *MESSAGE_COLUMNS, "copies")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, one row per topic position."""
    decoded = messages.select(*POSITION, "timestamp",
                              F.col("key").cast("string").alias("key_text"),
                              payload_text(F.col("value")).alias("value_text"))
    return distinct_positions(decoded, whole_records=True).select(*POSITION, "timestamp", "key_text", "value_text")


def notification_hours(messages: DataFrame) -> DataFrame:
    """The hour bucket of every record whose payload carries a notification time."""
    parsed = F.inline(F.array(F.struct(parse_payload(payload_text(F.col("value"))).alias("p"))))
    rows = (messages.select(*POSITION, parsed)
            .select(*POSITION, F.col("p.receiveNotifyTime").alias("notify_time"),
                    F.col("p._corrupt_payload").alias("corrupt"))
            .where(F.col("notify_time").isNotNull() & F.col("corrupt").isNull())
            .select(*POSITION, "notify_time", hour_bucket(F.col("notify_time")).alias("hour")))
    return distinct_positions(rows)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: first offset, exclusive end and distinct offsets read."""
    positions = distinct_positions(messages.select(*POSITION))
    return (positions.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("records")))


def scan_from_offsets(messages: DataFrame, starts: DataFrame, broadcast_max_rows: int) -> DataFrame:
    """Records at or after each saved start offset, for partitions with one.

    ``starts`` has one row per saved topic partition, so it is broadcast
    after a row-count check; the scan side is never shuffled for the join.
    """
    picked = (messages.select(*POSITION, "timestamp")
              .join(for_join(starts, broadcast_max_rows), ["topic", "partition"], "inner")
              .where(F.col("offset") >= F.col("start_offset"))
              .select(*POSITION, "timestamp"))
    return distinct_positions(picked)


def positions_at(messages: DataFrame, moment: dt.datetime) -> DataFrame:
    """Per topic partition, the first offset that arrived at or after a moment, or the end if none did."""
    return (messages.groupBy("topic", "partition")
            .agg(F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(moment), F.col("offset"))), F.max("offset") + 1)
                 .alias("start_offset")))


def landed_ends(messages: DataFrame) -> DataFrame:
    """The exclusive end offset of every landed topic partition."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def ledger_ahead_of_topic(ledger: DataFrame, ends: DataFrame) -> DataFrame:
    """Saved positions beyond what has landed: offsets that a group claims to have read, but that never arrived.

    A partition of which nothing landed has no end to compare with, so any position above 0 is reported.
    """
    saved = F.col("until_offset")
    ahead = (saved > F.col("end_offset")) | (F.col("end_offset").isNull() & (saved > 0))
    return (ledger.join(ends, ["topic", "partition"], "left").where(ahead)
            .select("group_id", "topic", "partition", saved.alias("saved_offset"), "end_offset",
                    (saved - F.col("end_offset")).alias("ahead"), "written_at"))


def consumer_lag(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """How far each group's saved position trails the end of the landed topic."""
    return (ledger.join(ranges.select("topic", "partition", F.col("until_offset").alias("end_offset")),
                        ["topic", "partition"], "inner")
            .select("group_id", "topic", "partition", F.col("until_offset").alias("saved_offset"),
                    "end_offset", (F.col("end_offset") - F.col("until_offset")).alias("lag")))

