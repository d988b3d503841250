"""The consumer-offset ledger: writes of ``(group_id, field, until_offset)``.

The live job saves, per consumer group, the exclusive end offset of each
topic partition it has processed under the field ``topic-partition``. These
readers turn the write log into current positions and audit it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.functions.keys import split_topic_partition, topic_partition_field
from chargewise.functions.text import strict_bigint


def offset_keys(commits: DataFrame) -> DataFrame:
    """Each ledger write with its field split into topic and partition.

    ``rebuilt`` joins them again, so it equals ``field`` whenever it is set.
    """
    topic, partition = split_topic_partition(F.col("field"))
    return (commits.select("write_id", "field", topic.alias("topic"), partition.alias("partition"))
            .withColumn("rebuilt", topic_partition_field(F.col("topic"), F.col("partition"))))


def offset_ledger(commits: DataFrame, *later_logs: DataFrame) -> DataFrame:
    """Each group's current saved end offset per topic partition.

    The current value is the write with the latest ``written_at`` (ties to
    the larger ``write_id``), even when it is lower than an earlier value.
    ``later_logs`` continue the ledger: a position that any of them writes is
    taken from the last that does, whatever the earlier logs say. Computed as one partial aggregation, so a hot group never lands whole in
    one task.
    """
    topic, partition = split_topic_partition(F.col("field"))
    order = F.struct("log", "written_at", "write_id")
    latest = F.max_by(F.struct("until_offset", "written_at"), order)
    writes = [log.select("group_id", topic.alias("topic"), partition.alias("partition"), "until_offset", "written_at",
                         "write_id", F.lit(i).alias("log")) for i, log in enumerate((commits, *later_logs))]
    return (reduce(DataFrame.unionByName, writes)
            .where(F.col("topic").isNotNull())
            .groupBy("group_id", "topic", "partition")
            .agg(latest.alias("current"))
            .select("group_id", "topic", "partition",
                    strict_bigint(F.col("current.until_offset")).alias("until_offset"),
                    F.col("current.written_at").alias("written_at")))


def start_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """(topic, partition, start_offset) a group resumes from; unset values are skipped."""
    return (offset_ledger(commits)
            .where((F.col("group_id") == group_id) & F.col("until_offset").isNotNull())
            .select("topic", "partition", F.col("until_offset").alias("start_offset")))


def ledger_rewinds(commits: DataFrame, segment: str = "1 hour") -> DataFrame:
    """Writes that cleared a saved position or moved it backwards.

    Per (group_id, field), in order of (written_at, write_id): a write whose
    value is not an integer is ``invalid``; an integer lower than the latest
    earlier integer value is a ``rewind`` and reports that earlier value.

    The running "latest earlier value" is a segmented scan so one busy field
    never has to sit in a single task: writes are cut into time segments, a
    window finds the previous value inside each segment, and each segment's
    carry-in comes from a window over the small per-segment summary.
    """
    seg_millis = _interval_millis(segment)
    rows = commits.select(
        "write_id", "group_id", "field", "until_offset", "written_at",
        strict_bigint(F.col("until_offset")).alias("value"),
        F.floor(F.unix_millis("written_at") / seg_millis).alias("segment"),
    )
    keys = ["group_id", "field"]
    order = [F.col("written_at"), F.col("write_id")]

    inside = Window.partitionBy(*keys, "segment").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    with_prev = rows.withColumn("prev_in_segment", F.last("value", ignorenulls=True).over(inside))

    summary = (rows.where(F.col("value").isNotNull())
               .groupBy(*keys, "segment")
               .agg(F.max_by("value", F.struct("written_at", "write_id")).alias("last_value")))
    earlier = Window.partitionBy(*keys).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "segment",
                           F.last("last_value", ignorenulls=True).over(earlier).alias("carry_in"))

    previous = F.coalesce(F.col("prev_in_segment"), F.col("carry_in"))
    kind = (F.when(F.col("value").isNull(), F.lit("invalid"))
            .when(F.col("value") < previous, F.lit("rewind")))
    return (with_prev.join(carry, [*keys, "segment"], "left")
            .select("write_id", "group_id", "field", kind.alias("kind"), "until_offset",
                    F.when(F.col("value").isNotNull(), previous).alias("previous_offset"),
                    "written_at")
            .where(F.col("kind").isNotNull()))


def _interval_millis(text: str) -> int:
    amount, unit = text.split()
    unit = unit.rstrip("s")
    factors = {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(amount) * factors[unit]
