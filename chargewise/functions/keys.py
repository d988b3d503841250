"""Composite keys: saved ``topic-partition`` fields and counter-store keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything before the last hyphen is the topic; the rest is the partition.
_FIELD_PATTERN = r"(?s)^(.*)-([^-]*)\z"
# A partition number written the way it is read back: no sign, no padding.
_PARTITION_PATTERN = r"^(0|[1-9][0-9]*)\z"


def split_topic_partition(field: Column) -> tuple[Column, Column]:
    """(topic, partition) of a ``topic-partition`` field; both NULL if it does not split.

    Topic names may contain hyphens, so the split is at the last hyphen.
    """
    has_hyphen = field.rlike(_FIELD_PATTERN)
    rest = F.regexp_extract(field, _FIELD_PATTERN, 2)
    partition = F.when(has_hyphen & rest.rlike(_PARTITION_PATTERN), rest.try_cast("int"))
    topic = F.when(partition.isNotNull(), F.regexp_extract(field, _FIELD_PATTERN, 1))
    return topic, partition


def topic_partition_field(topic: Column, partition: Column) -> Column:
    """The ledger field for a topic partition: topic, hyphen, partition."""
    return F.concat(topic, F.lit("-"), partition.cast("string"))
