"""Data-quality accounting: where every landed record went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.functions.times import MILLIS_PER_DAY, utc_hour
from chargewise.operators.validate import POSITION, classify, distinct_positions, parse_records
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings


def _decided_positions(messages: DataFrame, settings: ChargeSettings, carry: list[str]) -> DataFrame:
    rows = classify(parse_records(messages, carry), settings).select(*POSITION, *carry, "disposition")
    return distinct_positions(rows, count_copies=True)


def message_disposition_counts(messages: DataFrame,
                               settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per topic partition and disposition: distinct records and landed rows."""
    decided = _decided_positions(messages, settings, [])
    return (decided.groupBy("topic", "partition", "disposition")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("copies").cast("bigint").alias("landed_rows")))


def ingest_rejects_by_hour(messages: DataFrame,
                           settings: ChargeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct records per arrival hour (UTC) and disposition."""
    decided = _decided_positions(messages, settings, ["timestamp"])
    return (decided.groupBy(utc_hour(F.col("timestamp")).alias("arrival_hour"), "disposition")
            .agg(F.count(F.lit(1)).alias("records")))


def landing_copy_rate(messages: DataFrame) -> DataFrame:
    """Identical landed copies per topic partition and UTC arrival day.

    positions counts distinct topic positions, landed_rows every landed row,
    copied_positions the positions landed more than once; a rising share
    points at the landing process rather than at the producers.
    """
    copies = distinct_positions(messages.select(*POSITION, "timestamp"), count_copies=True)
    day = F.date_from_unix_date(F.floor(F.unix_millis("timestamp") / MILLIS_PER_DAY).cast("int"))
    return (copies.groupBy("topic", "partition", day.alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("positions"), F.sum("copies").cast("bigint").alias("landed_rows"),
                 F.count_if(F.col("copies") > 1).alias("copied_positions")))
