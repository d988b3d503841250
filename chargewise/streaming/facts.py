"""The order-fact stream: summaries per request hour and province name.

Records are joined (stream to static, broadcast after a size check) to the
province dictionary, which is loaded once when the job starts. Like the
metrics job, one aggregation holds both the fact summaries and a ledger cell
per topic partition, so each micro-batch saves its end offsets right after
its summaries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chargewise.operators.facts import SUMMARY_COLUMNS, request_hour, with_duration
from chargewise.operators.metrics import MONEY_TYPE
from chargewise.operators.validate import ACCEPTED
from chargewise.settings import DEFAULT_SETTINGS, ChargeSettings
from chargewise.sinks.versioned import VersionedTable
from chargewise.sources.dictionary import for_join
from chargewise.streaming.metrics import LEDGER_GRAIN, LEDGER_SCHEMA, classified_stream, ledger_rows

SUMMARY_SCHEMA = T.StructType([
    T.StructField("request_hour", T.StringType()), T.StructField("province_name", T.StringType()),
    T.StructField("orders", T.LongType()), T.StructField("money", T.DecimalType(28, 2)),
    T.StructField("successes", T.LongType()), T.StructField("duration_ms", T.LongType()),
])


@dataclass
class FactOutputs:
    root: str
    summary: VersionedTable = field(init=False)
    ledger: VersionedTable = field(init=False)

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.summary = VersionedTable(f"{r}/summary", SUMMARY_SCHEMA, ["request_hour", "province_name"])
        self.ledger = VersionedTable(f"{r}/ledger", LEDGER_SCHEMA, ["group_id", "topic", "partition"])

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def create(self, spark: SparkSession) -> FactOutputs:
        self.summary.create(spark)
        self.ledger.create(spark)
        return self


def _cell(grain: int, hour: Column | None, name: Column | None, topic: Column | None,
          partition: Column | None, orders: Column, money: Column | None, successes: Column,
          duration: Column | None, end_offset: Column | None) -> Column:
    def typed(c: Column | None, t: str) -> Column:
        return (c if c is not None else F.lit(None)).cast(t)

    return F.struct(
        F.lit(grain).alias("grain"), typed(hour, "string").alias("request_hour"),
        typed(name, "string").alias("province_name"), typed(topic, "string").alias("topic"),
        typed(partition, "int").alias("partition"), orders.cast("bigint").alias("orders"),
        typed(money, "decimal(18,2)").alias("money"), successes.cast("bigint").alias("successes"),
        typed(duration, "bigint").alias("duration_ms"), typed(end_offset, "bigint").alias("end_offset"))


def fact_totals(records: DataFrame, dictionary: DataFrame, settings: ChargeSettings) -> DataFrame:
    """The streaming aggregation of fact cells and ledger cells."""
    named = records.join(for_join(dictionary, settings.broadcast_max_rows), "province_code", "left")
    facts = with_duration(named)
    ok = F.col("disposition") == ACCEPTED
    success = F.col("is_success")
    realised = F.when(success, F.col("fee")).otherwise(F.lit(0))
    zero = F.lit(0)
    cells = F.array(
        F.when(ok, _cell(0, request_hour(), F.col("province_name"), None, None, F.lit(1), realised,
                         success.cast("int"), F.col("duration_ms"), None)),
        _cell(LEDGER_GRAIN, None, None, F.col("topic"), F.col("partition"), zero, None, zero, None,
              F.col("offset") + 1),
    )
    return (facts.select(F.inline(F.filter(cells, lambda c: c.isNotNull())))
            .groupBy("grain", "request_hour", "province_name", "topic", "partition")
            .agg(F.sum("orders").alias("orders"), F.sum("money").alias("money"),
                 F.sum("successes").alias("successes"), F.sum("duration_ms").alias("duration_ms"),
                 F.max("end_offset").alias("until_offset")))


def start_fact_stream(messages: DataFrame, outputs: FactOutputs, dictionary: DataFrame,
                      settings: ChargeSettings = DEFAULT_SETTINGS, trigger: dict | None = None,
                      name: str = "facts") -> StreamingQuery:
    trigger = trigger or {"processingTime": settings.trigger_interval}

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            summary = (changed.where(F.col("grain") == 0)
                       .select("request_hour", "province_name", "orders",
                               F.coalesce(F.col("money"), F.lit(0)).cast(MONEY_TYPE).alias("money"),
                               "successes", F.coalesce(F.col("duration_ms"), F.lit(0)).alias("duration_ms"))
                       .select(*SUMMARY_COLUMNS))
            outputs.summary.write(summary, batch_id)
            outputs.ledger.write(ledger_rows(changed, settings.group_id), batch_id)
        finally:
            changed.unpersist()

    totals = fact_totals(classified_stream(messages, settings), dictionary, settings)
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", outputs.checkpoint(name))
              .foreachBatch(publish))
    return writer.trigger(**trigger).start()
