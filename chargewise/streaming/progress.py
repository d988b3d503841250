"""Per-micro-batch progress of a streaming query as a DataFrame.

Spark reports, for every micro-batch, the records read, the processing rate,
the time spent and the rows held in state. These figures are small (one row
per batch) and come from the query's own progress reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("input_rows", T.LongType()),
    T.StructField("rows_per_second", T.DoubleType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("state_rows", T.LongType()),
])

RETENTION_CONF = "spark.sql.streaming.numRecentProgressUpdates"


def progress_rows(query: StreamingQuery) -> list[tuple]:
    """(batch_id, input_rows, rows_per_second, duration_ms, state_rows) per reported batch."""
    rows = []
    for p in query.recentProgress:
        state = sum(op.get("numRowsTotal", 0) for op in p.get("stateOperators", []))
        rows.append((int(p["batchId"]), int(p["numInputRows"]), float(p.get("processedRowsPerSecond") or 0.0),
                     int(p.get("batchDuration", 0)), int(state)))
    return rows


def progress_frame(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """The query's per-batch progress; batches that read nothing are left out."""
    return spark.createDataFrame([r for r in progress_rows(query) if r[1] > 0], PROGRESS_SCHEMA)
