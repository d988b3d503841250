"""A keyed table written one micro-batch at a time.

Each batch's rows go to their own folder ``batch_id=<id>``, replacing that
folder if the batch runs again, so a replayed batch leaves the table exactly
as if it ran once. The current value of a key is its row from the latest
batch that wrote it: streaming aggregates in update mode emit only changed
groups, and this read turns those emissions into an upsert.

A job that runs for long calls ``compact`` now and then, so that the number of
folders doesn't grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise.session import in_file_system

BATCH_COLUMN = "batch_id"
# Version of the rows that a table starts with; every batch is later.
BEFORE_FIRST_BATCH = -1


class VersionedTable:
    def __init__(self, path: str, schema: T.StructType, keys: list[str]):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        # Batches whose folders this object made; None until it has written one.
        self.made: list[int] | None = None

    def create(self, spark: SparkSession, rows: DataFrame | None = None) -> VersionedTable:
        """Make the table exist, with the rows that it holds before any batch (none by default).

        A table that already exists (a restarted job) is left as it is.
        """
        rows = spark.createDataFrame([], self.schema) if rows is None else rows.select(*self.schema.fieldNames())
        rows.write.mode("ignore").parquet(f"{self.path}/{BATCH_COLUMN}={BEFORE_FIRST_BATCH}")
        return self

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={int(batch_id)}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.folder(batch_id))
        # The first batch may repeat one of an earlier run, whose folder isn't ours to remove.
        if self.made is None:
            self.made = []
        elif batch_id not in self.made:
            self.made.append(batch_id)

    def compact(self, spark: SparkSession, before: int) -> None:
        """Gather what the batches before ``before`` wrote in the folder of the last of them.

        Only batches that can't run again may be gathered, and only those that this
        object wrote are. Rows that a later batch replaced are left out. The
        current rows are the same at any moment, also if the job stops half way; a
        reader that has listed the old folders may have to read again.
        """
        old = sorted(b for b in self.made or [] if b < before)
        if len(old) < 2:
            return
        last, values = old[-1], [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = F.max_by(F.struct(F.lit(0), *values), F.col(BATCH_COLUMN)).alias("v")
        (self.history(spark).where(F.col(BATCH_COLUMN).isin(old))
         .groupBy(*self.keys).agg(newest, F.max(BATCH_COLUMN).alias("written")).where(F.col("written") < last)
         .select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*self.schema.fieldNames())
         .write.mode("append").parquet(self.folder(last)))
        self.forget(spark, last)

    def forget(self, spark: SparkSession, before: int) -> None:
        """Remove the folders of the batches before ``before`` that this object wrote."""
        for batch_id in [b for b in self.made or [] if b < before]:
            files, place = in_file_system(spark, self.folder(batch_id))
            files.delete(place, True)
            self.made.remove(batch_id)

    def history(self, spark: SparkSession) -> DataFrame:
        """Every written row with the batch that wrote it."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        return spark.read.schema(full).parquet(self.path)

    def complete_batches(self, spark: SparkSession) -> list[int]:
        """Batches whose folders were written to the end."""
        files, pattern = in_file_system(spark, f"{self.path}/{BATCH_COLUMN}=*/_SUCCESS")
        return [int(found.getPath().getParent().getName().rpartition("=")[2]) for found in files.globStatus(pattern) or []]

    def current(self, spark: SparkSession, batches: list[int] | None = None) -> DataFrame:
        """One row per key: the one from the latest batch (of ``batches``, if given) that wrote the key."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        history = self.history(spark)
        if batches is not None:
            history = history.where(F.col(BATCH_COLUMN).isin(batches))
        if not values:
            return history.select(*self.keys).distinct()
        latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
        return (history.groupBy(*self.keys).agg(latest)
                .select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
                .select(*self.schema.fieldNames()))
