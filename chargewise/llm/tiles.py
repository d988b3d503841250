"""Comparing all rows of a group with each other when some groups are far too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.common import written


def in_tiles(rows: DataFrame, group: list[str], spread_by: str, most: int) -> DataFrame:
    """Deal the rows of each group out to tiles of at most about ``2 * most`` rows.

    A group of up to ``most`` rows is one tile. A larger one is cut into parts by a
    hash of ``spread_by``, and each pair of parts is a tile of its own, so that any
    two rows of the group meet in one tile. Adds ``part`` (the row's part) and
    ``tile_a <= tile_b`` (the two parts of the tile). Rows of groups of one are kept.
    """
    large = written(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
                    .where(F.col("rows") > most)
                    .select(*group, F.ceil(F.col("rows") / most).cast("int").alias("parts")), "large-groups")
    parts = F.coalesce("parts", F.lit(1))
    return (rows.join(large, group, "left")
            .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), spread_by), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("tile_a", F.least("part", "other"))
            .withColumn("tile_b", F.greatest("part", "other"))
            .drop("parts", "other"))
