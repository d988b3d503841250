"""Mixing sources to target weights by capped water-filling.

Each source should supply words in proportion to its weight, but no more than
``max_epochs`` times what it holds. What a full source can't take flows to the others, again
by weight, until no target is above its cap. All of it is DataFrame work: sources are
summed up first, and documents only ever meet their own source's few figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.common import WORD, written

#: Documents that are put in order in one task when a source's last fraction is cut.
SLICE_ROWS = 10_000
#: Bits of the random number that puts a source's documents in order.
DRAW_BITS = 48


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Give the sources, by code point and null last, the listed weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(listed, F.pmod(rank, F.lit(len(weights)))))


def water_fill(sources: DataFrame, budget: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target``, the words to take from each source.

    ``sources`` has ``source``, ``source_size`` and ``weight``, a row per source. The targets sum up
    to ``budget`` times all sizes, or to all caps if these are less. Clamping one source after
    another and sharing its excess out ends where every source below its cap gets the same
    number of words per unit of weight. Sources fill up in the order of cap per weight, so
    running sums over that order give the final level at once. A weight of zero or null takes
    nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    levels = (sources.withColumn("cap", F.when(weight > 0, cap).otherwise(0.0))
              .withColumn("fills_at", F.when(weight > 0, cap / weight).otherwise(0.0))
              .withColumn("words", F.sum("source_size").over(whole) * F.lit(float(budget)))
              .withColumn("level", F.try_divide(F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
                                                F.sum(weight).over(after)))
              .withColumn("place", F.row_number().over(order))
              # The level holds from the first source that it doesn't fill. Those that fill up at the same level
              # follow it, and their own levels lack its cap.
              .withColumn("level", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("place", "level")))
                          .over(whole)["level"]))
    target = F.when(F.col("level").isNull() | (F.col("fills_at") <= F.col("level")), F.col("cap"))
    return levels.select("source", "source_size", "weight",
                         target.otherwise(F.col("level") * weight).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, max_epochs: float = 2.0,
        seed: int = 7, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        keep: list[str] | None = None) -> DataFrame:
    """How often each document enters the mix.

    Every document of a source is taken as many whole times as its target allows. For the rest
    of the target, documents are taken once more in a random order fixed by ``seed``, until
    the words add up; so a source misses its target by half of one document at most. Rows that
    repeat an id and its text are taken or left together.

    Returns the columns of ``keep`` (the id if None) and ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (size times copies). A null or empty text has size zero and adds no words; a
    null source is a source. An empty table gives an empty result.
    """
    keep = keep or [id_column]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 64 - DRAW_BITS)
    sized = written(
        docs.select(*(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)),
                    F.col(source_column).alias("source"), draw.alias("draw"),
                    F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sized-documents")
    # Slices of the random order, so that no source is ever put in order as a whole.
    width = (1 << DRAW_BITS) // max(64, sized.count() // SLICE_ROWS)
    sized = sized.withColumn("slice", F.floor(F.col("draw") / width))
    sums = written(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slice-sizes")
    sources = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(
        water_fill(cyclic_weights(sources, weights), budget, max_epochs).withColumn("whole", whole)
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    # The last slice that starts within the rest is the only one that has to be put in order.
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (sums.withColumn("words_before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source AND words_before < rest"))
            .groupBy("s.source").agg(F.max(F.struct("slice", "words_before", "rest")).alias("last"))
            .select("source", "last.*"))
    last = written(last, "last-slices")
    in_order = Window.partitionBy("l.source").orderBy("draw").rangeBetween(Window.unboundedPreceding, -1)
    middle = F.col("words_before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)) + F.col("size") / 2
    cuts = (last.alias("l").join(sized.select("source", "slice", "draw", "size").alias("d"),
                                 F.expr("l.source <=> d.source AND l.slice = d.slice"))
            .select("l.source", "l.slice", "draw", (middle <= F.col("rest")).alias("within"))
            .groupBy("source", "slice")
            .agg(F.max(F.when(F.col("within"), F.col("draw"))).alias("cut"))
            .select("source", F.coalesce("cut", F.col("slice") * width - 1).alias("cut")))
    plan = written(targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
                   .select("t.source", "source_size", "target", "whole", "cut"), "mix-plan")
    copies = F.col("whole") + F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)
    return (sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
            .select(*(F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)), "size", "source_size", "target",
                    copies.alias("copies"), (copies * F.col("size")).alias("taken")))
