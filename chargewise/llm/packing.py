"""Packing tokenized documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full pieces and a rest. A histogram of piece lengths, rounded up to a
grid, goes to the driver, where column generation finds the patterns of lengths that fill sequences best (see
``cutting_stock``). Spark ranks the pieces of each length, and the rank says which place of which pattern
a piece gets. So what the driver holds depends on the grid and not on the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.common import text_bytes, written
from chargewise.llm.cutting_stock import cutting_plan
from chargewise.llm.tokens import encoder

#: Lengths are planned in units of so many tokens.
GRID = 16
#: Words that a Python worker remembers; few, as packing shares its workers with the steps before and after it.
LEARNED_WORDS = 200_000
#: Pieces that are ranked together, on average.
RANKED_ROWS = 10_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode each text, close it with ``end_id`` and cut it into pieces of at most ``length`` ids.

    Per piece: the document's id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and with ``with_ids``
    the ids as little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer, LEARNED_WORDS).encode_all
        for batch in batches:
            rows, owner = [], []
            for i, ids in enumerate(encode_all(text.as_py() for text in batch.column("text"))):
                ids += end
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start:start + 4 * length]
                    owner.append(i)
                    rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 *[piece] * with_ids))
            types = [pa.int64()] * 4 + [pa.binary()] * with_ids
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), *map(pa.array, zip(*rows), types)], columns)

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
            .mapInArrow(cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
                        + ", ids binary" * with_ids)
            .withColumnRenamed("id", id_column))


def pack(pieces: DataFrame, length: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's first position in its sequence, to each piece.

    ``pieces`` comes from ``token_pieces``. Positions of a sequence have no gap; what is left at its end is
    padding. Equal rows are pieces of their own. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    units = F.ceil(F.col("length") / GRID).cast("int")
    slices = max(64, pieces.count() // RANKED_ROWS)
    dealt = pieces.withColumns({
        "units": units, "slice": F.pmod(F.xxhash64(id_column, "start", "ids_crc32"), F.lit(slices))})
    sizes = written(dealt.groupBy("units", "slice").agg(F.count(F.lit(1)).alias("rows")), "piece-lengths")
    histogram = sizes.groupBy("units").agg(F.sum("rows").alias("rows")).orderBy("units").collect()
    lengths = np.array([r.units for r in histogram], np.int64)
    patterns, use = cutting_plan(lengths, np.array([r.rows for r in histogram], np.int64), length // GRID)

    # Which ranks of each length a pattern takes; a row per pattern and length in it.
    places, taken, first_sequence = [(0, 0, 0, 1, 0)], np.zeros(len(lengths), np.int64), 0
    for pattern, times in zip(patterns, use):
        for i in np.flatnonzero(pattern):
            end = taken[i] + pattern[i] * times
            places.append(tuple(map(int, (lengths[i], taken[i], end, pattern[i], first_sequence))))
            taken[i] = end
        first_sequence += times
    places = spark.createDataFrame(places, "units int, first long, end long, each long, first_sequence long")

    before = Window.partitionBy("units").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ranks_before = sizes.select("units", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    in_slice = Window.partitionBy("units", "slice").orderBy(id_column, "start", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(in_slice) - 1)
              .join(ranks_before, ["units", "slice"]).withColumn("rank", F.col("rank") + F.col("before")))
    placed = (ranked.join(F.broadcast(places), "units").where("rank >= first AND rank < end")
              .withColumn("sequence_id", F.expr("first_sequence + (rank - first) DIV each")))
    in_sequence = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_column, "start", "rank")
                   .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(*pieces.columns, "sequence_id",
                         F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"))


def sequences(packed: DataFrame, length: int = 2048, padding_id: int = 0) -> DataFrame:
    """The padded sequences themselves: ``sequence_id`` and ``ids``, an array of ``length`` ids.

    ``packed`` comes from ``pack`` over pieces with their ids. A sequence gathers at most ``length`` pieces.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pieces in batch.column("pieces").to_pylist():
                ids = np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4")
                rows.append(np.append(ids, np.repeat(padding_id, length - len(ids))).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), pa.array(rows, pa.list_(pa.int64()))],
                                             ["sequence_id", "ids"])

    gathered = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return gathered.mapInArrow(join, "sequence_id long, ids array<long>")
