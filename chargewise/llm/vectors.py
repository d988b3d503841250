"""Near-duplicate embeddings by a forest of random-projection trees.

1. Equal vectors with equal labels are one node, however many rows share them.
2. Each tree splits the vectors again and again by random directions, at the median. Vectors near a split go to
   both sides, so close vectors rarely part; several trees catch those that one tree parts.
3. Labels too large for one task are split into cells first, by trees learned from a bounded sample. Only these trees
   send vectors more than once. Within its cell, a task grows trees of its own.
4. Within leaves, vectors are compared exactly, and those that link merge into groups.
5. Linked vectors always share a group. So the links of each vector are counted exactly by comparing it with
   all of its group, in tiles where a group is large; pairs are never listed.

How many trees it takes depends on how alike the vectors are. That is measured, see ``grow_forest``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise.llm.common import row_keys, written
from chargewise.llm.components import connected_components, merge_labels
from chargewise.llm.tiles import in_tiles

#: Share of the vectors on each side of a split that go to the other side, too.
SPILL = 0.1
#: Share of pairs at the least cosine that may part in all trees, and the trees after which this is no longer pursued.
MISSED = 0.001
MOST_TREES = 48
#: Components of the vectors that one task gets as a cell, about: 32,768 vectors of 64.
CELL_VALUES = 1 << 21
#: Vectors of a leaf, about, which are compared with each other.
LEAF_ROWS = 512
#: Components of the vectors that a forest is learned from, about, and vectors that a split is learned from, at least.
SAMPLE_VALUES = 1 << 18
SPLIT_ROWS = 32
#: The largest labels have forests of their own; other labels of more than one cell share one.
OWN_FORESTS = 64
#: Rows of a group that are compared with each other in one task, at most about twice as many.
TILE_ROWS = 4_000

#: Directions, a column per level, and per level the bounds of its splits: up to which vectors go left, from which right.
Tree = tuple[np.ndarray, list[np.ndarray]]


def _unit(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = rows["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
    # Scale by the largest component first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def grow(sample: np.ndarray, depth: int, random: np.random.Generator) -> Tree:
    """One tree. Where the sample is too thin for further splits, those below use the bounds of the cell above them."""
    directions = random.standard_normal((sample.shape[1], depth))
    at = sample @ directions
    learned = int(np.log2(max(1, len(sample) / SPLIT_ROWS)))
    cell, bounds = np.zeros(len(sample), np.int64), []
    for level in range(depth):
        found = np.empty((1 << min(level, learned), 2))
        for i in range(len(found)):
            inside = at[cell == i, level]
            found[i] = np.quantile(inside if len(inside) else at[:, level], [0.5 + SPILL / 2, 0.5 - SPILL / 2])
        bounds.append(found)
        if level < learned:
            cell = 2 * cell + (at[:, level] > found[cell].mean(axis=1))
    return directions, bounds


def cells(tree: Tree, vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells after ``depth`` splits: vector numbers, some more than once, and the path from the root of each."""
    directions, bounds = tree
    at = vectors @ directions[:, :depth]
    rows, paths = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
    for level, found in enumerate(bounds[:depth]):
        high, low = found[(paths - (1 << level)) * len(found) >> level].T
        left, right = at[rows, level] <= high, at[rows, level] >= low
        rows = np.concatenate([rows[left], rows[right]])
        paths = np.concatenate([2 * paths[left], 2 * paths[right] + 1])
    return rows, paths


def grow_forest(sample: np.ndarray, depth: int, least: float, random: np.random.Generator) -> list[Tree]:
    """As many trees as it takes for close pairs to share a cell.

    Each vector of the sample gets a made-up partner at just the least cosine. Trees are added until
    all but a share of ``MISSED`` have been in one cell with their partner.
    """
    if not depth:
        return [grow(sample, 0, random)]
    aside = random.standard_normal(sample.shape)
    aside -= np.einsum("ij,ij->i", aside, sample)[:, None] * sample
    aside /= np.maximum(np.sqrt(np.einsum("ij,ij->i", aside, aside)), 1e-9)[:, None]
    partners = least * sample + np.sqrt(1 - least * least) * aside
    trees, apart = [], np.ones(len(sample), bool)
    while len(trees) < MOST_TREES and apart.mean() > MISSED:
        trees.append(grow(sample, depth, random))
        places = [rows << depth + 1 | paths for rows, paths in
                  (cells(trees[-1], vectors, depth) for vectors in (sample, partners))]
        apart[np.intersect1d(*places) >> depth + 1] = False
    return trees


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of at least ``least``, a block of rows at a time."""
    block = max(1, (1 << 21) // max(1, len(right)))
    for start in range(0, len(left), block):
        i, j = np.nonzero(left[start:start + block] @ right.T >= least)
        yield i + start, j


def _links(least: float) -> Callable[[pa.Table], pa.Table]:
    def links(rows: pa.Table) -> pa.Table:
        """For one cell: each linked vector with the first of its local group."""
        nodes, vectors = rows["node"].to_numpy(), _unit(rows)
        labels = np.arange(len(nodes))
        depth = max(0, int(np.ceil(np.log2(len(nodes) / LEAF_ROWS))))
        random = np.random.default_rng([rows["tree"][0].as_py(), rows["cell"][0].as_py()])
        sample = vectors[random.permutation(len(nodes))[:max(SPLIT_ROWS, SAMPLE_VALUES // vectors.shape[1])]]
        for tree in grow_forest(sample, depth, least, random):
            chosen, paths = cells(tree, vectors, depth)
            order = np.argsort(paths, kind="stable")
            for leaf in np.split(chosen[order], np.flatnonzero(np.diff(paths[order])) + 1):
                for i, j in linked_pairs(vectors[leaf], vectors[leaf], least):
                    labels = merge_labels(labels, leaf[i], leaf[j])
        linked = np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.table({"a": nodes[linked], "b": nodes[labels[linked]]})

    return links


def _counts(least: float) -> Callable[[pa.Table], pa.Table]:
    def counts(rows: pa.Table) -> pa.Table:
        """For one bin of groups' tiles: how many rows each vector links to, itself included."""
        columns = [rows[c].to_numpy() for c in ("tile_b", "tile_a", "component")]
        order = np.lexsort(columns)
        changed = np.ones(len(order), bool)
        changed[1:] = np.any([np.diff(c[order]) != 0 for c in columns], axis=0)
        vectors, sizes, parts = _unit(rows), rows["rows"].to_numpy(), rows["part"].to_numpy()
        found = np.zeros(len(order), np.int64)
        for tile in np.split(order, np.flatnonzero(changed)[1:]):
            first, second = (rows[c][int(tile[0])].as_py() for c in ("tile_a", "tile_b"))
            left, right = tile[parts[tile] == first], tile[parts[tile] == second]
            for i, j in linked_pairs(vectors[left], vectors[right], least):
                np.add.at(found, left[i], sizes[right[j]])
                if first != second:
                    np.add.at(found, right[j], sizes[left[i]])
        return pa.table({"node": rows["node"], "links": found})

    return counts


def _large_labels(nodes: DataFrame) -> DataFrame:
    """Labels that need more than one cell: how often their vectors are split, and which forest does it."""
    large = written(nodes.groupBy("space", F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("vectors"))
                    .withColumn("depth", F.ceil(F.log2(F.col("vectors") * F.col("size") / CELL_VALUES)).cast("int"))
                    .where("depth > 0"), "large-labels")
    largest = [r.space for r in large.orderBy(F.desc("vectors"), "space").limit(OWN_FORESTS).collect()]
    own = F.col("space").isin(largest)
    return large.withColumn("forest", F.when(own, F.col("space")).otherwise(F.col("size").cast("long")))


def _learn_forests(nodes: DataFrame, large: DataFrame, least: float, seed: int) -> dict[int, list[Tree]]:
    """The forests that split large labels, each learned from a sample of bounded size."""
    totals = written(large.groupBy("forest").agg(F.max("depth").alias("deepest"), F.sum("vectors").alias("total")),
                     "forests")
    draw = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(1 << 30)) / (1 << 30)
    wanted = F.greatest(F.lit(2.0 * SPLIT_ROWS), SAMPLE_VALUES / F.col("size"))
    sample = (nodes.join(large.select("space", "size", "forest"), "space").join(totals, "forest")
              .where(draw < wanted / F.col("total")).select("forest", "deepest", "node", "vector")
              .orderBy("forest", "node").toArrow())
    forests = {}
    for forest in sample["forest"].unique():
        rows = sample.filter(pa.compute.equal(sample["forest"], forest))
        random = np.random.default_rng([seed, forest.as_py() % (1 << 32)])
        forests[forest.as_py()] = grow_forest(_unit(rows), rows["deepest"][0].as_py(), least, random)
    return forests


def near_duplicates(embeddings: DataFrame, least: float = 0.98, seed: int = 11, id_column: str = "vec_id",
                    vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links and group of every vector, where vectors with equal labels and a cosine of ``least`` or more link.

    Returns the id, ``n_links`` (other rows linked directly), ``component_id`` (smallest id that can be reached over
    links, its own included) and ``kept`` (whether that is the row's own id).

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing, and neither do rows
    without a label; vectors of different lengths never link. Repeated rows link with each other. An empty
    table gives an empty result. Other columns are ignored, whatever their names. Labels of up to ``LEAF_ROWS`` different
    vectors are compared whole; in larger ones a few links can be missed.
    """
    spark = embeddings.sparkSession
    single = embeddings.schema[vector_column].dataType == T.ArrayType(T.FloatType())
    vector_type = f"array<{'float' if single else 'double'}>"
    vector = F.col(vector_column).cast(vector_type)
    usable = F.coalesce(
        F.col(label_column).isNotNull() & F.exists(vector, lambda x: x != 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = written(embeddings.select(F.col(id_column).alias("id"), usable.alias("usable"), vector.alias("vector"),
                                     *row_keys(label_column, vector_column),
                                     F.xxhash64(F.lit("space"), label_column, F.size(vector_column)).alias("space")),
                   "vectors")
    # key_a and key_b name a distinct vector of one label; key_a alone is its node.
    nodes = written(rows.where("usable").groupBy("key_a", "key_b", "space")
                    .agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("rows"),
                         F.first("vector").alias("vector"))
                    .withColumnRenamed("key_a", "node"), "distinct-vectors")

    large = written(_large_labels(nodes), "split-labels")
    shared = spark.sparkContext.broadcast(_learn_forests(nodes, large, least, seed))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests, depths = batch["forest"].to_numpy(), batch["depth"].to_numpy()
            for forest, depth in np.unique(np.stack([forests, depths], axis=1), axis=0):
                part = batch.take(pa.array(np.flatnonzero((forests == forest) & (depths == depth))))
                vectors = _unit(part)
                for number, tree in enumerate(shared.value[forest]):
                    chosen, paths = cells(tree, vectors, int(depth))
                    out = part.select(["node", "space", "vector"]).take(pa.array(chosen))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(np.full(len(chosen), number)), pa.array(paths)],
                        [*out.schema.names, "tree", "cell"])

    columns = ["node", "space", "vector"]
    split = (nodes.join(large.select("space", "forest", F.col("depth").cast("long").alias("depth")), "space")
             .select(*columns, "forest", "depth")
             .mapInArrow(route, f"node long, space long, vector {vector_type}, tree long, cell long"))
    whole = (nodes.join(large, "space", "left_anti")
             .select(*columns, F.lit(0).cast("long").alias("tree"), F.lit(1).cast("long").alias("cell")))
    links = whole.unionAll(split).groupBy("tree", "cell", "space").applyInArrow(_links(least), "a long, b long")
    labels = connected_components(links)

    linked = written(nodes.join(labels, "node").select("node", "component", "rows", "smallest", "vector"), "linked")
    tiles = in_tiles(linked, ["component"], "node", TILE_ROWS)
    bins = max(64, linked.count() // 500)
    counted = (tiles.withColumn("bin", F.pmod(F.xxhash64("component", "tile_a", "tile_b"), F.lit(bins)))
               .select("bin", "component", "tile_a", "tile_b", "part", "node", "rows", "vector")
               .groupBy("bin").applyInArrow(_counts(least), "node long, links long")
               .groupBy("node").agg(F.sum("links").alias("links")))
    reached = written(linked.groupBy("component").agg(F.min("smallest").alias("component_id")), "component-ids")
    found = written(linked.select("node", "component").join(reached, "component").join(counted, "node")
                    .select("node", "component_id", "links"), "links")
    result = written(nodes.select("node", "smallest", "rows").join(found, "node", "left")
                     .select(F.col("node").alias("key_a"), F.coalesce("component_id", "smallest").alias("component_id"),
                             (F.coalesce("links", "rows") - 1).alias("n_links")), "vector-groups")
    key = F.when(F.col("usable"), F.col("key_a"))
    return (rows.select("id", key.alias("key_a")).join(result, "key_a", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
