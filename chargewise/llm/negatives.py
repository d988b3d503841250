"""Hard negatives for contrastive training: rows of another label that score almost like an anchor's positives.

Anchors meet all rows in blocks. Within a block, an inverted index finds the pairs above a threshold: it leaves out each
row's last dimensions as long as their norm is too small to reach the threshold, adds up the scores dimension group by
dimension group, and drops rows as soon as what remains of them can't reach it any more. Thresholds start high and are
lowered, for the anchors that still miss rows, until their windows of scores are full or searched to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.common import written

#: Vector components of the rows, and of the anchors, that meet in one task.
BLOCK_VALUES = 1 << 20
#: Anchors whose scores with a block are held at once.
ANCHORS_AT_ONCE = 256
#: Dimensions that are added up between two looks at what remains.
STEP = 16
#: Parts of the way from the highest to the lowest score of interest at which thresholds are set.
DESCENT = (0.125, 0.25, 0.5, 1.0)
MATCH = "anchor long, positive long, id long, score double"


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every ``STEP``-th dimension on; the last column is 0."""
    groups = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
    sums = np.cumsum(groups[:, ::-1], axis=1)[:, ::-1]
    # Rounded up a little, so that no pair is lost to the rounding of the norms.
    return np.sqrt(np.pad(sums, ((0, 0), (0, 1)))) * (1 + 1e-9)


def pairs_above(queries: np.ndarray, thresholds: np.ndarray, rows: np.ndarray,
                tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a query and a row whose inner product reaches the query's threshold, with that product.

    ``tails`` are those of ``rows``. Vectors of whole numbers give exact products as long as these fit 53 bits.
    """
    own = _tails(queries)
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.where(own[:, 0] > 0, thresholds / own[:, 0], np.where(thresholds <= 0, -np.inf, np.inf)).min()
    # Groups of dimensions that the index holds of each row: those from which the rest is still long enough.
    indexed = np.minimum((tails >= reach).sum(axis=1), tails.shape[1] - 1)
    found = np.argsort(-indexed, kind="stable")[:np.count_nonzero(tails[:, 0] >= reach)]
    scores = np.zeros((len(queries), len(found)))
    least = thresholds[:, None]
    for group in range(tails.shape[1] - 1):
        listed = np.count_nonzero(indexed[found] > group)
        if not listed:
            break
        dims = slice(group * STEP, (group + 1) * STEP)
        scores[:, :listed] += queries[:, dims] @ rows[found[:listed], dims].T
        most = scores[:, :listed] + own[:, group + 1, None] * tails[found[:listed], group + 1]
        alive = np.append((most >= least).any(axis=0), np.ones(len(found) - listed, bool))
        if 2 * np.count_nonzero(alive) < len(alive):
            found, scores = found[alive], scores[:, alive]
    most = scores + own[:, indexed[found]] * tails[found, indexed[found]]
    query, row = np.nonzero(most >= least)
    scores, row = scores[query, row], found[row]
    for group in np.unique(indexed[row]):
        at = np.flatnonzero(indexed[row] == group)
        rest = slice(int(group) * STEP, None)
        scores[at] += np.einsum("ij,ij->i", queries[query[at], rest], rows[row[at], rest])
    good = scores >= thresholds[query]
    return query[good], row[good], scores[good]


def fill_windows(anchors: np.ndarray, lows: list[np.ndarray], highs: list[np.ndarray], rows: np.ndarray, ids: np.ndarray,
                 allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 wanted: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its windows of scores: the first ``wanted`` rows in it, by score, then id.

    Yields the anchor's number, the window's number, the rows and their scores. ``allowed`` tells which pairs count.
    """
    # The dimensions with the greatest weight come first, so that little remains after few of them.
    order = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    tails = _tails(rows)
    longest = tails[:, 0].max(initial=0) * _tails(anchors)[:, 0] + 1
    top = np.minimum(longest, [high.max() for high in highs])
    bottom = np.maximum(-longest, [low.min() for low in lows])
    waiting = np.flatnonzero(top >= bottom)
    for part in DESCENT:
        thresholds = bottom if part == 1 else top - (top - bottom) * part
        query, row, scores = pairs_above(anchors[waiting], thresholds[waiting], rows, tails)
        good = allowed(waiting[query], row)
        query, row, scores = query[good], row[good], scores[good]
        ranked = np.lexsort((ids[row], -scores, query))
        row, falling = row[ranked], -scores[ranked]
        borders = np.searchsorted(query[ranked], np.arange(len(waiting) + 1))
        unfilled = []
        for k, anchor in enumerate(waiting.tolist()):
            mine = falling[borders[k]:borders[k + 1]]
            begins = np.searchsorted(mine, -highs[anchor], side="left")
            ends = np.minimum(np.searchsorted(mine, -lows[anchor], side="right"), begins + wanted)
            if part < 1 and ((ends - begins < wanted) & (lows[anchor] < thresholds[anchor])).any():
                unfilled.append(anchor)
                continue
            for window, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
                if begin < end:
                    chosen = slice(borders[k] + begin, borders[k] + end)
                    yield anchor, window, row[chosen], -falling[chosen]
        waiting = np.array(unfilled, np.int64)
        if not unfilled:
            return


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _search(same_label: bool, wanted: int) -> Callable[[pa.Table], pa.Table]:
    def search(block: pa.Table) -> pa.Table:
        """In one block: the best rows for each anchor and window."""
        dims = max(1, pc.max(pc.list_value_length(block["vector"])).as_py())
        labels = pc.rank(block["label"], tiebreaker="min").to_numpy()
        is_anchor = pc.is_valid(block["windows"]).to_numpy()
        anchors, rows = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
        found: list[tuple] = []
        groups = ([(anchors[labels[anchors] == label], rows[labels[rows] == label]) for label in np.unique(labels[anchors])]
                  if same_label else [(anchors, rows)])
        ids = block["id"].to_numpy()
        for left, right in ((a[i:i + ANCHORS_AT_ONCE], r) for a, r in groups if len(r)
                            for i in range(0, len(a), ANCHORS_AT_ONCE)):
            windows = [block["windows"][i].as_py() for i in left.tolist()]
            lows, highs = ([np.array([w[side] for w in each]) for each in windows] for side in ("low", "high"))

            def allowed(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
                other = ids[left[anchor]] != ids[right[row]]
                return other if same_label else other & (labels[left[anchor]] != labels[right[row]])

            taken = block.take(pa.array(np.concatenate([left, right])))["vector"]
            vectors = _matrix(taken, dims)
            for anchor, window, row, scores in fill_windows(vectors[:len(left)], lows, highs, vectors[len(left):],
                                                            ids[right], allowed, wanted):
                found += [(ids[left[anchor]], windows[anchor][window]["positive"], i, s)
                          for i, s in zip(ids[right[row]].tolist(), scores.tolist())]
        columns = zip(*found) if found else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "positive", "id", "score"])

    return search


def _best(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], same_label: bool, wanted: int) -> DataFrame:
    """For each anchor and window: the first ``wanted`` rows, with ``rank`` from 1."""
    def part(count: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    ours = rows.select("id", "label", "vector", part(blocks[0]).alias("row_part"), every(blocks[1]).alias("anchor_part"))
    theirs = anchors.select("id", "label", "vector", every(blocks[0]).alias("row_part"),
                            part(blocks[1]).alias("anchor_part"), "windows")
    met = (ours.unionByName(theirs, allowMissingColumns=True).groupBy("row_part", "anchor_part")
           .applyInArrow(_search(same_label, wanted), MATCH))
    place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", place).where(F.col("rank") <= wanted)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """For each anchor and each of its positives: the best rows of other labels in a window of scores.

    A component x counts as floor(scale * x), so that scores, which are inner products, are whole numbers and exact up to
    53 bits. Higher scores come first, equal ones by id. An anchor's positives are its first ``positives`` other rows of
    its label; the negatives of a positive are the first ``negatives`` rows of other labels whose score is from ``low``
    to ``high`` percent of the positive's. ``is_anchor`` is a condition on the columns of ``embeddings``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``;
    a positive without a negative in its window has no row. Ids are whole numbers. Rows without an id, a label or a vector,
    or with a null or non-finite component, take no part. Rows that repeat an id count once, as the first by label, then
    vector. Missing last components count as 0. An empty table gives an empty result.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    scaled = F.transform(vector, lambda x: F.rint(F.floor(x * F.lit(float(scale))).cast("double")))
    named = F.struct(F.col(label_column).alias("label"), scaled.alias("vector"),
                     F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = written(embeddings.where(usable).select(F.col(id_column).cast("long").alias("id"), named.alias("row"))
                   .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "scaled-vectors")
    count, marked, dims = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    blocks = tuple(max(1, -(-n * (dims or 1) // BLOCK_VALUES)) for n in (count, marked))
    anchors = rows.where("is_anchor").drop("is_anchor")

    def window(positive: Column | str, lowest: Column, highest: Column) -> Column:
        return F.struct(F.col(positive).alias("positive"), lowest.cast("double").alias("low"),
                        highest.cast("double").alias("high"))

    anywhere = F.array(window("id", F.lit(float("-inf")), F.lit(float("inf"))))
    best = written(_best(rows, anchors.withColumn("windows", anywhere), blocks, True, positives)
                   .select("anchor", F.col("id").alias("positive"), F.col("score").cast("long").alias("positive_score")),
                   "positives")
    # Below 0, the window's upper end lies under its lower end. Whole bounds keep the comparison exact.
    share = window("positive", F.ceil(F.expr(f"positive_score * {low}L") / F.lit(100).cast("decimal(3,0)")),
                   F.floor(F.expr(f"positive_score * {high}L") / F.lit(100).cast("decimal(3,0)")))
    windows = (best.where("positive_score >= 0").groupBy(F.col("anchor").alias("id"))
               .agg(F.collect_list(share).alias("windows")))
    found = _best(rows, anchors.join(windows, "id"), blocks, False, negatives)
    return (found.join(best, ["anchor", "positive"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int"),
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")))
