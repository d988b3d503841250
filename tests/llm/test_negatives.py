"""Hard negatives against scoring all pairs, on small made-up vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargewise.llm import negatives

# row, windows and vector clash with names that the operator uses itself.
SCHEMA = "vec_id long, embedding array<float>, label int, row string, windows string, vector string"


def _rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    labels = rng.integers(0, 4, 260)
    vectors = centres[labels] * 0.6 + rng.normal(size=(260, 20))
    vectors[40:60] = vectors[20:40]  # equal scores
    vectors[60:63] = 0
    rows = [(i, v.tolist(), int(label), "a", "b", "c") for i, (v, label) in enumerate(zip(vectors, labels))]
    rows[100] = (100, [9.0, 9.0], 7, "a", "b", "c")  # a label of its own, and a short vector
    odd = [(None, [1.0] * 20, 1), (300, None, 1), (301, [1.0] * 19 + [None], 1), (302, [1.0] * 20, None),
           (303, [float("nan")] * 20, 1), (304, [float("inf")] * 20, 1)]
    return rows, [(*r, "a", "b", "c") for r in odd]


def _expected(rows, positives, wanted):
    vectors = np.zeros((len(rows), 20))
    for i, row in enumerate(rows):
        vectors[i, :len(row[1])] = np.floor(256 * np.array(row[1], np.float32).astype(float))
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    found = Counter()
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = (vectors @ vectors[anchor]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if i != anchor and labels[i] == labels[anchor]][:positives]:
            near = [i for i in order if labels[i] != labels[anchor]
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:wanted]
            found.update((ids[anchor], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(near))
    return found


@pytest.mark.parametrize("block_values, positives, wanted", [(1 << 20, 5, 3), (400, 5, 3), (1500, 200, 40)])
def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch, block_values, positives, wanted):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    rows, odd = _rows()
    table = spark.createDataFrame([*rows, *odd, rows[0], rows[55]], SCHEMA).repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives, wanted)
    expected = _expected(rows, positives, wanted)
    assert Counter(map(tuple, found.collect())) == expected and len(expected) > 100


def test_no_rows_and_no_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(nothing, F.col("vec_id") % 10 == 0).collect() == []
    table = spark.createDataFrame(_rows()[0][:20], SCHEMA)
    assert negatives.hard_negatives(table, F.lit(False)).collect() == []


def test_pairs_above_a_threshold_are_all_found():
    rng = np.random.default_rng(8)
    rows = np.floor(rng.normal(size=(300, 50)) * rng.exponential(1, 50) * 100)
    queries = rows[:40]
    products = queries @ rows.T
    for quantile in (0.0, 0.5, 0.9, 0.999):
        thresholds = np.quantile(products, quantile, axis=1)
        query, row, scores = negatives.pairs_above(queries, thresholds, rows, negatives._tails(rows))
        assert set(zip(query.tolist(), row.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(products >= thresholds[:, None]))))
        assert (scores == products[query, row]).all()
