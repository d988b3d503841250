"""Connected components of a graph that is held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.common import written


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked items inside one task.

    ``labels[i]`` is the smallest index of item i's group; ``left`` and ``right``
    are the two ends of each new link. Returns the labels after the links.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart]))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has two columns of long node ids; direction, repeats and self-links
    don't matter, and a link with a null end is ignored. ``component`` is one
    node id of the component (not always the smallest), the same for all its nodes.

    Every pass replaces each node by the neighbour, or itself, that comes first in
    a random order drawn anew, and drops links that have collapsed. That removes a
    constant share of the nodes per pass whatever the shape of the graph, long
    chains and hubs included, so the passes grow with the logarithm of its size.
    The replacements are written before they are joined; then adaptive execution
    can split the links of a hub over many tasks.
    """
    a, b = links.columns
    links = written(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                    .where("a <> b").distinct(), "links")
    labels = None
    turn = 0
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda node: F.xxhash64(F.lit(turn), node)
        first = F.min(F.struct(order(F.col("b")).alias("order"), F.col("b").alias("node")))
        steps = written(
            both.groupBy("a").agg(first.alias("first"))
            .select(F.col("a").alias("node"),
                    F.when(F.col("first.order") < order(F.col("a")), F.col("first.node"))
                    .otherwise(F.col("a")).alias("next")), "steps")
        if labels is None:
            labels = steps.withColumnRenamed("next", "component")
        else:
            labels = written(
                labels.join(steps.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("next", "component").alias("component")), "labels")
        for end in ("a", "b"):
            links = (links.join(steps.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("next", end))
        links = written(links.select("a", "b").where("a <> b").distinct(), "links")
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
