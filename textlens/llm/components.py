"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """node and label for every node of the links (a, b): the least node reachable from it.

    In each round a node takes the least label among its own and its neighbours', then the label of that
    label, which halves long paths. Rounds end when no label changes. Every round's labels are a table, and
    a node with very many neighbours is partially grouped before any shuffle.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    edges = written(both, "links")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        least = near.union(labels.select("node", "label")).groupBy("node").agg(F.min("label").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = written(least.join(further, "label", "left").select("node", F.least("label", "next").alias("label")), "labels")
        changed = moved.join(labels.withColumnRenamed("label", "old"), "node").where("label <> old").limit(1).count()
        labels = moved
        if not changed:
            return labels


def spanning(alike: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what the symmetric matrix connects, fewer than it has rows."""
    left = np.ones(len(alike), bool)
    for root in range(len(alike)):
        if not left[root]:
            continue
        left[root], ready = False, [root]
        while ready:
            i = ready.pop()
            new = np.flatnonzero(alike[i] & left)
            left[new] = False
            ready += new.tolist()
            yield from ((i, k) for k in new.tolist())
