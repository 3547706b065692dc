"""Weighted k-means over a table of vectors, from many starts at the same time.

Every pass reads the vectors once for all starts. The first passes choose the starts' centres one after another, each
with a chance in proportion to its squared distance from those chosen before; the others move the centres to the
means of their clusters. Only centres and sums of clusters reach the driver, whose number doesn't depend on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STARTS, MOST_MOVES = 16, 60
#: A start stands still when its cost falls by less than this share.
STILL = 1e-5


def uniform(places: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the place (a 64-bit hash of the row) and the draw alone."""
    x = places.view(np.uint64) + np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return ((x >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(start, vector, centre): squared distances to the centres of each start."""
    starts, k, width = centres.shape
    flat = centres.reshape(-1, width)
    found = (vectors**2).sum(1)[:, None] + (flat**2).sum(1)[None] - 2 * vectors @ flat.T
    return np.maximum(found, 0).reshape(len(vectors), starts, k).transpose(1, 0, 2)


def over(points: DataFrame, schema: str, look: Callable[[np.ndarray, np.ndarray, np.ndarray], list[tuple]]) -> DataFrame:
    """Rows that ``look`` gives for the vectors, weights and places of each batch of points."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                vectors = b.column(0).flatten().to_numpy().reshape(b.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in look(vectors, b.column(1).to_numpy(), b.column(2).to_numpy())], names=names)

    return points.select("vec", F.col("weight").cast("double"), F.xxhash64("vec")).mapInArrow(run, schema)


def first_centres(points: DataFrame, k: int, starts: int = STARTS) -> np.ndarray:
    """(start, centre, dimension): k different points for each start, likely far from each other."""
    chosen: np.ndarray | None = None
    for draw in range(k):

        def nominate(vectors: np.ndarray, weights: np.ndarray, places: np.ndarray) -> list:
            away = np.ones((starts, len(vectors))) if chosen is None else distances(vectors, chosen).min(2)
            away[away < 1e-12] = 0
            # The least of these waiting times belongs to each point with a chance in proportion to weight * distance.
            with np.errstate(divide="ignore"):
                wait = np.stack([-np.log(uniform(places, s * k + draw)) for s in range(starts)]) / (away * weights)
            best = wait.argmin(1)
            return [np.arange(starts, dtype=np.int32), wait.min(1), vectors[best].tolist()]

        told = over(points, "start int, wait double, vec array<double>", nominate).groupBy("start").agg(F.min_by("vec", "wait").alias("vec"))
        new = np.array([r["vec"] for r in told.orderBy("start").collect()])[:, None]
        chosen = new if chosen is None else np.concatenate([chosen, new], axis=1)
    return chosen


def moved(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means of the clusters around the centres, their weights, and the cost of each start before the move."""
    starts, k, width = centres.shape

    def gather(vectors: np.ndarray, weights: np.ndarray, _: np.ndarray) -> list:
        away = distances(vectors, centres)
        nearest = away.argmin(2)
        own = (nearest[:, :, None] == np.arange(k)) * weights[None, :, None]
        sums = own.transpose(0, 2, 1) @ vectors
        cost = (own * away).sum(1)
        s, c = np.indices((starts, k), dtype=np.int32)
        return [s.ravel(), c.ravel(), own.sum(1).ravel(), cost.ravel(), sums.reshape(-1, width).tolist()]

    told = over(points, "start int, cluster int, weight double, cost double, total array<double>", gather).groupBy("start", "cluster").agg(
        F.sum("weight").alias("weight"), F.sum("cost").alias("cost"), vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total")
    )
    means, weights, costs = centres.copy(), np.zeros((starts, k)), np.zeros(starts)
    for r in told.collect():
        at = r["start"], r["cluster"]
        weights[at], costs[r["start"]] = r["weight"], costs[r["start"]] + r["cost"]
        if r["weight"]:
            means[at] = np.array(r["total"]) / r["weight"]
    return means, weights, costs


def farthest(points: DataFrame, centres: np.ndarray, n: int) -> np.ndarray:
    """The n different points farthest from their centres."""

    def tell(vectors: np.ndarray, _: np.ndarray, __: np.ndarray) -> list:
        away = distances(vectors, centres[None])[0].min(1)
        best = np.argsort(-away)[:n]
        return [away[best], vectors[best].tolist()]

    found = over(points, "away double, vec array<double>", tell).groupBy("vec").agg(F.max("away").alias("away")).orderBy(F.desc("away")).limit(n)
    return np.array([r["vec"] for r in found.collect()])


def fit(points: DataFrame, k: int, starts: int = STARTS) -> np.ndarray:
    """k centres (as many as there are different points, if fewer) for points with ``vec`` and ``weight``; no cluster is empty."""
    k = min(k, points.select("vec").distinct().limit(k).count())
    if not k:
        return np.zeros((0, 0))
    centres, before = first_centres(points, k, starts), np.full(starts, np.inf)
    for _ in range(MOST_MOVES):
        means, weights, costs = moved(points, centres)
        if (before - costs <= STILL * costs).all():
            break
        centres, before = means, costs
    best = min(range(starts), key=lambda s: ((weights[s] == 0).any(), costs[s]))
    chosen, empty = centres[best], weights[best] == 0
    while empty.any():
        chosen[empty] = farthest(points, chosen[~empty], int(empty.sum()))
        empty = moved(points, chosen[None])[1][0] == 0
    return chosen


def nearest(points: DataFrame, centres: np.ndarray, key: str) -> DataFrame:
    """The key of each point and its ``cluster``, the place of the nearest centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                vectors = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1)
                own = distances(vectors, centres[None])[0].argmin(1)
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(own, pa.int32())], names=[key, "cluster"])

    return points.select(key, "vec").mapInArrow(run, f"{key} string, cluster int")
