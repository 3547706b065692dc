"""Whitening of embeddings with exact sums.

Entries become whole steps of 1/64. The sums of products that a covariance needs are counted on bits: the bit
planes of every dimension, less its smallest value, are packed across rows into 64-bit words, and the ones that two
planes share count with the product of their places. Nothing is rounded before the eigenvectors are taken, so the
result doesn't depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.tables import written

STEPS, SHIFT = 64, 1_000_000
#: Larger entries count as this many steps, so that all sums fit a decimal of 38 digits.
MOST_STEPS = 1 << 47
COMPONENTS = 16
#: An eigenvalue below this share of the greatest one is rounding: its component has no variance to scale.
NO_VARIANCE = 1e-12
WORD_BITS = 64


def complete(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def in_steps(vector: Column) -> Column:
    """The vector as whole steps, shifted above zero."""
    most = F.lit(float(MOST_STEPS))
    return F.transform(vector, lambda v: F.floor(F.greatest(F.least(v.cast("double") * STEPS, most), -most)) + SHIFT)


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector of an Arrow array of equally long lists."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def bit_planes(x: np.ndarray) -> np.ndarray:
    """(plane, dimension, word): bits of the non-negative columns of x, packed across rows."""
    planes = max(int(x.max()).bit_length(), 1)
    rows = np.zeros((x.shape[1], -(-len(x) // WORD_BITS) * WORD_BITS), np.int64)
    rows[:, : len(x)] = x.T
    return np.stack([np.packbits((rows >> p & 1).astype(np.uint8), axis=1).view(np.uint64) for p in range(planes)])


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the product of each two columns, as Python's integers; columns aren't negative."""
    planes = bit_planes(x)
    total = np.zeros((x.shape[1],) * 2, object)
    for p, one in enumerate(planes):
        for q, other in enumerate(planes[: p + 1]):
            shared = np.stack([np.bitwise_count(column & other).sum(1, dtype=np.int64) for column in one]).astype(object)
            total += (shared if p == q else shared + shared.T) << (p + q)
    return total


def sums(distinct: DataFrame) -> DataFrame:
    """i, j, total: exact sums over all rows of x_i * x_j for i <= j, of x_i for j = -1, and the count for i = j = -1."""
    schema = pa.schema([("i", pa.int32()), ("j", pa.int32()), ("total", pa.decimal128(38, 0))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, first, second = 0, 0, 0
        for b in batches:
            if not b.num_rows:
                continue
            x = matrix(b.column(0))
            low = x.min(0)
            above, least = (x - low).sum(0, dtype=object), low.astype(object)
            n, first = n + len(x), first + above + len(x) * least
            second = second + products(x - low) + np.outer(above, least) + np.outer(least, above) + len(x) * np.outer(least, least)
        if n:
            i, j = np.triu_indices(len(first))
            places = np.arange(len(first))
            told = [(i, j, second[i, j]), (places, np.full(len(places), -1), first), ([-1], [-1], [n])]
            i, j, total = (np.concatenate(c) for c in zip(*told, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(t) for t in total], schema.field(2).type)], schema=schema)

    return distinct.mapInArrow(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


@dataclass(frozen=True)
class Whitening:
    """n fitted vectors with their sums by dimension; components by falling eigenvalue, one in each column."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def distances(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly."""
        fits = (int(np.abs(x).max(initial=0)) + 1) * self.n < 1 << 62
        return x * self.n - self.sums.astype(np.int64) if fits else x.astype(object) * self.n - self.sums

    def project(self, distances: np.ndarray) -> np.ndarray:
        """Whitened values of each row; a component without variance has none (NaN)."""
        varies = self.eigenvalues > NO_VARIANCE * max(self.eigenvalues.max(initial=0), 0)
        scale = np.sqrt(np.where(varies, self.eigenvalues, np.nan))
        return (distances / self.n).astype(float) @ self.components / scale


def deviations(distances: np.ndarray) -> list[int | None]:
    """Exact sums of squares of each row; None where a 64-bit number can't hold it."""
    if float(np.abs(distances).max(initial=0)) ** 2 * distances.shape[1] < 2.0**62:
        return (distances.astype(np.int64) ** 2).sum(1).tolist()
    exact = (distances.astype(object) ** 2).sum(1)
    return [t if t < 1 << 63 else None for t in exact]


def fit(distinct: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The whitening of the vectors; None without any. The driver gets one number per pair of dimensions."""
    found = {(r["i"], r["j"]): int(r["total"]) for r in sums(distinct).collect()}
    if not found:
        return None
    n, width = found[-1, -1], sum(j == -1 for _, j in found) - 1
    total = np.array([found[i, -1] for i in range(width)], object)
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (n * found[i, j] - total[i] * total[j]) / (n * n)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    return Whitening(n, total, vectors[:, order], values[order], float(np.trace(covariance)))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float | None:
    """The greatest difference between the covariance of the whitened vectors and the identity, measured on all of them."""
    schema = pa.schema([("i", pa.int32()), ("j", pa.int32()), ("total", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = fitted.components.shape[1]
        total = np.zeros((width, width))
        for b in batches:
            if b.num_rows:
                values = fitted.project(fitted.distances(matrix(b.column(0))))
                total += values.T @ values
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], schema=schema)

    told = distinct.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    errors = [abs(r["total"] / fitted.n - (r["i"] == r["j"])) for r in told]
    return max((e for e in errors if not np.isnan(e)), default=None)


def whitened(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the component with the greatest variance first.

    Vectors that are null or empty, or hold null or non-finite entries, are left out, and so are those whose
    length isn't the usual one (of two usual lengths, the greater). Every distinct vector is fitted once.

    vec_id, component from 1, ``n`` fitted vectors, ``deviation`` (the sum of (n * x - sum of x)² over dimensions;
    null beyond 64 bits), ``whitened`` (null without variance), the share of the variance that the component
    ``explained``, and ``identity_error``, how far the whitened vectors' covariance is from the identity at most.
    Columns other than vec_id and the vector are ignored; repeated ids give their rows each.
    """
    valid = embeddings.select(F.col("vec_id").cast("long"), F.col(vector).alias("vector")).where(complete(F.col("vector")))
    usual = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows = valid.where(F.size("vector") == usual["width"]).select("vec_id", in_steps(F.col("vector")).alias("x"))
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, components)
    error = identity_error(distinct, fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = fitted.components.shape[1]
        explained = fitted.eigenvalues / fitted.trace if fitted.trace > 0 else np.full(k, np.nan)
        for b in batches:
            if not b.num_rows:
                continue
            distances = fitted.distances(matrix(b.column(1)))
            each = np.repeat(np.arange(b.num_rows), k)
            of_row = lambda values, kind: pa.array(values, kind).take(pa.array(each))
            told = [
                b.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), b.num_rows), pa.int32()),
                pa.array(np.full(len(each), fitted.n)), of_row(deviations(distances), pa.int64()),
                pa.array(fitted.project(distances).ravel(), from_pandas=True), pa.array(np.tile(explained, b.num_rows), from_pandas=True),
                pa.array([error] * len(each), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(told, names=[c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's embeddings on their first 16 whitened components."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
