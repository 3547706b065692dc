"""Near copies among embeddings by p-stable hashing.

Vectors are scaled to length 1, so that a cosine is a distance. A table of the hash projects them on random
directions and cuts each projection into cells of WIDTH; vectors in the same cells of all its projections share a
bucket. Vectors that share one in any table are compared by their exact cosine.

The number of projections grows with the number of vectors, so that a bucket holds about BUCKET unrelated ones at any
size, and the number of tables grows with it, so that a pair right at the threshold is missed with a chance of MISSED;
nearer pairs are missed far less often. Each task counts a vector's links and hands on a spanning forest of them, so
a dense group of n vectors gives fewer than n links a table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.components import components, spanning
from textlens.llm.shingles import mixed
from textlens.llm.tables import written
from textlens.llm.whitening import complete

WIDTH, BUCKET, MISSED = 2.0, 256, 0.002
#: A larger bucket is dealt into blocks of this size, and two blocks at a time are compared.
BLOCK = 2048
#: Vectors and directions are rounded to such fractions before they are multiplied. Their products are then exact
#: sums, so a vector has the same buckets in every task.
UNIT = 1 << 20


def same_cell(distance: float) -> float:
    """The chance that two points at that distance fall into one cell of a random projection."""
    r = WIDTH / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


@dataclass(frozen=True)
class Tables:
    """So many tables with so many projections each."""

    tables: int
    projections: int

    @classmethod
    def for_vectors(cls, n: int, least: float) -> Tables:
        """Tables for n vectors, of which those with a cosine of ``least`` or more are wanted."""
        projections = max(1, ceil(log(max(n / BUCKET, 1)) / -log(same_cell(sqrt(2)))))
        shared = same_cell(sqrt(2 - 2 * min(least, 1 - 1e-6))) ** projections
        return cls(ceil(log(MISSED) / log(1 - shared)), projections)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """(vector, table): the bucket of each unit vector in every table."""
        width = units.shape[1]
        chance = np.random.default_rng(width)
        directions = np.rint(chance.normal(size=(width, self.tables * self.projections)) * UNIT)
        offsets = np.rint(chance.random(directions.shape[1]) * WIDTH * UNIT * UNIT)
        cells = np.floor((np.rint(units * UNIT) @ directions + offsets) / (WIDTH * UNIT * UNIT)).astype(np.int64).view(np.uint64)
        found = np.arange(self.tables, dtype=np.uint64) + np.uint64(width)
        for cell in cells.reshape(len(units), self.tables, self.projections).transpose(2, 0, 1):
            found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + cell)
        return found.view(np.int64)


def unit_vectors(raw: list[bytes]) -> np.ndarray:
    """Vectors of one width as rows of length 1. Dividing by the greatest entry first keeps squares in range."""
    x = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def numbered(embeddings: DataFrame, vector: str) -> DataFrame:
    """vec_id, the vector's bytes as doubles, and ``node``, their digest; both null for vectors that link with nothing."""
    schema = pa.schema([("vec_id", pa.int64()), ("node", pa.binary()), ("vector", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # Adding zero makes a negative zero positive, so equal vectors have equal bytes.
            raw = [None if not v.is_valid else (v.values.to_numpy(zero_copy_only=False).astype("<f8") + 0.0).tobytes() for v in b.column(1)]
            nodes = [r and hashlib.blake2b(r, digest_size=16).digest() for r in raw]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(nodes, pa.binary()), pa.array(raw, pa.binary())], schema=schema)

    v = F.col(vector)
    usable = complete(v) & F.exists(v, lambda x: x != 0)
    return embeddings.select(F.col("vec_id").cast("long"), F.when(usable, v).alias("v")).mapInArrow(run, "vec_id long, node binary, vector binary")


def placed(distinct: DataFrame, tables: Tables, whole: bool) -> DataFrame:
    """table and bucket of each vector in all tables; with node, copies and vector if ``whole``."""
    schema = "table int, bucket long" + ", node binary, copies long, vector binary" * whole

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = b["vector"].to_pylist()
            sizes = np.array([len(r) for r in raw])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                found = tables.buckets(unit_vectors([raw[k] for k in own]))
                rows = b.take(pa.array(own))
                for t in range(tables.tables):
                    told = [pa.array(np.full(len(own), t, np.int32)), pa.array(found[:, t])]
                    yield pa.RecordBatch.from_arrays(told + [rows[c] for c in ("node", "copies", "vector") if whole], names=[c.split()[0] for c in schema.split(", ")])

    return distinct.select("node", "copies", "vector").mapInArrow(run, schema)


def parts(distinct: DataFrame, tables: Tables) -> DataFrame:
    """Rows to compare: ``part`` (two blocks x and y of a bucket), the row's ``block``, and the vector.

    Buckets with one vector have no part. Counting comes first and moves numbers only.
    """
    sizes = placed(distinct, tables, False).groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size"))
    large = written(sizes.where(F.col("size") > BLOCK).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).drop("size"), "large-buckets")
    rows = placed(distinct, tables, True).join(large, ["table", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    both = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64("table", "bucket", F.least("block", "other"), F.greatest("block", "other"))
    return both.select(part.alias("part"), "table", (F.col("block") != F.least("block", "other")).alias("second"), (F.col("block") != F.col("other")).alias("apart"), "node", "copies", "vector")


def links(found: DataFrame, tables: Tables, least: float) -> DataFrame:
    """node, other and n: links of a spanning forest (n is null), and how many vectors a node is linked with (other is null).

    Two vectors count in the first table in which they share a bucket.
    """
    schema = pa.schema([("node", pa.binary()), ("other", pa.binary()), ("n", pa.int64())])

    def compare(rows: list[tuple]) -> Iterator[tuple]:
        _, table, _, apart, *_ = rows[0]
        nodes, copies = [r[4] for r in rows], np.array([r[5] for r in rows])
        units = unit_vectors([r[6] for r in rows])
        alike = units @ units.T >= least
        if apart:
            second = np.array([r[2] for r in rows])
            alike &= second[:, None] != second[None]
        np.fill_diagonal(alike, False)
        linked = np.flatnonzero(alike.any(1))
        if not len(linked):
            return
        alike, copies = alike[np.ix_(linked, linked)], copies[linked]
        yield from ((nodes[linked[i]], nodes[linked[k]], None) for i, k in spanning(alike))
        before = tables.buckets(units[linked])[:, :table]
        for i, row in enumerate(alike):
            met = np.flatnonzero(row)
            new = met[~(before[met] == before[i]).any(1)]
            if len(new):
                yield nodes[linked[i]], None, int(copies[new].sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def told() -> pa.RecordBatch:
            out = list(compare(held)) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], f.type) for k, f in enumerate(schema)], schema=schema)

        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if held and (held[0][0], len(held[0][6])) != (row[0], len(row[6])):
                    yield told()
                    held = []
                held.append(row)
        yield told()

    dealt = found.repartition("part").sortWithinPartitions("part", F.length("vector"))
    return dealt.mapInArrow(run, "node binary, other binary, n long")


def near_vectors(embeddings: DataFrame, least: float = 0.9, vector: str = "embedding") -> DataFrame:
    """Per row of the embeddings: how many others it is linked with, its group, and whether it stays.

    Vectors are linked if their cosine is ``least`` or more. ``component_id`` is the least vec_id that links reach, and
    its row is ``kept``. Equal vectors are compared once and count as links of each other. Vectors that are null,
    empty or zero, or hold null or non-finite entries, link with nothing, nor do vectors of different lengths. Rows with a
    null id take part; without any other id in their group they have a null ``component_id``. Columns other than
    vec_id and the vector are ignored.
    """
    rows = written(numbered(embeddings, vector), "vectors")
    usable = rows.where("node is not null")
    distinct = written(usable.groupBy("node").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    tables = Tables.for_vectors(distinct.count(), least)
    found = written(links(parts(distinct, tables), tables, least), "links")
    groups = components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.where("n is not null").groupBy("node").agg(F.sum("n").alias("n"))
    labelled = distinct.select("node", "vec_id", "copies").join(groups, "node", "left").join(counts, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least_id = labelled.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    told = written(labelled.join(least_id, "label").select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "groups")
    linked = usable.select("vec_id", "node").join(told, "node").select("vec_id", "n_links", "component_id")
    alone = rows.where("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the folder's embeddings with a cosine of at least 0.9."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
