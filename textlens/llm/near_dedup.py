"""Near copies of documents by MinHash and an LSH forest.

Every distinct set of shingles has a MinHash signature. Each tree of the forest is one sorted order of the
signatures, starting at its own hash functions. Signatures that share a tree's first DEPTH hashes form a
region; inside it, deeper agreement brings similar ones next to each other, and their whole signatures tell
which pairs can be similar enough. These are confirmed on the full sets.

A first pass links each text with its most similar partners in every tree. The second one compares all texts
of a region that the first left in different groups, in blocks of bounded size. A block is confirmed in one task, which
tells a spanning forest of its links. So a dense region isn't expanded into all of its pairs, and no link between groups
is lost, however large the region is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.components import components, spanning
from textlens.llm.shingles import multipliers, shingle_sets, signature
from textlens.llm.tables import documents, slices, written

TREES, DEPTH, HASHES = 24, 4, 128
HASH_BYTES = 4
#: Partners that a text has in each tree in the first pass.
PARTNERS = 2
#: Rows of a region that the first pass compares at once; in a larger region every row meets half as many neighbours.
BLOCK = 1024
#: Shingles that two texts or more share are looked at so many at a time.
COLUMNS = 4096
#: A pair is confirmed on its full sets unless its signatures put it so many standard errors below the threshold.
#: Fewer pairs at the threshold are lost by this than by sharing no region.
MARGIN = 6.5


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, ``node`` (a digest of the shingle set; null if empty), size of the set and signature."""
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.binary()), ("n_shingles", pa.int64()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = multipliers(HASHES)
        for b in batches:
            for ids, texts in slices(b):
                sets = list(shingle_sets(texts))
                nodes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                found = [signature(s, factors).astype("<u4").tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([ids, pa.array(nodes, pa.binary()), pa.array(map(len, sets), pa.int64()), pa.array(found, pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, node binary, n_shingles long, signature binary")


def regions(distinct: DataFrame) -> DataFrame:
    """tree, region, node and signature for all regions of two or more texts."""
    width = DEPTH * HASH_BYTES
    prefix = lambda t: F.xxhash64(F.lit(t), F.substring("signature", t * width + 1, width))
    members = distinct.select("node", F.posexplode(F.array(*map(prefix, range(TREES)))).alias("tree", "region"))
    shared = members.groupBy("region").count().where("count > 1").select("region")
    return members.join(shared, "region").join(distinct.select("node", "signature"), "node")


def meetings(members: DataFrame) -> DataFrame:
    """tree, region, node and label of texts to compare, where ``region`` is now a part of bounded size.

    A region's texts are dealt into blocks of about half of BLOCK, and two blocks at a time make a part, so any
    two texts with different labels meet. A label with more texts than a block has blocks of its own; these
    don't meet each other, and a region with one label alone is left out.
    """
    size = BLOCK // 2
    counts = written(members.groupBy("region", "label").agg(F.count(F.lit(1)).alias("n")), "counts")
    mixed = counts.groupBy("region").agg(F.count(F.lit(1)).alias("labels"), F.sum(F.when(F.col("n") <= size, F.col("n"))).alias("rest"))
    large = F.col("n") > size
    dealt = written(
        counts.join(mixed.where("labels > 1"), "region").select(
            "region", "label", F.when(large, F.col("label")).otherwise(F.lit(b"")).alias("own"),
            F.ceil(F.when(large, F.col("n")).otherwise(F.col("rest")) / size).alias("blocks"),
        ),
        "dealt",
    )
    blocks = dealt.select("region", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).distinct()
    one, other = blocks.toDF("region", "own", "block"), blocks.toDF("region", "own_2", "block_2")
    apart = (F.col("own") < F.col("own_2")) | ((F.col("own") == b"") & (F.col("own_2") == b"") & (F.col("block") <= F.col("block_2")))
    ends = F.array(F.struct("own", "block"), F.struct(F.col("own_2").alias("own"), F.col("block_2").alias("block")))
    part = F.xxhash64("region", "own", "block", "own_2", "block_2").alias("part")
    parts = one.join(other, "region").where(apart).select("region", part, F.explode(F.array_distinct(ends)).alias("end")).select("region", "part", "end.*")
    placed = members.join(dealt, ["region", "label"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    return placed.join(parts, ["region", "own", "block"]).select("tree", F.col("part").alias("region"), "node", "label")


def least_agreement(percent: int) -> float:
    """The share of equal hashes below which sets can't be expected to share ``percent`` of their union."""
    share = percent / 100
    return share - MARGIN * float(np.sqrt(share * (1 - share) / HASHES))


def agreement(nodes: int, signatures: list[bytes], labels: list, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The hashes, and for each two nodes the share of equal ones; 0 if it is below ``least`` or both have one label."""
    hashes, named = np.frombuffer(b"".join(signatures), "<u4").reshape(nodes, HASHES), np.array(labels, object)
    alike = np.stack([(hashes == h).mean(1) for h in hashes])
    alike[(named[:, None] == named[None]) | (alike < least)] = 0
    return hashes, alike


def regions_of(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[list[tuple]]:
    """Rows of each region, whose name stands first; a region of over ``most`` rows in blocks that half overlap."""
    held: list[tuple] = []
    for b in batches:
        for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if held and held[0][0] != row[0]:
                yield held
                held = []
            elif len(held) == most:
                yield held
                held = held[most // 2 :]
            held.append(row)
    if held:
        yield held


def best_partners(found: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of nodes whose signatures agree in at least that share: each node's PARTNERS nearest ones in a region."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: set[tuple[bytes, bytes]] = set()
        told = lambda: pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.binary()) for k in (0, 1)], schema=schema)
        for rows in regions_of(batches, BLOCK):
            nodes = [r[1] for r in rows]
            _, alike = agreement(len(rows), [r[2] for r in rows], nodes, least)
            if len(nodes) > PARTNERS:
                best = np.argpartition(-alike, PARTNERS - 1, axis=1)[:, :PARTNERS]
                chosen = np.zeros(alike.shape, bool)
                np.put_along_axis(chosen, best, True, axis=1)
                alike[~(chosen | chosen.T)] = 0
            out.update((min(nodes[i], nodes[j]), max(nodes[i], nodes[j])) for i, j in zip(*np.nonzero(np.triu(alike)), strict=True))
            if len(out) > 100_000:
                yield told()
                out.clear()
        yield told()

    dealt = found.select("region", "node", "signature").repartitionByRange("region", "signature")
    return dealt.sortWithinPartitions("region", "signature").mapInArrow(run, "a binary, b binary").distinct()


def open_nodes(parts: DataFrame, least: float) -> DataFrame:
    """region, node and label of those that may be linked with another label's node in the region.

    A pair counts in the first tree where its ends share a region. Regions must be of bounded size.
    """
    schema = pa.schema([("region", pa.int64()), ("node", pa.binary()), ("label", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in regions_of(batches):
            tree = rows[0][4]
            hashes, alike = agreement(len(rows), [r[2] for r in rows], [r[3] for r in rows], least)
            for t in range(tree):
                start = np.unique(hashes[:, t * DEPTH : (t + 1) * DEPTH], axis=0, return_inverse=True)[1].ravel()
                alike[start[:, None] == start[None]] = 0
            kept = [rows[k] for k in np.flatnonzero(alike.any(1))]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in kept], f.type) for k, f in zip((0, 1, 3), schema, strict=True)], schema=schema)

    rows = parts.select("region", "node", "signature", "label", "tree").repartition("region").sortWithinPartitions("region")
    return rows.mapInArrow(run, "region long, node binary, label binary")


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each two different sets. Only elements that two of them share are looked at."""
    elements, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    number = np.cumsum(uses > 1) - 1
    held = uses[place] > 1
    owner, column = owner[held], number[place[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    sizes = np.zeros((len(sets),) * 2, np.float32)
    for low in range(0, int((uses > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        sizes += table @ table.T
    return sizes


def links_between(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what full sets connect in each region between different labels: fewer than it has nodes."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in regions_of(batches):
            sets, labels = [np.array(r[3], np.int64) for r in rows], np.array([r[2] for r in rows], object)
            shared, size = shared_sizes(sets).astype(np.int64), np.array([len(x) for x in sets])
            alike = (100 * shared >= percent * (size[:, None] + size[None] - shared)) & (labels[:, None] != labels[None])
            found = [(rows[i][1], rows[k][1]) for i, k in spanning(alike)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], schema=schema)

    return members.select("region", "node", "label", "shingles").repartition("region").sortWithinPartitions("region").mapInArrow(run, "a binary, b binary")


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """node and its sorted shingles, for the wanted documents (doc_id, node)."""
    schema = pa.schema([("node", pa.binary()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, texts in slices(b):
                sets = list(shingle_sets(texts))
                nodes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array([s.view(np.int64) for s in sets], schema.field(1).type)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    made = texts.mapInArrow(run, "node binary, shingles array<long>")
    return made.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least that percentage of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"), (F.size("x") + F.size("y")).alias("total"))
    return both.where(F.lit(100) * F.col("n") >= F.lit(percent) * (F.col("total") - F.col("n"))).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per row of the documents: the size of its shingle set, its group of near copies, and whether it stays.

    Texts are linked if their sets of five-word shingles share ``percent`` of their union. ``component_id``
    is the least doc_id in the group, whose row is ``kept``. Null, empty and wordless texts have no shingles
    and are groups of their own. Rows with a null id take part; without any other id in their group they
    are their own, with a null ``component_id``. Columns other than doc_id and text are ignored.
    """
    rows = written(signatures(docs), "signatures")
    distinct = written(rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct")
    found = written(regions(distinct), "regions")
    sets = written(sets_of(docs, distinct.join(found.select("node").distinct(), "node").select("doc_id", "node")), "sets")
    least = least_agreement(percent)
    first = written(confirmed(best_partners(found, least), sets, percent), "links")
    groups = components(first)
    members = found.select("tree", "region", "node").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = meetings(written(members, "members")).join(distinct.select("node", "signature"), "node")
    more = written(links_between(written(open_nodes(apart, least), "open").join(sets, "node"), percent), "links")
    whole = components(first.union(more))
    labelled = distinct.select("node", "doc_id").join(whole, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least_id = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = written(labelled.join(least_id, "label").select("node", "component_id"), "groups")
    linked = rows.where("node is not null").join(named, "node").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(documents(spark, folder), percent=85)


def without_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, unchanged, with one of each group of near copies.

    Rows that share an id stay or go together, and equal ones among them stay once.
    """
    kept = near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])
