"""Exact copies among arriving documents and a standing snapshot.

A snapshot never changes, so each of its shards gets a static binary-fuse filter once. An arriving batch is
first grouped by itself; the filters then screen its distinct digests, and only those that may be known are
joined with the snapshot's exact buckets, where all 32 bytes of the digest and the length of the text must
agree. Texts are never shuffled, and a text with very many copies is one row after partial grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.tables import byte_texts, documents, remainder, slices, written

#: Distinct digests for which one filter is built, on average.
SHARD_KEYS = 200_000
SEGMENT, TRIES = 1 << 11, 100
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class FuseFilter:
    """Binary fuse filter: 3 slots of 8 bits for each key, in neighbouring segments. No key is missed."""

    seed: int
    segments: int
    slots: np.ndarray

    @staticmethod
    def places(keys: np.ndarray, seed: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Three slots and the fingerprint of each 64-bit key."""
        h = keys ^ (np.uint64(seed + 1) * MIX)
        h = (h ^ h >> np.uint64(32)) * MIX
        h ^= h >> np.uint64(29)
        first = (h >> np.uint64(40)).astype(np.int64) % segments
        within = [(h >> np.uint64(s)).astype(np.int64) & (SEGMENT - 1) for s in (0, 11, 22)]
        return np.stack([(first + k) * SEGMENT + w for k, w in enumerate(within)]), (h >> np.uint64(33)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel slots that only one key still uses, then fill them in the opposite order."""
        keys = np.unique(keys)
        segments = max(1, int(len(keys) * 1.25 / SEGMENT) + 1)
        for seed in range(TRIES):
            at, mark = cls.places(keys, seed, segments)
            n_slots = (segments + 2) * SEGMENT
            uses = np.bincount(at.ravel(), minlength=n_slots)
            owner = np.zeros(n_slots, np.int64)
            for row in at:
                np.add.at(owner, row, np.arange(len(keys)))
            layers, left, ready = [], len(keys), np.flatnonzero(uses == 1)
            while len(ready):
                own, first = np.unique(owner[ready], return_index=True)
                layers.append((own, ready[first]))
                left -= len(own)
                for row in at[:, own]:
                    np.subtract.at(uses, row, 1)
                    np.subtract.at(owner, row, own)
                touched = np.unique(at[:, own])
                ready = touched[uses[touched] == 1]
            if not left:
                slots = np.zeros(n_slots, np.uint8)
                for own, slot in reversed(layers):
                    a, b, c = slots[at[:, own]]
                    slots[slot] = mark[own] ^ a ^ b ^ c ^ slots[slot]
                return cls(seed, segments, slots)
            segments += 1 + seed * segments // 10
        raise RuntimeError("no filter for these keys")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at, mark = self.places(keys, self.seed, self.segments)
        a, b, c = self.slots[at]
        return a ^ b ^ c == mark


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the text with A to Z in lower case, and its length in bytes."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("n_bytes", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, texts in slices(b):
                found = [hashlib.sha256(t.lower()).digest() for t in byte_texts(texts)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary()), pc.binary_length(texts).cast(pa.int64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, digest binary, n_bytes long")


def groups(rows: DataFrame, shards: int) -> DataFrame:
    """One row for each distinct text: the greatest id and the number of copies."""
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    found = rows.groupBy("digest", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return found.select(shard, "digest", "n_bytes", "keep_id", "group_size")


def keys_of(digest: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d)[:8] for d in digest), np.uint64)


def filters(snapshot: DataFrame) -> DataFrame:
    """The static filter of each shard of a snapshot."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(keys_of(rows["digest"]))
        return pd.DataFrame({"shard": rows["shard"][:1], "seed": f.seed, "segments": f.segments, "slots": [f.slots.tobytes()]})

    return snapshot.select("shard", "digest").groupBy("shard").applyInPandas(build, "shard int, seed int, segments int, slots binary")


def screened(batch: DataFrame, snapshot_filters: DataFrame) -> DataFrame:
    """The batch's groups with ``may_be_known``, which is false only for texts not in the snapshot."""

    def screen(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or found.empty:
            return rows.assign(may_be_known=False)
        f = found.iloc[0]
        known = FuseFilter(f["seed"], f["segments"], np.frombuffer(f["slots"], np.uint8)).may_hold(keys_of(rows["digest"]))
        return rows.assign(may_be_known=known)

    schema = "shard int, digest binary, n_bytes long, keep_id long, group_size long, may_be_known boolean"
    return batch.groupBy("shard").cogroup(snapshot_filters.groupBy("shard")).applyInPandas(screen, schema)


def exact_duplicates(docs: DataFrame, arrived) -> DataFrame:
    """Per row of the documents: which row of its group of equal texts stays, and the group's size.

    ``arrived`` is the condition for rows of the new batch; all others are the snapshot. Texts are equal if
    they are identical after lower-casing A to Z; null counts as empty. The greatest doc_id stays, and one of
    several rows with that id isn't told from the others: all have ``kept``. A null id stays only in a group
    without any other id. Columns other than doc_id and text are ignored.
    """
    rows = written(digests(docs), "digests")
    shards = rows.count() // SHARD_KEYS + 1
    snapshot = written(groups(rows.where(~arrived), shards), "snapshot")
    batch = written(screened(groups(rows.where(arrived), shards), filters(snapshot)), "batch")
    same = ["digest", "n_bytes"]
    known = batch.where("may_be_known").select(*same, F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    standing = snapshot.join(known, same, "left").select(
        *same, F.greatest("keep_id", "new_id").alias("keep_id"), (F.col("group_size") + F.coalesce("new_size", F.lit(0))).alias("group_size")
    )
    fresh = batch.join(snapshot.select(*same), same, "left_anti").select(standing.columns)
    found = written(standing.unionByName(fresh), "groups")
    return rows.join(found, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, one half of them taken as arriving in a new batch."""
    return exact_duplicates(documents(spark, folder), F.coalesce(remainder(F.col("doc_id"), 2) == 1, F.lit(True)))
