"""Repeated byte strings within and across documents.

A byte goes if a string of LENGTH bytes around it also starts earlier. Comparing all suffixes would need many
times the corpus, so they are sampled: in every such string the substring of ANCHOR bytes with the least hash
is its anchor, and equal strings have equal anchors. Neighbouring starts with one anchor form a run, named by
the hash of all bytes that its strings touch. Runs are sorted one bucket of equal anchors at a time:

* a run whose name occurred earlier repeats as a whole, however long the tie;
* where a bucket holds different names, some strings of these runs may still be equal. Only there every start
  is compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.llm.shingles import mixed
from textlens.llm.tables import byte_texts, columns, documents, slices, written

LENGTH, ANCHOR = 100, 32
#: Starts that are looked at together; a longer text is cut into such parts, which share bytes.
PART = 1 << 20
POSITION_BITS = 21
BASE = 0x5851F42D4C957F2D
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
OUT_ROWS = 200_000


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 to the 64."""
    steps = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(PART + LENGTH, axis=1)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


class Hashes:
    """Hashes of any substring of a part of a text."""

    def __init__(self, part: np.ndarray) -> None:
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[part] * powers()[0][: len(part)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * powers()[1][start] + (end - start).astype(np.uint64))


def parts(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Each part's first start and its bytes."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PART):
        yield at, data[at : at + PART + LENGTH - 1]


def runs(part: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, name, first start and number of starts of each run."""
    hashes, window = Hashes(part), LENGTH - ANCHOR + 1
    at = np.arange(len(part) - ANCHOR + 1)
    grams = hashes.of(at, at + ANCHOR)
    low = np.uint64((1 << POSITION_BITS) - 1)
    packed = (grams & ~low) | at.astype(np.uint64)
    n = len(at) - window + 1
    padded = np.full(-(-len(at) // window) * window, np.iinfo(np.uint64).max)
    padded[: len(at)] = packed
    blocks = padded.reshape(-1, window)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(back[:n], onward[window - 1 : window - 1 + n]) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.append(first[1:], n)
    return grams[anchor[first]], hashes.of(first, end + LENGTH - 1), first, end - first


def all_runs(docs: DataFrame) -> DataFrame:
    """Runs of every whole text: anchor, name, doc_id, start and n."""
    names = ["anchor", "name", "doc_id", "start", "n"]
    schema = pa.schema([(x, pa.int64()) for x in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for b in batches:
            for ids, texts in slices(b):
                for doc_id, text in zip(ids.to_pylist(), byte_texts(texts), strict=True):
                    for at, part in parts(text):
                        anchor, name, first, n = runs(part)
                        held.append((anchor.view(np.int64), name.view(np.int64), np.full(len(n), doc_id), first + at, n))
                        size += len(n)
                    if size > OUT_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], schema=schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], schema=schema)

    return docs.mapInArrow(run, ", ".join(f"{x} long" for x in names))


def single_starts(docs: DataFrame, doubtful: DataFrame) -> DataFrame:
    """gram, doc_id and start of every string in the doubtful runs."""
    schema = pa.schema([(x, pa.int64()) for x in ("gram", "doc_id", "start")])
    spans = doubtful.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc_id, text, wanted in zip(b.column(0).to_pylist(), byte_texts(b.column(1)), b.column(2), strict=True):
                if not wanted.is_valid:
                    continue
                flat = wanted.values
                start, n = (flat.field(k).to_numpy() for k in (0, 1))
                marked = np.zeros(len(text) + 1, np.int8)
                np.add.at(marked, start, 1)
                np.add.at(marked, start + n, -1)
                chosen = np.flatnonzero(np.cumsum(marked))
                for at, part in parts(text):
                    own = chosen[(chosen >= at) & (chosen < at + PART)] - at
                    grams = Hashes(part).of(own, own + LENGTH).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.full(len(own), doc_id)), pa.array(own + at)], schema=schema)

    # The same left join as the last one: Spark then deals out the texts only once for both.
    return docs.join(spans, "doc_id", "left").mapInArrow(run, "gram long, doc_id long, start long")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """doc_id, start and n for ranges of starts whose strings also start earlier."""
    order = ["doc_id", "start"]
    found = all_runs(docs.where("doc_id is not null")).withColumns({
        "seen": F.rank().over(Window.partitionBy("anchor", "name").orderBy(*order)) > 1,
        "mixed": F.min("name").over(Window.partitionBy("anchor")) != F.max("name").over(Window.partitionBy("anchor")),
    })
    kept = written(found.where("seen or mixed").select(*order, "n", "seen"), "runs")
    single = single_starts(docs, kept.where("not seen"))
    again = single.withColumn("seen", F.rank().over(Window.partitionBy("gram").orderBy(*order)) > 1).where("seen")
    return kept.where("seen").select(*order, "n").union(again.select(*order, F.lit(1).cast("long")))


def covered(n_bytes: int, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bounds of the maximal ranges of bytes in strings that start in the given ranges."""
    change = np.zeros(n_bytes + 1, np.int64)
    np.add.at(change, np.minimum(start, n_bytes), 1)
    np.add.at(change, np.minimum(start + n + LENGTH - 1, n_bytes), -1)
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of the documents: ``n_bytes``, ``removed`` (ranges of bytes) and ``kept`` (the other bytes).

    Texts are UTF-8 and null counts as empty. Earlier means a smaller doc_id, or the same one and an earlier
    start; ids must be unique for this. Rows with a null id come back whole and take no part. Cutting bytes
    may split a character, so ``kept`` is binary. Columns other than doc_id and text are ignored.
    """
    given = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_starts(given).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text, found in zip(b.column(0).to_pylist(), byte_texts(b.column(1)), b.column(2), strict=True):
                gone = covered(len(text), *(found.values.field(k).to_numpy() for k in (0, 1))).tolist() if found.is_valid else []
                edges = [0, *(x for span in gone for x in span), len(text)]
                left = b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(text), [{"start": s, "end": e} for s, e in gone], left))
            yield columns(schema.names, rows, schema)

    joined = given.join(ranges, "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats strings of 100 bytes that stand earlier in the corpus."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
