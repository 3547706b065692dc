"""Packing token sequences by harmonic classes.

A document's ids are cut into pieces whose lengths are reciprocal shares of the capacity C: C, C/2, C/4
and so on, by the binary digits of its length. A sequence of the class C/k holds exactly k such pieces, so
it is full, and every worker fills its own sequences without hearing from others. What is left of a class
at a worker's end is split by the binary digits of its number: such a sequence is shorter than C, has a
power of two as its length, and needs no padding either.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.pieces import Pieces, cut, tokenizer
from textlens.llm.tables import columns, documents, slices

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
ARROW = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in NAMES])
ID_BYTES = 4
#: Most bytes of ids in one batch of results.
OUT_BYTES = 4 << 20
#: About the most bytes of text whose ids are looked up together. The lookup takes several times as much memory.
TEXT_BYTES = 4 << 20


def id_bytes(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit ids."""
    return struct.pack(f"<{len(ids)}I", *ids)


def encoded(path: str) -> Pieces:
    """Ids of pieces, remembered as long as the caller keeps this.

    A word of plain letters is one word to the vocabulary and goes to its model at once.
    """

    def encode(batch: list[str]) -> Iterator[bytes]:
        library = tokenizer(path)
        odd = [p for p in batch if not (p.isascii() and p.isalpha())]
        found = iter(library.encode_batch_fast(odd, add_special_tokens=False))
        word = library.model.tokenize
        for p in batch:
            yield id_bytes([t.id for t in word(p.lower())] if p.isascii() and p.isalpha() else next(found).ids)

    return Pieces(encode, lambda marks: next(encode([marks])))


def token_ids(texts: pa.Array, path: str, known: Pieces | None = None) -> Iterator[bytes]:
    """The ids of each whole text. ``known`` remembers pieces from one call to the next."""
    known = encoded(path) if known is None else known
    pieces, codes, bounds = cut(pc.replace_substring(texts, "\n", " "))
    found = pa.array(known.values_of(pieces), pa.large_binary()).take(pa.array(codes))
    at, data = np.frombuffer(found.buffers()[1], np.int64)[bounds], memoryview(found.buffers()[2] or b"")
    return (bytes(data[a:b]) for a, b in pairwise(at.tolist()))


def cuts(n: int, capacity: int) -> Iterator[int]:
    """Lengths of the pieces of n ids: whole capacities, then the powers of two in what is left."""
    for _ in range(n // capacity):
        yield capacity
    size = capacity // 2
    while size:
        if n & size:
            yield size
        size //= 2


class Bins:
    """One worker's open sequence of each class."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        for k, p in enumerate(pieces):
            yield *p, self.next_id, k * p[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Place a piece; gives the rows of the sequence that it fills, if any."""
        held = self.open.setdefault(piece[2], [])
        held.append(piece)
        if len(held) * piece[2] == self.capacity:
            yield from self._close(self.open.pop(piece[2]))

    def rest(self) -> Iterator[tuple]:
        for length, held in self.open.items():
            for n in cuts(len(held), self.capacity // length):
                yield from self._close(held[:n])
                held = held[n:]


def pack(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``capacity`` must be a power of two. A null or empty text is the end id alone. Repeated rows and null
    ids are packed like any other row; other columns are ignored. Sequence ids are unique, not gapless.
    The vocabulary must drop white space, so that a text can be cut at any space.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = id_bytes([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, rows, size = Bins(capacity, TaskContext.get().partitionId() << 40), [], 0
        known = encoded(vocabulary)  # ends with the task, as idle workers keep what they hold
        for b in batches:
            for keys, texts in slices(b, TEXT_BYTES):
                for doc_id, ids in zip(keys.to_pylist(), token_ids(texts, vocabulary, known), strict=True):
                    ids, at = ids + end, 0
                    total = len(ids) // ID_BYTES
                    for n in cuts(total, capacity):
                        full = list(bins.add((doc_id, at, n, ids[at * ID_BYTES : (at + n) * ID_BYTES], total)))
                        at += n
                        rows += full
                        size += capacity * ID_BYTES * bool(full)
                    if size >= OUT_BYTES:
                        yield columns(NAMES, rows, ARROW)
                        rows, size = [], 0
        yield columns(NAMES, [*rows, *bins.rest()], ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(documents(spark, folder), path, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
