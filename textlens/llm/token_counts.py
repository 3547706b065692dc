"""Token counts of whole texts under a byte-level vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.pieces import Pieces, cut, tokenizer
from textlens.llm.tables import documents, slices

SCHEMA = "doc_id long, n_bytes long, n_tokens long"
ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=2)
def lengths(path: str, lead: str) -> Pieces:
    """Token counts of pieces that stand after ``lead``."""
    def encode(batch: list[str], lead: str = lead) -> Iterator[int]:
        return map(len, tokenizer(path).encode_batch_fast([lead + p for p in batch], add_special_tokens=False))

    return Pieces(encode, lambda marks: next(encode([marks], "")))


def stands_apart(piece: str) -> bool:
    """Whether the spaces around a piece start tokens: no white space touches them."""
    return bool(piece) and not piece[0].isspace() and not piece[-1].isspace()


def joined(words: list[str]) -> list[str]:
    """Parts between single spaces, put together again where white space meets white space."""
    pieces = words[:1]
    for w in words[1:]:
        if w and not w[0].isspace() and not pieces[-1][-1:].isspace() and (pieces[-1] or len(pieces) == 1):
            pieces.append(w)
        else:
            pieces[-1] += " " + w
    return pieces


def count_tokens(texts: pa.Array, path: str) -> np.ndarray:
    """The number of tokens of each text, as the library gives it for the whole text.

    A space between two characters that aren't white space always starts a token, so texts are cut there.
    """
    pieces, codes, bounds = cut(texts)
    apart = np.fromiter(map(stands_apart, pieces), bool, len(pieces))
    after, first = np.zeros(len(pieces), np.int64), codes[bounds[:-1]]
    after[apart] = lengths(path, " ").values_of([p for p, a in zip(pieces, apart, strict=True) if a])
    starts = [pieces[k] for k in first]
    total = np.concatenate([[0], np.cumsum(after[codes])])
    counts = total[bounds[1:]] - total[bounds[:-1]] - after[first] + lengths(path, "").values_of(starts)
    odd = np.concatenate([[0], np.cumsum(~apart[codes])])
    for k in np.flatnonzero(odd[bounds[1:]] - odd[bounds[:-1]]):
        start, *rest = joined([pieces[c] for c in codes[bounds[k] : bounds[k + 1]]])
        counts[k] = sum(lengths(path, "").encode([start])) + sum(lengths(path, " ").encode(rest))
    return counts


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, UTF-8 bytes and tokens of every row's whole text.

    A null or empty text has 0 of both; repeated rows and null ids come back as they are; other columns
    are ignored. Special strings in a text count as the library's default counts them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, texts in slices(b):
                n_bytes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(count_tokens(texts, vocabulary))], schema=ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token counts of all documents, and which of them exceed a model's limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(documents(spark, folder), path).withColumn("over_limit", F.col("n_tokens") > limit)
