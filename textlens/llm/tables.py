"""Reading text from Arrow batches and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import scratch_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


#: About the most bytes of text that an operator looks at together.
SLICE_BYTES = 24 << 20


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """A batch's first column and its texts in slices of about the same bytes; a null text is empty.

    Memory that Arrow needed for a slice is given back after it, as idle workers keep theirs beside busy ones.
    """
    texts = pc.fill_null(batch.column(1), "")
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.column(0).slice(start, stop - start), texts.slice(start, stop - start)
        start = stop
        pa.default_memory_pool().release_unused()


def byte_texts(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time."""
    return (x.as_py() for x in texts.cast(pa.large_binary()))


def columns(names: Iterable[str], rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the given rows, whose values stand in the order of the names."""
    by_name = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: () for n in names}
    return pa.RecordBatch.from_arrays([pa.array(by_name[f.name], f.type) for f in schema], schema=schema)


#: With this setting, Spark removes the files of a job's shuffles as soon as the job ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared checkpoint folder: computed once, safe when executors are lost.

    Nothing reads the shuffles behind the table again, so their files go at once instead of filling the disks.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remainder(key, divisor: int):
    """crc32 of the key's text modulo the divisor, a split that stays the same at every size."""
    return F.crc32(key.cast("string").cast("binary")) % divisor
