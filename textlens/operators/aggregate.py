"""Counting, support limits and ranking.

``freq`` counts rows (or sums a weight), ``users`` counts distinct valid user ids; null ids add to
``freq`` only. Spark plans the distinct count as partial aggregation, a shuffle on (keys, user),
then a shuffle on the keys, so a hot user or a hot key is combined map-side before it travels.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def freq_and_users(
    df: DataFrame, keys: Sequence[str], user: str = "user_id", weight: str | None = None, rare: bool = False
) -> DataFrame:
    """One row for each different combination of keys.

    ``rare`` says that combinations are nearly as many as rows, and that none has a large share of them. Combining rows
    before they travel would then only fill memory, so they travel once, as they are, and are counted where they arrive.
    """
    df = df.repartition(*keys) if rare else df
    freq = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        freq.cast("bigint").alias("freq"), F.count_distinct(F.col(user)).cast("bigint").alias("users")
    )


def min_support(df: DataFrame, freq_limit: int | None = 25, users_limit: int | None = 25) -> DataFrame:
    """Keep rows with freq >= freq_limit and users >= users_limit (None means no bound)."""
    cond = F.lit(True)
    if freq_limit is not None:
        cond = cond & (F.col("freq") >= F.lit(int(freq_limit)))
    if users_limit is not None:
        cond = cond & (F.col("users") >= F.lit(int(users_limit)))
    return df.where(cond)


def ranking_order(keys: Sequence[str]):
    return [F.desc("users"), F.desc("freq"), *[F.asc(k) for k in keys]]


def rank_by_users(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rank``: 1-based position by users desc, freq desc, then the keys ascending.

    The global sort is a range shuffle; each sorted partition then numbers its rows, and the
    per-partition row counts (one row per partition) give each partition's offset. No step puts
    all rows in one task.
    """
    ordered = df.orderBy(*ranking_order(keys))
    numbered = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select(
            *df.columns,
            (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("rank"),
        )
    )


def top_preview(df: DataFrame, keys: Sequence[str], k: int = 100) -> DataFrame:
    """The first k rows in ranking order with their rank; a distributed top-k, then k rows ranked."""
    top = df.orderBy(*ranking_order(keys)).limit(int(k))
    return top.select("*", F.row_number().over(Window.orderBy(*ranking_order(keys))).cast("bigint").alias("rank"))
