"""Corpus readers.

Every reader returns the common record layout:

========== =====================================================================
record_id  fragment id as 32 lower-case hex digits
ts         end of typing (``ended_at``)
user_id    reversed-byte UUID string of a 16-byte user id, else null
install_id the same for the install id
country    ``geo.country`` (null when ``geo`` is null)
text       what was typed
...        every other stored column, unchanged (geo, device fields, flags, days)
========== =====================================================================

The conversion is a plain projection: Catalyst prunes every column a report does not use and
pushes filters on stored columns down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from textlens.functions.ids import hex_id, uuid_from_bytes
from textlens.functions.time import as_date, day_range_condition

RAW_ID_COLUMNS = ("fragment_id", "user_id", "install_id")
LAYOUT = ("record_id", "ts", "user_id", "install_id", "country", "text")
# Archive rows typed before this day, live rows received from it on.
CUTOVER_DAY = dt.date(2016, 2, 1)


def to_records(raw: DataFrame, ts: str = "ended_at") -> DataFrame:
    """Map a stored corpus (binary ids, nested geo) onto the common record layout.

    Required columns that are missing fail here, at analysis, rather than yielding nulls.
    """
    rest = [c for c in raw.columns if c not in RAW_ID_COLUMNS]
    return raw.select(
        hex_id("fragment_id").alias("record_id"),
        F.col(ts).alias("ts"),
        uuid_from_bytes("user_id").alias("user_id"),
        uuid_from_bytes("install_id").alias("install_id"),
        F.col("geo.country").alias("country"),
        *[F.col(f"`{c}`") for c in rest],
    )


def scan_corpus(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a corpus folder or file (Parquet by default, or e.g. ``avro``) into the record layout."""
    return to_records(spark.read.format(fmt).load(path))


def scan_avro_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.avro`` file of a folder; needs the spark-avro package on the classpath.

    Avro stores timestamps as epoch milliseconds, so ``ts`` has millisecond precision.
    """
    return to_records(in_milliseconds(spark.read.format("avro").option("pathGlobFilter", "*.avro").load(folder)))


def in_milliseconds(raw: DataFrame, ts: str = "ended_at") -> DataFrame:
    """The rows with ``ts`` as a timestamp of whole milliseconds; a plain number counts milliseconds from 1970 on."""
    number = isinstance(raw.schema[ts].dataType, LongType)
    return raw.withColumn(ts, F.timestamp_millis(ts) if number else F.date_trunc("millisecond", ts))


def scan_date_partitions(
    spark: SparkSession,
    root: str,
    first_day=None,
    last_day=None,
    day_column: str = "received_day",
    bad_column: str = "bad_data",
) -> DataFrame:
    """Read a corpus stored as ``<root>/received_day=.../bad_data=.../`` folders.

    Only folders whose day lies in [first_day, last_day] (either bound may be open) and whose bad
    flag is false are listed and read: the conditions touch only partition columns, so they become
    ``PartitionFilters``. An unreadable folder raises (Spark's default), it is never skipped.
    """
    df = spark.read.option("basePath", root).parquet(root)
    day = F.col(day_column).cast("string")
    cond = F.col(bad_column) == F.lit(False)
    if first_day is not None:
        cond = cond & (day >= F.lit(as_date(first_day).isoformat()))
    if last_day is not None:
        cond = cond & (day <= F.lit(as_date(last_day).isoformat()))
    return to_records(df.where(cond).withColumn(day_column, day))


def union_archive_live(
    archive: DataFrame,
    live: DataFrame,
    start=None,
    end=None,
    cutover: dt.date = CUTOVER_DAY,
    day_column: str = "received_day",
) -> DataFrame:
    """Archive records typed before the cut-over plus live records received from it on.

    Both inputs are in the record layout. The archive side is bounded by typing time, the live
    side by its upload day; a side that the range excludes is not read at all. Columns missing on
    one side are null; ``source`` tells the side.
    """
    start_d, end_d = as_date(start), as_date(end)
    parts = []
    if start_d is None or start_d < cutover:
        arch_end = end_d if end_d is not None and end_d < cutover else cutover - dt.timedelta(days=1)
        parts.append(
            archive.where(day_range_condition("ts", start_d, arch_end)).withColumn(
                "source", F.lit("archive")
            )
        )
    if end_d is None or end_d >= cutover:
        lo = max(start_d, cutover) if start_d is not None else cutover
        cond = F.col(day_column) >= F.lit(lo.isoformat())
        if end_d is not None:
            cond = cond & (F.col(day_column) <= F.lit(end_d.isoformat()))
        parts.append(live.where(cond).withColumn("source", F.lit("live")))
    if not parts:
        return archive.limit(0).withColumn("source", F.lit("archive"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def sample_rows(records: DataFrame, fraction: float | None, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``; the choice depends only on the seed, the record
    id and the row's position among rows with the same id, so any cluster layout keeps the same rows.

    Numbering copies of an id needs one shuffle on the id; no fraction means no sampling at all.
    """
    if fraction is None:
        return records
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    if fraction == 1:
        return records
    order = [F.col("ts"), F.xxhash64(F.col("text"), F.col("user_id"), F.col("install_id"))]
    copy = F.row_number().over(Window.partitionBy("record_id").orderBy(*order))
    return (
        records.withColumn("_copy", copy)
        .where(uniform_hash(F.lit(seed), F.col("record_id"), F.col("_copy")) < F.lit(fraction))
        .drop("_copy")
    )


def uniform_hash(*cols: Column) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and ``name`` of every file below the folder, from its listing alone: no file is opened.

    ``name`` leaves out the folder and the id that Spark gives to each write, so a copy has the same names. Files of
    one name, as several writes into one folder leave them, are numbered.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/")
    inside = F.substring_index("path", root + "/", -1)
    name = F.regexp_replace(inside, "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    copy = F.row_number().over(Window.partitionBy("name").orderBy("path"))
    return listed.withColumn("name", name).withColumn("name", F.concat_ws("#", "name", copy))


def sampled_paths(files: DataFrame, fraction: float, seed: int) -> list[str]:
    """One file always, each other one with probability ``fraction``, by hashes of the seed and the files' names."""
    first = files.orderBy(uniform_hash(F.lit(seed), F.lit("first"), F.col("name")), "name").limit(1)
    others = files.where(uniform_hash(F.lit(seed), F.lit("other"), F.col("name")) < fraction)
    return sorted({r["path"] for r in first.union(others.select(first.columns)).collect()})


def sample_files(spark: SparkSession, path: str, fraction: float, seed: int, fmt: str = "parquet") -> DataFrame:
    """Read a repeatable sample of a folder's files: one always, each other with probability ``fraction``.

    Unlike row sampling, files that aren't kept cost nothing: they are never opened.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    chosen = sampled_paths(stored_files(spark, path), fraction, seed)
    if not chosen:
        raise FileNotFoundError(path)
    return spark.read.format(fmt).option("basePath", path).load(chosen)
