"""Samples of whole files, CSV side tables and timestamps of other formats."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import rows_of
from pyspark.sql import functions as F
from textlens.operators.records import first_subdivision
from textlens.sources import corpus


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("files") / "daily")
    spark.range(800).select("id", (F.col("id") % 80).alias("day")).repartition("day").write.partitionBy("day").parquet(root)
    return root


def test_number_of_files_kept(spark, folder):
    files = spark.createDataFrame(corpus.stored_files(spark, folder).collect())
    n, kept = files.count(), {}
    assert n == 80
    for seed in range(60):
        chosen = corpus.sampled_paths(files, 0.2, seed)
        kept[seed] = chosen
        assert abs(len(chosen) - 1 - 0.2 * (n - 1)) <= 4 * math.sqrt((n - 1) * 0.2 * 0.8) + 1 and chosen
    mean = sum(map(len, kept.values())) / len(kept)
    assert abs(mean - 1 - 0.2 * (n - 1) + 0.2) < 4 * math.sqrt(n * 0.16 / len(kept)) + 0.2
    assert len(set(map(tuple, kept.values()))) == len(kept)
    # With a tiny fraction only the file that always stays is left, and it is another one for other seeds.
    assert {len(corpus.sampled_paths(files, 1e-9, seed)) for seed in range(10)} == {1}
    assert len({corpus.sampled_paths(files, 1e-9, seed)[0] for seed in range(10)}) > 3


def test_sample_of_files(spark, folder, tmp_path):
    found = corpus.sample_files(spark, folder, 0.3, 5)
    by_day = {r["day"]: r["count"] for r in found.groupBy("day").count().collect()}
    assert set(by_day.values()) == {10} and 1 < len(by_day) < 60
    assert len(found.inputFiles()) == len(by_day)
    copy = str(tmp_path / "copy")
    spark.read.parquet(folder).repartition("day").write.partitionBy("day").parquet(copy)
    assert rows_of(corpus.sample_files(spark, copy, 0.3, 5).collect()) == rows_of(found.collect())
    assert corpus.sample_files(spark, folder, 1, 5).count() == 800
    with pytest.raises(ValueError):
        corpus.sample_files(spark, folder, 0, 5)


def test_times_in_milliseconds(spark):
    number = spark.createDataFrame([(1_456_790_400_123,)], "ended_at long")
    exact = spark.createDataFrame([(dt.datetime(2016, 3, 1, 0, 0, 0, 123_456),)], "ended_at timestamp")
    for raw in (number, exact):
        assert corpus.in_milliseconds(raw).select(F.date_format("ended_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0] == "2016-03-01 00:00:00.123000"
