"""Intermediate tables leave nothing behind but themselves."""

from __future__ import annotations

import os
import time

from textlens.llm.tables import written


def shuffle_files(spark) -> set[str]:
    """Names of the files of all shuffles that the session's machine still holds."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for top in folders for _, _, files in os.walk(top.getPath()) for f in files if f.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    assert len(written(spark.range(1000).repartition(4, "id").groupBy("id").count(), "counted").collect()) == 1000
    most = time.time() + 20
    while shuffle_files(spark) - before and time.time() < most:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
