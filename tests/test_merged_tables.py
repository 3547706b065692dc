"""Tables that are changed in parts equal a full computation, whatever the order of changes."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from textlens.plans.reports import ReportSpec, trends
from textlens.streaming.incremental import DailyTrendsTable

UPLOADS = "record_id string, user_id string, text string, ts timestamp, received_day string"


def upload(number: int, user: str | None, text: str | None, typed: int, received: int) -> tuple:
    return str(number), user, text, dt.datetime(2016, 3, typed, 12), f"2016-03-{received:02d}"


ROWS = [
    upload(1, "a", "love it. love", 1, 1), upload(2, "b", "hate it", 1, 2), upload(3, "a", "love", 1, 9), upload(4, None, "love", 2, 2),
    upload(4, None, "love", 2, 2), upload(5, "c", "nothing", 3, 3), upload(6, "c", None, 3, 4), upload(7, "b", "love hate", 8, 9),
]


def spec(**options) -> ReportSpec:
    return ReportSpec(keywords=["love", "hate"], drop_bad=False, **options)


@pytest.mark.parametrize("batches", [[range(1, 10)], [[1], [2], [3, 4], [9]], [[9], [2, 3], [1, 4], [2], [9]]])
def test_merged_days_equal_a_full_report(spark, tmp_path, batches):
    rows = spark.createDataFrame(ROWS, UPLOADS)
    table = DailyTrendsTable(spark, str(tmp_path), spec())
    for days in batches:
        table.merge(rows.where(F.dayofmonth(F.to_date("received_day")).isin(list(days))))
    whole = trends(rows, spec(time_division="days", bucket_name="day", freq_limit=0, users_limit=0))
    assert rows_of(table.table(0, 0).collect()) == rows_of(whole.collect())
    assert table.merged_days() == sorted({r[4] for r in ROWS})


def test_a_corrected_day_replaces_the_old_one(spark, tmp_path):
    table = DailyTrendsTable(spark, str(tmp_path), spec())
    table.merge(spark.createDataFrame(ROWS, UPLOADS))
    table.merge(spark.createDataFrame([upload(9, "z", "nothing to count", 1, 9)], UPLOADS))
    left = spark.createDataFrame([r for r in ROWS if r[4] != "2016-03-09"], UPLOADS)
    assert rows_of(table.table(0, 0).collect()) == rows_of(trends(left, spec(time_division="days", freq_limit=0, users_limit=0)).collect())
