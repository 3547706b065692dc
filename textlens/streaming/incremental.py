"""A daily trends table maintained by merging new upload days, one or many at a time.

Two tables change together (see :mod:`textlens.streaming.versions`): ``mentions`` holds the counts of each user, term and
typing day by upload day, and ``trends`` the finished rows by typing day. A merge replaces the mentions of its upload
days, then the trends of the typing days that these touch: late uploads change old days. So an upload day may be merged
again after a failure, or with corrected rows, and the table always equals a full recomputation.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.aggregate import min_support
from textlens.plans.reports import ReportSpec, prepared_records, trend_sentences, trend_terms
from textlens.streaming.versions import Change, Parts

MENTIONS = "upload_day string, day string, term string, user_id string, n bigint"
TRENDS = "day string, term string, freq bigint, users bigint"


class DailyTrendsTable:
    def __init__(self, spark: SparkSession, root: str, spec: ReportSpec) -> None:
        self.parts = Parts(spark, root)
        upload_day = ("upload_day", F.col("_upload_day"))
        self.spec = replace(spec, time_division="days", bucket_name="day", freq_limit=None, users_limit=None, dims=[upload_day])

    def merge(self, uploads: DataFrame, upload_day: str = "received_day") -> None:
        """Add all rows of the upload days that ``uploads`` holds, in place of earlier rows of these days."""
        tagged = uploads.withColumn("_upload_day", F.col(upload_day).cast("string"))
        days = tagged.select("_upload_day").where("_upload_day IS NOT NULL").distinct()
        sentences = trend_sentences(prepared_records(tagged, self.spec), self.spec)
        terms = sentences.select("upload_day", "day", "user_id", F.explode(trend_terms(self.spec)).alias("_m"))
        counts = terms.groupBy("upload_day", "day", F.col("_m.term").alias("term"), "user_id").agg(F.count(F.lit(1)).alias("n"))

        before = self.parts.read("mentions", F.col("upload_day"), MENTIONS)
        change = Change(self.parts)
        new = change.write("mentions", counts, days, "day", "term")
        again = F.broadcast(days.withColumnRenamed("_upload_day", "upload_day"))
        touched = new.select("day").union(before.join(again, "upload_day", "left_semi").select("day")).distinct()
        whole = before.join(again, "upload_day", "left_anti").unionByName(new).join(touched, "day", "left_semi")
        table = whole.groupBy("day", "term").agg(F.sum("n").cast("bigint").alias("freq"), F.count_distinct("user_id").cast("bigint").alias("users"))
        change.write("trends", table, touched, "day", "term")
        change.commit()

    def merged_days(self) -> list[str]:
        """Upload days that the table holds."""
        return sorted(r[0] for r in self.parts.folders("mentions").select("part").collect())

    def table(self, freq_limit: int | None = 1, users_limit: int | None = 1) -> DataFrame:
        """The current table; support limits apply to what is read, not to what is stored."""
        stored = self.parts.read("trends", F.col("day"), TRENDS)
        return min_support(stored.select("term", "day", "freq", "users"), freq_limit, users_limit)
