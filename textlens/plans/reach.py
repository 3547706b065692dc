"""How many people mention keywords in any range of days, from stored daily summaries.

A summary has the exact number of a term's mentions on a day and a sketch of the users who wrote it. Sketches of many days
combine into one without counting anyone twice, so a question of any range is answered without reading text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.keywords import mentions_sql
from textlens.functions.text import sentence_structs
from textlens.plans.reports import ReportSpec, matching_records, prepared_records

#: Two to this power registers in a sketch: a relative error of about 0.8 %, and next to none for few users.
SKETCH_POWER = 14


def daily_summaries(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """day, term, freq and ``users`` (a sketch) for all mentions of the keywords.

    A term counts once at each place, however many keywords give it there. Users without a valid id add to freq alone.
    """
    spec = ReportSpec(keywords=keywords, time_division="days", bucket_name="day")
    rows = matching_records(prepared_records(records, spec), spec)
    sentences = rows.select("day", "user_id", F.explode(sentence_structs("text")).alias("s")).select("day", "user_id", "s.tokens")
    places = f"array_distinct(transform({mentions_sql('tokens', spec.parsed)}, _m -> struct(_m.pos, _m.term)))"
    terms = sentences.select("day", "user_id", F.explode(F.expr(places)).alias("p")).select("day", "user_id", "p.term")
    return terms.groupBy("day", "term").agg(F.count(F.lit(1)).alias("freq"), F.hll_sketch_agg("user_id", SKETCH_POWER).alias("users"))


def asks_for(spec: ReportSpec) -> Column:
    """Whether a summary's term comes from one of the request's keywords and its day is in the request's range."""
    words = [k.term for k in spec.parsed if k.kind != "regex"]
    cond = F.col("term").isin(words) if words else F.lit(False)
    for k in spec.parsed:
        if k.kind == "regex":
            # Patterns match single tokens, and no token has a space.
            cond |= ~F.col("term").contains(" ") & F.col("term").rlike(k.anchored)
    if spec.start is not None:
        cond &= F.col("day") >= F.lit(spec.start.isoformat())
    if spec.end is not None:
        cond &= F.col("day") <= F.lit(spec.end.isoformat())
    return cond


def reach(summaries: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """request (its place in ``specs``), term, freq and ``users_est``, which is never above freq."""
    asked = F.array_compact(F.array(*[F.when(asks_for(s), F.lit(i)) for i, s in enumerate(specs)])) if specs else F.expr("CAST(array() AS array<int>)")
    found = summaries.select(F.explode(asked).alias("request"), "term", "freq", "users").groupBy("request", "term")
    summed = found.agg(F.sum("freq").alias("freq"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    return summed.select("request", "term", "freq", F.least("users", "freq").alias("users_est"))
