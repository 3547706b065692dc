"""Reports per segment, brand and place, and rising words, held against plain counts and coarser reports."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from textlens.functions.time import bucket
from textlens.operators.records import quality_ok
from textlens.operators.text import drop_web_noise, sentences
from textlens.plans import jobs


def test_rising_terms_equal_plain_counts(spark, sf001):
    good = jobs.fragments(spark, sf001).where(quality_ok() & F.col("user_id").isNotNull()).withColumn("week", bucket("ts", "weeks"))
    active = defaultdict(set)
    for r in good.select("week", "user_id").distinct().collect():
        active[r.week].add(r.user_id)
    tokens = sentences(good, keep=("week", "user_id")).select("week", "user_id", F.explode("tokens").alias("term"))
    stop = set(jobs.extra_stopwords(spark, sf001))
    seen = {tuple(r) for r in drop_web_noise(tokens).distinct().collect() if r.term not in stop}
    users = Counter((week, term) for week, _, term in seen)
    want = defaultdict(list)
    for (week, term), n in users.items():
        last = str(date.fromisoformat(week) - timedelta(7))
        if last in active:
            before = users[last, term] if (last, term) in users else 0
            rise = round(n / len(active[week]) - before / len(active[last]), 6)
            if rise > 0:
                want[week].append((-rise, -n, term, before))
    want = {(w, k, t, -n, b, -r) for w, rows in want.items() for k, (r, n, t, b) in enumerate(sorted(rows)[:20], 1)}
    got = {tuple(r) for r in jobs.rising_terms(spark, sf001).collect()}
    assert got == want and got


def test_segments_share_out_the_users_of_a_keyword(spark, sf001):
    rows = jobs.trends_by_segment(spark, sf001, freq_limit=1, users_limit=1).collect()
    assert rows and {r.term for r in rows} <= {"love", "hate"}
    assert len({(r.term, r.month, r.segment) for r in rows}) == len(rows)
    segments = {r[0] for r in jobs.table(spark, sf001, "user_profiles").select("segment").distinct().collect()}
    assert {r.segment for r in rows} <= segments - {None}


def test_brands_are_one_whatever_their_case_and_spaces(spark, sf001):
    rows = jobs.sentiment_by_brand(spark, sf001).collect()
    assert rows and all(r.brand == r.brand.strip().lower() for r in rows)
    assert {r.label for r in rows} <= {"POSITIVE", "NEUTRAL", "NEGATIVE"}
