"""Every job runs over the odd tables (nulls, repeated rows, repeated keys) and keeps its laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textlens.plans import jobs, reports
from textlens.plans.reports import ReportSpec

JOBS = [
    "scan_corpus", "filter_quality", "filter_time_range", "filter_field_values", "filter_geo_radius",
    "filter_languages", "filter_complete_dims", "filter_records_by_keyword", "time_buckets", "project_dims",
    "project_array_dims", "normalize_ids", "sample_rows", "union_archive_live", "sentences", "tokenize_whitespace",
    "tokenize_punctuation", "ngrams", "whole_sentence_terms", "drop_stopword_terms", "drop_web_noise", "match_bag",
    "match_phrase", "match_regex", "match_emoji", "keyword_mentions", "attribute_keyword", "collapse_repeats",
    "freq_and_users", "min_support", "rank_by_users", "top_preview", "scan_side_table", "cohort_users",
    "cohort_installs", "filter_by_side_table", "enrich_gender", "enrich_by_user", "enrich_via_bridge",
    "stopword_table", "load_word_vectors", "attach_word_vectors", "embed_sentences", "seed_centroids",
    "concept_distance", "disambiguate", "label_sentiment", "trends_report", "co_occurrence_report", "stats_report",
    "users_list_report", "installids_list_report", "sentiment_report", "sentiment_by_country",
    "disambiguated_trends", "emoji_co_occurrence", "weekly_city_trends", "long_list_trends", "approx_user_reach",
    "country_subdivision_stats", "cohort_installs_users_list", "archive_live_trends", "sampled_stats",
    "language_daily_cooccurrence", "cohort_co_occurrence", "brand_filtered_trends", "geo_radius_stats",
    "stats_by_gender", "stats_two_enrichments", "weekly_city_cooccurrence", "trends_by_segment", "sentiment_by_brand",
    "rising_terms",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    rows = df.collect()
    cols = df.columns
    if "freq" in cols and "users" in cols:
        for r in rows:
            assert 0 <= r["users"] <= r["freq"]
    if "distance" in cols:
        for r in rows:
            assert r["distance"] is None or (0 <= r["distance"] <= 2 and not math.isnan(r["distance"]))
    if "sentence" in cols:
        for r in rows:
            assert r["sentence"] == r["sentence"].strip() and "  " not in r["sentence"]


def test_long_list_equals_union_of_single_keywords(spark, sf001):
    stop = jobs.report_stopwords(spark, sf001)
    kws = jobs.longest_request_keywords(spark, sf001)[:12]
    recs = jobs.fragments(spark, sf001)

    def spec(k):
        return ReportSpec(analysis="trends", keywords=k, time_division="months", bucket_name="month", freq_limit=1, users_limit=1, stop=stop)

    together = {tuple(r) for r in reports.trends(recs, spec(kws)).collect()}
    alone = set()
    for k in kws:
        alone |= {tuple(r) for r in reports.trends(recs, spec([k])).collect()}
    assert together == alone and together


def test_sampling_is_repeatable_and_within_bounds(spark, sf001):
    n = jobs.fragments(spark, sf001).count()
    a = sorted(r[0] for r in jobs.sample_rows(spark, sf001).collect())
    b = sorted(r[0] for r in jobs.sample_rows(spark, sf001).collect())
    assert a == b
    p = 0.2
    assert abs(len(a) - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_cohort_restriction_never_raises_counts(spark, sf001):
    restricted = {(r.term, r.month): r.freq for r in jobs.cohort_co_occurrence(spark, sf001).collect()}
    spec = ReportSpec(
        analysis="co_occurrence", keywords=jobs.KEYWORDS, time_division="months", bucket_name="month",
        freq_limit=None, users_limit=None, stop=jobs.report_stopwords(spark, sf001),
    )
    full = {(r.term, r.month): r.freq for r in reports.co_occurrence(jobs.fragments(spark, sf001), spec).collect()}
    assert restricted and all(f <= full[k] for k, f in restricted.items())


def test_enrichment_never_adds_rows(spark, odd):
    n = jobs.fragments(spark, odd).count()
    for name in ("enrich_gender", "enrich_by_user", "enrich_via_bridge", "cohort_users", "filter_by_side_table"):
        assert getattr(jobs, name)(spark, odd).count() <= n


def test_approx_reach_close_to_exact(spark, sf001):
    exact = {(r.term, r.month): r.users for r in jobs.long_list_trends(spark, sf001).collect()}
    approx = {(r.term, r.month): (r.freq, r.users_est) for r in jobs.approx_user_reach(spark, sf001).collect()}
    for key, users in exact.items():
        freq, est = approx[key]
        assert est <= freq
        assert abs(est - users) <= (0.05 * users if users >= 100 else 5)


def test_partitioning_never_changes_a_result(spark, sf001):
    spec = jobs.trends_spec(stop=jobs.report_stopwords(spark, sf001), freq_limit=1, users_limit=1)
    recs = jobs.fragments(spark, sf001)
    a = sorted(map(tuple, reports.trends(recs, spec).collect()))
    b = sorted(map(tuple, reports.trends(recs.repartition(13, F.col("user_id")), spec).collect()))
    assert a == b and a
