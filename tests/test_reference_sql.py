"""Each job equals its reference SQL (run by DuckDB) row for row, as multisets."""

from __future__ import annotations

import pytest

from tests.conftest import duck_rows, rows_of
from textlens.plans import jobs, sql

CASES = {
    "scan_corpus": sql.SCAN_CORPUS_SQL,
    "filter_quality": sql.QUALITY_FILTERED_SQL,
    "filter_time_range": sql.TIME_RANGE_SQL,
    "filter_field_values": sql.BRAND_VALUES_SQL,
    "filter_geo_radius": sql.GEO_RADIUS_SQL,
    "filter_languages": sql.LANGUAGES_SQL,
    "filter_complete_dims": sql.COMPLETE_DIMS_SQL,
    "filter_records_by_keyword": sql.RECORDS_BY_KEYWORD_SQL,
    "time_buckets": sql.TIME_BUCKETS_SQL,
    "project_dims": sql.PROJECT_DIMS_SQL,
    "project_array_dims": sql.ARRAY_DIMS_SQL,
    "normalize_ids": sql.NORMALIZED_IDS_SQL,
    "union_archive_live": sql.UNION_ARCHIVE_LIVE_SQL,
    "sentences": sql.SENTENCES_SQL,
    "tokenize_whitespace": sql.TOKENS_SQL,
    "whole_sentence_terms": sql.WHOLE_SENTENCE_TERMS_SQL,
    "match_bag": sql.BAG_SENTENCES_SQL,
    "match_phrase": sql.PHRASE_SENTENCES_SQL,
    "match_regex": sql.PATTERN_SENTENCES_SQL,
    "freq_and_users": sql.FREQ_AND_USERS_SQL,
    "min_support": sql.MIN_SUPPORT_SQL,
    "rank_by_users": sql.RANKED_TERMS_SQL,
    "top_preview": sql.TOP_TERMS_SQL,
    "ngrams": sql.NGRAMS_SQL,
    "drop_stopword_terms": sql.DROP_STOPWORD_TERMS_SQL,
    "drop_web_noise": sql.WEB_NOISE_FREE_SQL,
    "stats_report": sql.MONTHLY_CITY_STATS_SQL,
    "users_list_report": sql.USERS_BY_BRAND_SQL,
    "installids_list_report": sql.INSTALLS_BY_BRAND_SQL,
    "country_subdivision_stats": sql.US_SUBDIVISION_STATS_SQL,
    "geo_radius_stats": sql.GEO_DAILY_STATS_SQL,
    "cohort_users": sql.COHORT_USERS_SQL,
    "cohort_installs": sql.COHORT_INSTALLS_SQL,
    "cohort_installs_users_list": sql.COHORT_INSTALL_USERS_SQL,
    "enrich_gender": sql.RECORDS_WITH_GENDER_SQL,
    "stats_by_gender": sql.MONTHLY_GENDER_STATS_SQL,
    "enrich_by_user": sql.RECORDS_WITH_PROFILE_SQL,
    "enrich_via_bridge": sql.RECORDS_WITH_OS_SQL,
    "stats_two_enrichments": sql.SEGMENT_OS_STATS_SQL,
    "filter_by_side_table": sql.SIDE_FILTERED_SQL,
    "scan_side_table": sql.SIDE_TABLE_SQL,
    "stopword_table": sql.STOPWORD_TABLE_SQL,
    "load_word_vectors": sql.WORD_VECTORS_SQL,
    "trends_report": sql.WEEKLY_KEYWORD_TRENDS_SQL,
    "co_occurrence_report": sql.WEEKLY_CO_OCCURRENCE_SQL,
    "weekly_city_trends": sql.WEEKLY_CITY_TRENDS_SQL,
    "brand_filtered_trends": sql.BRAND_WEEKLY_TRENDS_SQL,
    "cohort_co_occurrence": sql.COHORT_MONTHLY_CO_OCCURRENCE_SQL,
    "language_daily_cooccurrence": sql.LANGUAGE_DAILY_FOURGRAMS_SQL,
    "emoji_co_occurrence": sql.EMOJI_FOURGRAMS_SQL,
    "keyword_mentions": sql.KEYWORD_MENTIONS_SQL,
    "attribute_keyword": sql.ATTRIBUTED_SENTENCES_SQL,
    "match_emoji": sql.EMOJI_SENTENCES_SQL,
    "collapse_repeats": sql.COLLAPSED_SENTENCES_SQL,
    "archive_live_trends": sql.ARCHIVE_LIVE_WEEKLY_TRENDS_SQL,
    "attach_word_vectors": sql.ATTACHED_VECTORS_SQL,
    "seed_centroids": sql.SEED_CENTROIDS_SQL,
    "embed_sentences": sql.EMBEDDED_SENTENCES_SQL,
}


# These reports' support limits leave no row at the smallest scale.
MAY_BE_EMPTY = {"weekly_city_trends", "trends_report", "co_occurrence_report"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, sf001, name):
    got = rows_of(getattr(jobs, name)(spark, sf001).collect())
    want = rows_of(duck_rows(sf001, CASES[name]))
    assert len(got) == len(want)
    assert got == want
    if name not in MAY_BE_EMPTY:
        assert got, "the reference query should return rows"


@pytest.mark.parametrize("kind", ["trends", "co_occurrence"])
def test_written_report_with_low_limits(spark, sf001, tmp_path, kind):
    job = getattr(jobs, f"{kind}_report")
    want = rows_of(duck_rows(sf001, sql._report_sql(kind, jobs.KEYWORDS, freq_limit=5, users_limit=5)))
    for n in (1, 2):  # a second run writes beside the first
        assert rows_of(job(spark, sf001, least=5, out_root=str(tmp_path)).collect()) == want and want
        (folder,) = (tmp_path / kind).glob(f"*_{n}")
        lines = [x.split("\t") for part in sorted(folder.glob("part-*")) for x in part.read_text().splitlines()]
        ranks = [(int(x[-1]), int(x[-2])) for x in lines]
        assert len(lines) == len(want) and ranks == sorted(ranks, reverse=True)


def test_labels_keep_repeated_drafts(spark, sf001):
    """Every selected sentence has a label, also one that the next sentence contains."""
    spec = jobs.ReportSpec(keywords=jobs.KEYWORDS, time_division=None, collapse=False)
    chosen = jobs.reports.selected_sentences(jobs.reports.prepared_records(jobs.fragments(spark, sf001), spec), spec)
    assert jobs.label_sentiment(spark, sf001).count() == chosen.count()


def test_building_a_report_reads_no_text_it_does_not_need(spark, sf001):
    plan = jobs.stats_two_enrichments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.splitlines() if "fragments.parquet" in x]
    assert scans and not any("text:string" in x for x in scans)
