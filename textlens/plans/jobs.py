"""Ready-made jobs over a folder of tables (``<data_dir>/<table>.parquet``).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The parameters a data team
would change per request are the module constants below and the arguments of the operators the
jobs call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions.keywords import parse_keywords, query_words
from textlens.functions.literals import in_words
from textlens.functions.text import punctuation_tokens
from textlens.functions.time import bucket
from textlens.operators import aggregate, clusters, enrich, keywords, records, text, topics, vectors
from textlens.plans import reports
from textlens.plans.reports import ReportSpec
from textlens.session import scratch_folder
from textlens.sources import corpus, side, sinks, wordlists

# Keyword list used by the keyword jobs: a word, a phrase, a bag and a pattern.
KEYWORDS = ("gorvigorn", "mitoshix_rabertak", "quaberk botresh", "regex:dalx")
BAG = "quaberk botresh"
PHRASE = "mitoshix_rabertak"
PATTERN = "regex:dalx"
# Everyday words for reports on how people feel.
FEELINGS = ("love", "hate")
CONTEXT_WORDS = ("good", "love", "happy")
BRANDS = ("velmora", "regex:^tar")
LANGUAGES = ("es_MX", "fr_FR")
GEO_CENTRES = ((-5.0, -71.0), (26.0, -25.0))
TIME_RANGE = (dt.date(2016, 3, 1), dt.date(2016, 3, 31))
SAMPLE_SEED = 17


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.to_records(table(spark, data_dir, "fragments"))


def legacy_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.to_records(table(spark, data_dir, "legacy_fragments"))


def extra_stopwords(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word file alone: trimmed, lower-cased, blanks dropped."""
    return wordlists.collect_words(wordlists.clean_words(table(spark, data_dir, "stopword_lines")))


def report_stopwords(spark: SparkSession, data_dir: str) -> list[str]:
    """Built-in list plus the stop-word file, the stop list of the text reports."""
    return wordlists.collect_words(wordlists.stopword_table(spark, table(spark, data_dir, "stopword_lines")))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordlists.load_word_vectors(table(spark, data_dir, "vector_lines"))


def all_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.sentences(fragments(spark, data_dir), keep=("record_id", "user_id"))


# ---------------------------------------------------------------- scans and record filters


def scan_corpus(spark, data_dir):
    return fragments(spark, data_dir).select(*corpus.LAYOUT)


def filter_quality(spark, data_dir):
    return records.filter_quality(fragments(spark, data_dir)).select("record_id", F.col("ts").alias("ended_at"))


def filter_time_range(spark, data_dir):
    df = records.filter_time_range(fragments(spark, data_dir), *TIME_RANGE)
    return df.select("record_id", F.col("ts").alias("ended_at"))


def filter_field_values(spark, data_dir):
    df = records.filter_field_values(fragments(spark, data_dir), "device_brand", BRANDS)
    return df.select("record_id", F.col("device_brand").alias("value"))


def filter_geo_radius(spark, data_dir):
    df = records.filter_geo_radius(fragments(spark, data_dir), GEO_CENTRES, 0.5)
    return df.select(
        "record_id",
        F.col("geo.location.latitude").cast("double").alias("latitude"),
        F.col("geo.location.longitude").cast("double").alias("longitude"),
    )


def filter_languages(spark, data_dir):
    df = records.filter_languages(fragments(spark, data_dir), LANGUAGES)
    return df.select("record_id", records.joined_languages().alias("languages"))


def filter_complete_dims(spark, data_dir):
    df = fragments(spark, data_dir)
    df = records.filter_complete_dims(df, ["geo.city.name", "geo.subdivisions", "install_id"])
    return df.select("record_id", F.col("geo.city.name").alias("city"), records.first_subdivision().alias("subdivision"))


def filter_records_by_keyword(spark, data_dir):
    return keywords.filter_records_by_keyword(fragments(spark, data_dir), KEYWORDS).select("record_id")


def time_buckets(spark, data_dir):
    return records.time_buckets(fragments(spark, data_dir)).select("record_id", "day", "week", "month", "year")


def project_dims(spark, data_dir):
    dims = [("city", "geo.city.name"), ("brand", "device_brand"), ("country", "geo.country")]
    return records.project_dims(fragments(spark, data_dir), dims)


def project_array_dims(spark, data_dir):
    return fragments(spark, data_dir).select(
        "record_id", records.first_subdivision().alias("subdivision"), records.joined_languages().alias("languages")
    )


def normalize_ids(spark, data_dir):
    return fragments(spark, data_dir).select(
        "record_id", F.col("user_id").alias("user_uuid"), F.col("install_id").alias("install_uuid")
    )


def sample_rows(spark, data_dir):
    return corpus.sample_rows(fragments(spark, data_dir), 0.2, SAMPLE_SEED).select("record_id")


def union_archive_live(spark, data_dir):
    df = corpus.union_archive_live(
        legacy_fragments(spark, data_dir), fragments(spark, data_dir), dt.date(2015, 12, 1), dt.date(2016, 3, 31)
    )
    return df.select("record_id", "source", F.col("ts").alias("ended_at"), "received_day")


# ---------------------------------------------------------------- sentences and terms


def sentences(spark, data_dir):
    return all_sentences(spark, data_dir).select("record_id", "sent_pos", "sentence")


def tokenize_whitespace(spark, data_dir):
    return all_sentences(spark, data_dir).select("record_id", "sent_pos", "tokens")


def tokenize_punctuation(spark, data_dir):
    return text.tokenize_punctuation(all_sentences(spark, data_dir)).select("record_id", "sent_pos", "tokens")


def ngrams(spark, data_dir):
    return text.ngrams(all_sentences(spark, data_dir), 2, extra_stopwords(spark, data_dir))


def whole_sentence_terms(spark, data_dir):
    return text.whole_sentence_terms(all_sentences(spark, data_dir))


def drop_stopword_terms(spark, data_dir):
    terms = text.ngrams(all_sentences(spark, data_dir), 2)
    return text.drop_stopword_terms(terms, extra_stopwords(spark, data_dir))


def drop_web_noise(spark, data_dir):
    return text.drop_web_noise(text.ngrams(all_sentences(spark, data_dir), 1))


def match_bag(spark, data_dir):
    return keywords.match_bag(all_sentences(spark, data_dir), BAG).select("record_id", "sent_pos", "sentence")


def match_phrase(spark, data_dir):
    return keywords.match_phrase(all_sentences(spark, data_dir), PHRASE).select("record_id", "sent_pos", "sentence")


def match_regex(spark, data_dir):
    recs = keywords.with_record_regex_flag(fragments(spark, data_dir), PATTERN)
    sents = text.sentences(recs, keep=("record_id", "_record_ok"))
    return keywords.match_regex(sents, PATTERN).select("record_id", "sent_pos", "sentence")


def match_emoji(spark, data_dir):
    return keywords.match_emoji(all_sentences(spark, data_dir)).select("record_id", "sent_pos", "sentence")


def keyword_mentions(spark, data_dir):
    return keywords.keyword_mentions(all_sentences(spark, data_dir), KEYWORDS)


def attribute_keyword(spark, data_dir):
    return keywords.attribute_keyword(all_sentences(spark, data_dir), KEYWORDS).select("record_id", "sent_pos", "keyword")


def collapse_repeats(spark, data_dir):
    spec = ReportSpec(keywords=KEYWORDS, time_division=None, drop_bad=False)
    prepared = reports.prepared_records(fragments(spark, data_dir), spec)
    return reports.selected_sentences(prepared, spec).select("record_id", "sent_pos", "sentence")


# ---------------------------------------------------------------- counting and ranking


def unigram_counts(spark, data_dir) -> DataFrame:
    rows = all_sentences(spark, data_dir).select("user_id", F.explode("tokens").alias("term"))
    return aggregate.freq_and_users(rows, ["term"])


def freq_and_users(spark, data_dir):
    return unigram_counts(spark, data_dir)


def min_support(spark, data_dir):
    return aggregate.min_support(unigram_counts(spark, data_dir), 25, 25)


def rank_by_users(spark, data_dir):
    return aggregate.rank_by_users(unigram_counts(spark, data_dir), ["term"])


def top_preview(spark, data_dir):
    return aggregate.top_preview(unigram_counts(spark, data_dir), ["term"], 100)


# ---------------------------------------------------------------- side tables


def scan_side_table(spark, data_dir):
    return side.scan_side_table(
        table(spark, data_dir, "activations"), "metadata.install_id", ["device_info.os.name"], ["os_name"]
    )


def cohort_users(spark, data_dir, cohort: str = "beta_testers"):
    keys = side.cohort_list(table(spark, data_dir, "cohort_members"), cohort, "user")
    return enrich.cohort_users(fragments(spark, data_dir), keys).select("record_id", F.col("user_id").alias("user_uuid"))


def cohort_installs(spark, data_dir, cohort: str = "promo_wave"):
    keys = side.cohort_list(table(spark, data_dir, "cohort_members"), cohort, "install")
    return enrich.cohort_installs(fragments(spark, data_dir), keys).select(
        "record_id", F.col("install_id").alias("install_uuid")
    )


def profile_side(spark, data_dir, values) -> DataFrame:
    return side.scan_side_table(table(spark, data_dir, "user_profiles"), "user_uuid", values)


def activation_side(spark, data_dir, path: str, name: str) -> DataFrame:
    return side.scan_side_table(table(spark, data_dir, "activations"), "metadata.install_id", [path], [name])


def filter_by_side_table(spark, data_dir):
    filters = [
        enrich.SideFilter(profile_side(spark, data_dir, ["segment"]), "segment", ["student", "gamer"], "user"),
        enrich.SideFilter(activation_side(spark, data_dir, "referrer.source", "source"), "source", ["partner"], "install"),
    ]
    out = enrich.filter_by_side_tables(fragments(spark, data_dir), filters)
    return out.select("record_id", F.col("user_id").alias("user_uuid"), F.col("install_id").alias("install_uuid"))


def enrich_gender(spark, data_dir):
    out = enrich.enrich_gender(fragments(spark, data_dir), table(spark, data_dir, "user_profiles"))
    return out.select("record_id", F.col("user_id").alias("user_uuid"), "gender")


def enrich_by_user(spark, data_dir):
    values = ["age_group", "segment"]
    out = enrich.enrich_by_key(fragments(spark, data_dir), profile_side(spark, data_dir, values), values)
    return out.select("record_id", F.col("user_id").alias("user_uuid"), *values)


def os_by_user(spark, data_dir) -> DataFrame:
    return enrich.values_via_bridge(
        activation_side(spark, data_dir, "device_info.os.name", "os_name"), "os_name", table(spark, data_dir, "install_links")
    )


def enrich_via_bridge(spark, data_dir):
    out = enrich.enrich_by_key(fragments(spark, data_dir), os_by_user(spark, data_dir), ["os_name"])
    return out.select("record_id", F.col("user_id").alias("user_uuid"), "os_name")


def stopword_table(spark, data_dir):
    return wordlists.stopword_table(spark, table(spark, data_dir, "stopword_lines"))


# ---------------------------------------------------------------- word vectors


def load_word_vectors(spark, data_dir):
    return word_vectors(spark, data_dir)


def attach_word_vectors(spark, data_dir):
    return vectors.attach_word_vectors(all_sentences(spark, data_dir), word_vectors(spark, data_dir))


def embed_sentences(spark, data_dir):
    return vectors.embed_sentences(all_sentences(spark, data_dir), word_vectors(spark, data_dir), (), extra_stopwords(spark, data_dir))


def seed_centroids(spark, data_dir):
    return vectors.seed_centroids(spark, word_vectors(spark, data_dir))


def concept_distance(spark, data_dir):
    vecs = word_vectors(spark, data_dir)
    emb = vectors.embed_sentences(all_sentences(spark, data_dir), vecs, (), extra_stopwords(spark, data_dir))
    cents = vectors.centroid_values(vectors.seed_centroids(spark, vecs))
    return vectors.concept_distance(emb, cents)


def _keyword_sentences(spark, data_dir, kws) -> DataFrame:
    spec = ReportSpec(keywords=kws, time_division=None, collapse=False)
    prepared = reports.prepared_records(fragments(spark, data_dir), spec)
    return reports.selected_sentences(prepared, spec)


def disambiguate(spark, data_dir):
    rows = _keyword_sentences(spark, data_dir, KEYWORDS).select("record_id", "sent_pos", "sentence", "tokens")
    kept = vectors.keep_close_sentences(
        rows, word_vectors(spark, data_dir), CONTEXT_WORDS, query_words(parse_keywords(KEYWORDS)), extra_stopwords(spark, data_dir)
    )
    return kept.select("record_id", "sent_pos", "sentence")


def label_sentiment(spark, data_dir):
    from textlens.functions.keywords import first_keyword

    parsed = parse_keywords(KEYWORDS)
    rows = _keyword_sentences(spark, data_dir, KEYWORDS).select(
        "record_id", "sent_pos", "tokens", first_keyword(F.col("sentence"), parsed).alias("keyword")
    )
    labelled = vectors.label_sentences(rows, word_vectors(spark, data_dir), query_words(parsed), extra_stopwords(spark, data_dir))
    return labelled.select("record_id", "sent_pos", "keyword", "label")


# ---------------------------------------------------------------- reports


def trends_spec(**kw) -> ReportSpec:
    return ReportSpec(analysis="trends", keywords=KEYWORDS, **kw)


def delivered(report: DataFrame, spec: ReportSpec, name: str, out_root: str | None = None) -> DataFrame:
    """Write a report as a versioned TSV, most users first where it counts them, and read its rows back."""
    keys = reports.report_keys(spec)
    order = aggregate.ranking_order(keys) if "users" in report.columns else keys
    root = out_root or scratch_folder(report.sparkSession, "reports")
    path = sinks.write_versioned_tsv(report, root, spec.analysis, name, order_by=order)
    return report.sparkSession.read.schema(report.schema).csv(path, sep="\t", quote="", escape="\0")


def trends_report(spark, data_dir, least: int = 25, out_root: str | None = None):
    spec = trends_spec(stop=report_stopwords(spark, data_dir), freq_limit=least, users_limit=least)
    return delivered(reports.trends(fragments(spark, data_dir), spec), spec, "weekly_keywords", out_root)


def co_occurrence_report(spark, data_dir, least: int = 25, out_root: str | None = None):
    spec = ReportSpec(
        analysis="co_occurrence", keywords=KEYWORDS, stop=report_stopwords(spark, data_dir), freq_limit=least, users_limit=least
    )
    return delivered(reports.co_occurrence(fragments(spark, data_dir), spec), spec, "weekly_words", out_root)


def stats_spec(**kw) -> ReportSpec:
    base = dict(
        analysis="stats", keywords=KEYWORDS, time_division="months", bucket_name="month",
        dims=[("city", F.col("geo.city.name"))], freq_limit=None, users_limit=None,
    )
    base.update(kw)
    return ReportSpec(**base)


def stats_report(spark, data_dir):
    spec = stats_spec()
    return delivered(reports.stats(fragments(spark, data_dir), spec), spec, "monthly_cities")


def list_spec(analysis: str) -> ReportSpec:
    return ReportSpec(
        analysis=analysis, keywords=KEYWORDS, time_division=None, dims=[("device_brand", F.col("device_brand"))],
        freq_limit=None, users_limit=None,
    )


def users_list_report(spark, data_dir):
    spec = list_spec("users_list")
    return delivered(reports.users_list(fragments(spark, data_dir), spec), spec, "users_by_brand")


def installids_list_report(spark, data_dir):
    spec = list_spec("installids_list")
    return delivered(reports.installids_list(fragments(spark, data_dir), spec), spec, "installs_by_brand")


def sentiment_report(spark, data_dir):
    spec = ReportSpec(
        analysis="sentiment", keywords=KEYWORDS, freq_limit=None, users_limit=None, stop=extra_stopwords(spark, data_dir)
    )
    return delivered(reports.sentiment(fragments(spark, data_dir), spec, word_vectors(spark, data_dir)), spec, "weekly_sentiment")


def sentiment_by_country(spark, data_dir):
    spec = ReportSpec(
        analysis="sentiment", keywords=KEYWORDS, freq_limit=None, users_limit=None,
        time_division=None, dims=[("country", F.upper(F.col("geo.country"))), ("month", bucket("ts", "months"))],
        stop=extra_stopwords(spark, data_dir),
    )
    return delivered(reports.sentiment(fragments(spark, data_dir), spec, word_vectors(spark, data_dir)), spec, "monthly_sentiment_by_country")


def disambiguated_trends(spark, data_dir):
    spec = trends_spec(context_words=CONTEXT_WORDS, stop=report_stopwords(spark, data_dir), freq_limit=1, users_limit=1)
    return reports.trends(fragments(spark, data_dir), spec, word_vectors(spark, data_dir))


def first_request_with_context(spark, data_dir) -> tuple[list[str], list[str]]:
    """Keywords and context words of the first request that has both."""
    both = table(spark, data_dir, "report_requests").where((F.size("keywords") > 0) & (F.size("context_words") > 0))
    found = both.orderBy("request_id").select("keywords", "context_words").first()
    return (list(found[0]), list(found[1])) if found else ([], [])


def disambiguated_cooccurrence(spark, data_dir, ngrams: int = 1, least: int = 5, out_root: str | None = None):
    """Words used with keywords in the sense that the context words give, with punctuation split off."""
    listed, context = first_request_with_context(spark, data_dir)
    spec = ReportSpec(
        analysis="co_occurrence", keywords=listed, context_words=context, time_division=None, ngrams=ngrams, freq_limit=least,
        users_limit=least, stop=extra_stopwords(spark, data_dir), split_punctuation=True,
    )
    report = reports.co_occurrence(fragments(spark, data_dir), spec, word_vectors(spark, data_dir))
    return delivered(report, spec, "words_in_context", out_root)


def csv_cohort_stats(spark, data_dir, cohort_file: str, lookup_file: str, out_root: str | None = None):
    """Monthly records and users by city, subdivision and gender for the users listed in a CSV file.

    Ids stand in the first column of both headerless files and genders in the third of the lookup.
    """
    cohort = side.read_side_csv(spark, cohort_file, 0, [], []).where("key <> ''").distinct()
    gender = side.read_side_csv(spark, lookup_file, 0, [2], ["gender"])
    members = enrich.enrich_by_key(enrich.cohort_users(fragments(spark, data_dir), cohort), gender, ["gender"])
    spec = ReportSpec(
        analysis="stats", mode="all", time_division="months", bucket_name="month", freq_limit=None, users_limit=None,
        dims=[("city", F.col("geo.city.name")), ("subdivision", records.first_subdivision()), ("gender", F.col("gender"))],
    )
    return delivered(reports.stats(members, spec), spec, "cohort_by_city_and_gender", out_root)


def emoji_co_occurrence(spark, data_dir):
    spec = ReportSpec(
        analysis="co_occurrence", keywords=KEYWORDS, mode="emoji", ngrams=4, freq_limit=1, users_limit=1,
        stop=report_stopwords(spark, data_dir),
    )
    return reports.co_occurrence(fragments(spark, data_dir), spec)


def weekly_city_trends(spark, data_dir):
    spec = trends_spec(
        bucket_name="week", freq_limit=5, users_limit=5, stop=report_stopwords(spark, data_dir),
        dims=[("city", F.col("geo.city.name")), ("subdivision", records.first_subdivision())],
    )
    return reports.trends(fragments(spark, data_dir), spec)


def weekly_city_cooccurrence(spark, data_dir, least: int = 2, out_root: str | None = None):
    """Words used with a keyword per week, city and first subdivision."""
    spec = ReportSpec(
        analysis="co_occurrence", keywords=FEELINGS, bucket_name="week", freq_limit=least, users_limit=least,
        stop=extra_stopwords(spark, data_dir),
        dims=[("city", F.col("geo.city.name")), ("subdivision", records.first_subdivision())],
    )
    return delivered(reports.co_occurrence(fragments(spark, data_dir), spec), spec, "weekly_city_words", out_root)


def trends_by_segment(spark, data_dir, freq_limit: int = 3, users_limit: int = 4, out_root: str | None = None):
    """Monthly keyword mentions per user segment; users without a segment are left out."""
    recs = enrich.enrich_by_key(fragments(spark, data_dir), profile_side(spark, data_dir, ["segment"]), ["segment"])
    spec = ReportSpec(
        analysis="trends", keywords=FEELINGS, time_division="months", bucket_name="month", freq_limit=freq_limit,
        users_limit=users_limit, stop=extra_stopwords(spark, data_dir), dims=[("segment", F.col("segment"))],
    )
    return delivered(reports.trends(recs, spec), spec, "monthly_segments", out_root)


def sentence_clusters(spark, data_dir, about=FEELINGS, k: int = 8):
    """Themes of the sentences about keywords: each sentence with the number of its cluster.

    Sentences are grouped by direction of their vectors; those without a word that has a vector are left out.
    """
    spec = ReportSpec(analysis="co_occurrence", keywords=about, time_division=None)
    chosen = reports.selected_sentences(reports.prepared_records(fragments(spark, data_dir), spec), spec)
    rows = vectors.with_bags(chosen.select("record_id", "sent_pos", "sentence", "tokens"), query_words(spec.parsed), extra_stopwords(spark, data_dir))
    sizes = rows.groupBy("_bag").agg(F.count(F.lit(1)).alias("weight"))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x))
    embedded = vectors.bag_vectors(rows, word_vectors(spark, data_dir)).withColumn("_length", length).where("_length > 0")
    points = embedded.join(sizes, "_bag").select("_bag", "weight", F.transform("vec", lambda x: x / F.col("_length")).alias("vec"))
    path = scratch_folder(spark, "sentence-vectors")
    points.write.parquet(path)
    points = spark.read.parquet(path)
    themes = clusters.nearest(points, clusters.fit(points, k), "_bag")
    return rows.join(themes, "_bag").select("record_id", "sent_pos", "sentence", "cluster")


def topic_model(spark, data_dir, k: int = 10):
    """The topics that people write about, each with its ten most probable words."""
    is_word = lambda t: t.rlike(r"^\p{L}+$") & ~in_words(t, report_stopwords(spark, data_dir))
    written = records.filter_quality(fragments(spark, data_dir)).select(F.filter(punctuation_tokens(F.lower("text")), is_word).alias("words"))
    return topics.topics(written, k)


def sentiment_by_brand(spark, data_dir, out_root: str | None = None):
    """Positive, neutral and negative sentences about keywords, per device brand and month."""
    brand = F.lower(F.regexp_replace("device_brand", r"^\s+|\s+$", ""))
    spec = ReportSpec(
        analysis="sentiment", keywords=("know", "about"), freq_limit=None, users_limit=None, time_division=None,
        dims=[("brand", brand), ("month", bucket("ts", "months"))], stop=extra_stopwords(spark, data_dir),
    )
    return delivered(reports.sentiment(fragments(spark, data_dir), spec, word_vectors(spark, data_dir)), spec, "monthly_brands", out_root)


def rising_terms(spark, data_dir, most: int = 20):
    """The words whose share of a week's active users grew most since the week before.

    Weeks after one without users are left out. Equal rises go to the word with more users.
    """
    spec = ReportSpec(
        analysis="co_occurrence", mode="all", bucket_name="week", row_filter=F.col("user_id").isNotNull(),
        stop=extra_stopwords(spark, data_dir),
    )
    prepared = reports.prepared_records(fragments(spark, data_dir), spec)
    words = text.term_windows("tokens", 1, spec.stop, spec.web_noise)
    written = reports.selected_sentences(prepared, spec).select("week", "user_id", F.explode(words).alias("_t"))
    users = written.groupBy("week", F.col("_t.term").alias("term")).agg(F.count_distinct("user_id").alias("users"))
    active = prepared.groupBy("week").agg(F.count_distinct("user_id").alias("active"))
    following = F.date_format(F.date_add(F.to_date("week"), 7), "yyyy-MM-dd").alias("week")
    before = users.select(following, "term", F.col("users").alias("previous_users"))
    active = active.join(active.select(following, F.col("active").alias("previous_active")), "week")
    both = users.join(before, ["week", "term"], "left").join(active, "week").fillna(0, ["previous_users"])
    rise = F.round(F.col("users") / F.col("active") - F.col("previous_users") / F.col("previous_active"), 6)
    best = Window.partitionBy("week").orderBy(F.desc("rise"), F.desc("users"), "term")
    ranked = both.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("week", "rank", "term", "users", "previous_users", "rise")


def longest_request_keywords(spark, data_dir) -> list[str]:
    """Keywords of the request with the longest list (ties: smallest request_id)."""
    req = table(spark, data_dir, "report_requests")
    best = req.orderBy(F.desc(F.size("keywords")), F.asc("request_id")).select("keywords").limit(1).collect()
    return list(best[0][0]) if best else []


def long_list_spec(spark, data_dir) -> ReportSpec:
    return ReportSpec(
        analysis="trends", keywords=longest_request_keywords(spark, data_dir), time_division="months",
        bucket_name="month", freq_limit=1, users_limit=1, stop=report_stopwords(spark, data_dir),
    )


def long_list_trends(spark, data_dir):
    return reports.trends(fragments(spark, data_dir), long_list_spec(spark, data_dir))


def approx_user_reach(spark, data_dir, relative_error: float = 0.01):
    """As long_list_trends with users estimated by HyperLogLog++ (exact freq, no distinct shuffle).

    The estimate is capped at freq, since a group cannot have more users than mentions.
    """
    spec = long_list_spec(spark, data_dir)
    rows = reports.trend_sentences(reports.prepared_records(fragments(spark, data_dir), spec), spec)
    exploded = rows.select("user_id", "month", F.explode(reports.trend_terms(spec)).alias("_t")).select(F.col("_t.term").alias("term"), "user_id", "month")
    out = exploded.groupBy("term", "month").agg(
        F.count(F.lit(1)).alias("freq"), F.approx_count_distinct("user_id", relative_error).alias("_u")
    )
    return out.select("term", "month", "freq", F.least(F.col("_u"), F.col("freq")).cast("bigint").alias("users_est"))


def country_subdivision_stats(spark, data_dir):
    spec = ReportSpec(
        analysis="stats", mode="all", start=dt.date(2015, 1, 1), time_division=None, countries=["US"],
        dims=[("subdivision", records.first_subdivision())], freq_limit=None, users_limit=None,
    )
    return reports.stats(fragments(spark, data_dir), spec)


def cohort_installs_users_list(spark, data_dir):
    keys = side.cohort_list(table(spark, data_dir, "cohort_members"), "promo_wave", "install")
    recs = enrich.cohort_installs(fragments(spark, data_dir), keys)
    spec = ReportSpec(
        analysis="users_list", mode="all", start=dt.date(2016, 1, 1), countries=["US"], time_division=None,
        dims=[("install_uuid", F.col("install_id"))], freq_limit=None, users_limit=None,
    )
    return reports.users_list(recs, spec)


def archive_live_trends(spark, data_dir):
    both = corpus.union_archive_live(
        legacy_fragments(spark, data_dir), fragments(spark, data_dir), dt.date(2015, 12, 1), dt.date(2016, 3, 31)
    )
    spec = trends_spec(bucket_name="week", freq_limit=1, users_limit=1, stop=report_stopwords(spark, data_dir))
    return reports.trends(both, spec)


def sampled_stats(spark, data_dir, fraction: float = 0.2, seed: int = SAMPLE_SEED):
    sampled = corpus.sample_rows(fragments(spark, data_dir), fraction, seed)
    spec = ReportSpec(
        analysis="stats", mode="all", time_division=None,
        dims=[("country", F.upper(F.col("geo.country"))), ("month", bucket("ts", "months"))],
        freq_limit=None, users_limit=None,
    )
    return reports.stats(sampled, spec)


def language_daily_cooccurrence(spark, data_dir):
    spec = ReportSpec(
        analysis="co_occurrence", mode="all", drop_bad=False, ngrams=4, freq_limit=1, users_limit=1,
        time_division="days", bucket_name="day", dims=[("languages", records.joined_languages())],
        stop=report_stopwords(spark, data_dir),
    )
    return reports.co_occurrence(fragments(spark, data_dir), spec)


def cohort_co_occurrence(spark, data_dir):
    keys = side.cohort_list(table(spark, data_dir, "cohort_members"), "beta_testers", "user")
    recs = enrich.cohort_users(fragments(spark, data_dir), keys)
    spec = ReportSpec(
        analysis="co_occurrence", keywords=KEYWORDS, time_division="months", bucket_name="month",
        freq_limit=2, users_limit=2, stop=report_stopwords(spark, data_dir),
    )
    return reports.co_occurrence(recs, spec)


def brand_filtered_trends(spark, data_dir):
    spec = trends_spec(
        bucket_name="week", freq_limit=1, users_limit=1, device_brands=BRANDS,
        dims=[("brand", F.lower(F.trim(F.col("device_brand"))))], stop=report_stopwords(spark, data_dir),
    )
    return reports.trends(fragments(spark, data_dir), spec)


def geo_radius_stats(spark, data_dir):
    spec = ReportSpec(
        analysis="stats", mode="all", time_division="days", bucket_name="day",
        row_filter=records.geo_radius_condition(GEO_CENTRES, 0.5), freq_limit=None, users_limit=None,
    )
    return reports.stats(fragments(spark, data_dir), spec)


def stats_by_gender(spark, data_dir):
    recs = enrich.enrich_gender(fragments(spark, data_dir), table(spark, data_dir, "user_profiles"))
    spec = ReportSpec(
        analysis="stats", mode="all", time_division="months", bucket_name="month",
        dims=[("gender", F.col("gender"))], freq_limit=None, users_limit=None,
    )
    return reports.stats(recs, spec)


def stats_two_enrichments(spark, data_dir):
    recs = enrich.enrich_by_key(fragments(spark, data_dir), profile_side(spark, data_dir, ["segment"]), ["segment"])
    recs = enrich.enrich_by_key(recs, os_by_user(spark, data_dir), ["os_name"])
    spec = ReportSpec(
        analysis="stats", mode="all", time_division=None,
        dims=[("segment", F.col("segment")), ("os_name", F.col("os_name"))], freq_limit=None, users_limit=None,
    )
    return reports.stats(recs, spec)



def write_versioned_report(spark, data_dir, out_root: str | None = None):
    """Write the monthly city stats as a versioned TSV report and read the lines back."""
    out_root = out_root or scratch_folder(spark, "reports")
    report = reports.stats(fragments(spark, data_dir), stats_spec())
    order = aggregate.ranking_order(["month", "city"])
    path = sinks.write_versioned_tsv(report, out_root, "stats", "monthly_city", order_by=order)
    return spark.read.text(path).select(F.lit(path).alias("path"), F.col("value").alias("line"))
