"""The six reports: trends, co-occurrence, sentiment, stats, users list and installs list.

Shape of every text report::

    scan (pruned, filters pushed) -> record filters -> keyword test on the record vocabulary
      -> sentence array per record -> select / collapse inside the array -> explode terms
      -> one aggregation (freq, distinct users) -> support limits

Everything before the aggregation is narrow, so the only shuffle is the aggregation's own
(plus the vector join for sentiment and disambiguation). Keyword lists and stop lists are request
parameters and become literals (hash sets) in the plan, never joins or broadcasts of data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.keywords import (
    first_keyword,
    has_emoji,
    mentions_sql,
    parse_keywords,
    query_words,
    record_matches,
    regex_record_flags,
    selecting_keywords,
    sentence_matches,
)
from textlens.functions.literals import sql_string
from textlens.functions.text import WEB_NOISE, sentence_structs, whitespace_tokens, words_sql
from textlens.functions.time import TIME_DIVISIONS, bucket, day_range_condition
from textlens.operators.aggregate import freq_and_users, min_support
from textlens.operators.records import complete_condition, field_values_condition, quality_ok
from textlens.operators.text import check_inline, collapse_repeats, term_windows, tokenize_punctuation

ANALYSES = ("trends", "co_occurrence", "sentiment", "stats", "users_list", "installids_list")
MODES = ("keywords", "emoji", "all")
#: Numbers of words in phrases that seldom repeat.
LONG_PHRASES = (3, 4)
# ``sents`` stands in for ``text`` in tables that hold a record's sentences already.
BASE_COLUMNS = ("record_id", "user_id", "install_id", "text", "sents")


@dataclass
class ReportSpec:
    """Options of one report request. Columns in ``dims`` are (name, Column) pairs."""

    analysis: str = "trends"
    keywords: Sequence[str] = ()
    start: Any = None
    end: Any = None
    time_division: str | None = "weeks"
    bucket_name: str = "bucket"
    dims: Sequence[tuple[str, Column]] = ()
    ngrams: Any = 1
    freq_limit: int | None = 25
    users_limit: int | None = 25
    mode: str = "keywords"
    collapse: bool | None = None
    drop_bad: bool = True
    stop: Sequence[str] = ()
    web_noise: bool = True
    #: Co-occurrence selects sentences on whitespace tokens, then counts tokens without the marks at their ends.
    split_punctuation: bool = False
    countries: Sequence[str] | None = None
    device_brands: Sequence[str] | None = None
    row_filter: Column | None = None
    context_words: Sequence[str] | None = None
    threshold: float = 0.51
    name: str = "report"
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.analysis not in ANALYSES:
            raise ValueError(f"unknown analysis {self.analysis!r}")
        if self.mode not in MODES:
            raise ValueError(f"unknown mode {self.mode!r}")
        if self.time_division is not None and self.time_division not in TIME_DIVISIONS:
            raise ValueError(f"unknown time division {self.time_division!r}")
        self.parsed = parse_keywords(self.keywords)
        self.stop = check_inline(self.stop)

    @property
    def collapses(self) -> bool:
        return self.mode == "keywords" if self.collapse is None else self.collapse and self.mode == "keywords"

    def dim_columns(self) -> list[tuple[str, Column]]:
        out = []
        if self.time_division is not None:
            out.append((self.bucket_name, bucket("ts", self.time_division)))
        return out + list(self.dims)

    def dim_names(self) -> list[str]:
        return [n for n, _ in self.dim_columns()]


def prepared_records(records: DataFrame, spec: ReportSpec) -> DataFrame:
    """Record filters and dimensions: quality, day range, countries, brands, complete dimensions.

    Output: record_id, user_id, install_id, text, dims... (only what reports need travels on).
    """
    df = records
    if spec.drop_bad:
        df = df.where(quality_ok())
    if spec.start is not None or spec.end is not None:
        df = df.where(day_range_condition("ts", spec.start, spec.end))
    if spec.countries:
        df = df.where(F.coalesce(F.upper(F.col("country")).isin([c.upper() for c in spec.countries]), F.lit(False)))
    if spec.device_brands:
        df = df.where(field_values_condition("device_brand", spec.device_brands))
    if spec.row_filter is not None:
        df = df.where(spec.row_filter)
    dims = spec.dim_columns()
    base = [c for c in BASE_COLUMNS if c in df.columns]
    df = df.select(*base, *[c.alias(n) for n, c in dims])
    if dims:
        df = df.where(complete_condition(df, [n for n, _ in dims]))
    return df


def vocabulary(text: str = "text") -> Column:
    """Distinct lower-cased tokens of the record, from its text or from its stored sentences."""
    if text == "sents":
        return F.array_distinct(F.flatten(F.col("sents.tokens")))
    return F.array_distinct(whitespace_tokens(F.lower(F.col(text))))


def text_column(df: DataFrame) -> str:
    return "sents" if "sents" in df.columns else "text"


def sentence_array(text: str) -> Column:
    return F.col("sents") if text == "sents" else sentence_structs(text)


def matching_records(prepared: DataFrame, spec: ReportSpec) -> DataFrame:
    """Record-level selection: all records, emoji-or-keyword records, or keyword records."""
    if spec.mode == "all":
        return prepared
    vocab = vocabulary(text_column(prepared))
    cond = record_matches(vocab, spec.parsed)
    if spec.mode == "emoji":
        cond = has_emoji(vocab, symbols=()) | cond
    return prepared.where(cond)


def selected_sentences(prepared: DataFrame, spec: ReportSpec) -> DataFrame:
    """One row per selected sentence: keys, dims, sent_pos, sentence, tokens.

    Selection and the collapsing of repeated drafts run on the record's sentence array, before the
    explode, so unselected sentences never become rows. The array is materialized as a column
    before it is collapsed, so lambdas refer to it instead of recomputing it.
    """
    keep = [c for c in ("record_id", "user_id", "install_id") if c in prepared.columns]
    keep += spec.dim_names()
    df = matching_records(prepared, spec)
    text = text_column(df)
    sents = sentence_array(text)
    if spec.mode == "keywords":
        flags = regex_record_flags(vocabulary(text), spec.parsed)
        df = df.select(*keep, text, *[c.alias(n) for n, c in flags.items()])
        df = df.select(*keep, F.filter(sents, lambda s: sentence_matches(s, spec.parsed)).alias("_chosen"))
        chosen = collapse_repeats("_chosen") if spec.collapses else F.col("_chosen")
    elif spec.mode == "emoji":
        chosen = F.filter(sents, lambda s: has_emoji(s["tokens"], symbols=()))
    else:
        chosen = sents
    return df.select(*keep, F.explode(chosen).alias("_s")).select(
        *keep,
        F.col("_s.sent_pos").alias("sent_pos"),
        F.col("_s.sentence").alias("sentence"),
        F.col("_s.tokens").alias("tokens"),
    )


def trend_sentences(prepared: DataFrame, spec: ReportSpec) -> DataFrame:
    """Selected sentences for keyword trends, each with ``kws``: the keywords it counts for.

    Repeated drafts are collapsed per keyword: a sentence stops counting for keyword k when the
    next sentence selected by k contains it. So a keyword's trend never depends on the other
    keywords of the list, and a long list equals the union of its keywords run alone. All of it
    runs on the record's sentence array, before the explode.
    """
    keep = [c for c in ("record_id", "user_id", "install_id") if c in prepared.columns]
    keep += spec.dim_names()
    df = matching_records(prepared, spec)
    parsed, text = spec.parsed, text_column(df)
    if spec.mode == "keywords":
        flags = regex_record_flags(vocabulary(text), parsed)
        df = df.select(*keep, text, *[c.alias(n) for n, c in flags.items()])

        def kws(s: Column) -> Column:
            return selecting_keywords(s, parsed)

    else:
        everyone = F.array(*[F.lit(i) for i in range(len(parsed))]).cast("array<int>")

        def kws(s: Column) -> Column:
            return everyone

    tagged = F.transform(
        sentence_array(text),
        lambda s: F.struct(s["sent_pos"].alias("sent_pos"), s["sentence"].alias("sentence"), s["tokens"].alias("tokens"), kws(s).alias("kws")),
    )
    if spec.mode == "emoji":
        tagged = F.filter(tagged, lambda s: has_emoji(s["tokens"], symbols=()))
    df = df.select(*keep, F.filter(tagged, lambda s: F.size(s["kws"]) > 0).alias("_chosen"))
    chosen = F.col("_chosen")
    if spec.collapses:
        out = F.expr(collapse_per_keyword_sql("_chosen"))
    else:
        out = chosen
    return df.select(*keep, F.explode(out).alias("_s")).select(
        *keep, *[F.col(f"_s.{c}").alias(c) for c in ("sent_pos", "sentence", "tokens", "kws")]
    )


def collapse_per_keyword_sql(chosen: str) -> str:
    """SQL: per sentence, keep the keywords whose next selecting sentence does not contain it."""
    a = f"`{chosen}`"
    nxt = f"get(filter(slice({a}, _i + 2, greatest(size({a}), 1)), _n -> array_contains(_n.kws, _k)), 0)"
    kept = f"filter(_s.kws, _k -> {nxt} IS NULL OR NOT contains({nxt}.sentence, _s.sentence))"
    per = f"transform({a}, (_s, _i) -> struct(_s.sent_pos AS sent_pos, _s.sentence AS sentence, _s.tokens AS tokens, {kept} AS kws))"
    return f"filter({per}, _s -> size(_s.kws) > 0)"


def trend_terms(spec: ReportSpec) -> Column:
    """Mentions of the row's counting keywords (``kws``), stop and noise filters applied.

    Built as one SQL expression over the ``tokens`` and ``kws`` columns.
    """
    conds = ["array_contains(kws, _m.kw)"]
    if spec.stop:
        conds.append(f"NOT forall(split(_m.term, ' '), _v -> _v IN ({words_sql(spec.stop)}))")
    if spec.web_noise:
        conds.append(f"NOT (regexp_replace(_m.term, ' ', '') RLIKE {sql_string(WEB_NOISE)})")
    return F.expr(f"filter({mentions_sql('tokens', spec.parsed)}, _m -> {' AND '.join(conds)})")


def _count_terms(rows: DataFrame, terms: Column, spec: ReportSpec, rare: bool = False) -> DataFrame:
    dims = spec.dim_names()
    carried = ["user_id", *dims]
    exploded = rows.select(*carried, F.explode(terms).alias("_t")).select(
        F.col("_t.term").alias("term"), *carried
    )
    counted = freq_and_users(exploded, ["term", *dims], rare=rare)
    return min_support(counted, spec.freq_limit, spec.users_limit)


def _disambiguated(rows: DataFrame, spec: ReportSpec, vectors: DataFrame | None) -> DataFrame:
    if not spec.context_words:
        return rows
    if vectors is None:
        raise ValueError("context words need a word-vector table")
    from textlens.operators.vectors import keep_close_sentences

    return keep_close_sentences(
        rows, vectors, spec.context_words, query_words(spec.parsed), spec.stop, spec.threshold
    )


def trends(records: DataFrame, spec: ReportSpec, vectors: DataFrame | None = None) -> DataFrame:
    """term, dims..., freq, users: keyword mentions in the selected sentences."""
    rows = trend_sentences(prepared_records(records, spec), spec)
    return _count_terms(_disambiguated(rows, spec, vectors), trend_terms(spec), spec)


def co_occurrence(records: DataFrame, spec: ReportSpec, vectors: DataFrame | None = None) -> DataFrame:
    """term, dims..., freq, users: every n-gram (or whole sentence) of the selected sentences."""
    rows = selected_sentences(prepared_records(records, spec), spec)
    if spec.split_punctuation:
        rows = tokenize_punctuation(rows)
    terms = term_windows("tokens", spec.ngrams, spec.stop, spec.web_noise)
    # Few people write the same long phrase on one day.
    rare = spec.ngrams in LONG_PHRASES and spec.time_division == "days"
    return _count_terms(_disambiguated(rows, spec, vectors), terms, spec, rare)


def stats(records: DataFrame, spec: ReportSpec) -> DataFrame:
    """dims..., freq, users: matching records (not words) per segment."""
    rows = matching_records(prepared_records(records, spec), spec)
    counted = freq_and_users(rows, spec.dim_names()).where("freq > 0")
    return min_support(counted, spec.freq_limit, spec.users_limit)


def id_list(records: DataFrame, spec: ReportSpec, id_column: str, out_name: str) -> DataFrame:
    """Distinct (id, dims...) over matching records with a valid id and complete dims; no counts."""
    rows = matching_records(prepared_records(records, spec), spec)
    return rows.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias(out_name), *spec.dim_names()
    ).distinct()


def users_list(records: DataFrame, spec: ReportSpec) -> DataFrame:
    return id_list(records, spec, "user_id", "user_uuid")


def installids_list(records: DataFrame, spec: ReportSpec) -> DataFrame:
    return id_list(records, spec, "install_id", "install_uuid")


def sentiment(records: DataFrame, spec: ReportSpec, vectors: DataFrame, concepts=None, centroids=None) -> DataFrame:
    """keyword, label, dims..., freq, users: labelled sentences per keyword and segment."""
    from textlens.operators.vectors import label_sentences

    rows = selected_sentences(prepared_records(records, spec), spec)
    rows = rows.select(
        "user_id", *spec.dim_names(), "tokens", first_keyword(F.col("sentence"), spec.parsed).alias("keyword"),
        "record_id", "sent_pos",
    )
    labelled = label_sentences(rows, vectors, query_words(spec.parsed), spec.stop, concepts, centroids=centroids)
    dims = spec.dim_names()
    counted = freq_and_users(labelled, ["keyword", "label", *dims])
    if spec.freq_limit is None and spec.users_limit is None:
        return counted
    return min_support(counted, spec.freq_limit, spec.users_limit)


def run_report(records: DataFrame, spec: ReportSpec, vectors: DataFrame | None = None, centroids=None) -> DataFrame:
    if spec.analysis == "trends":
        return trends(records, spec, vectors)
    if spec.analysis == "co_occurrence":
        return co_occurrence(records, spec, vectors)
    if spec.analysis == "sentiment":
        return sentiment(records, spec, vectors, centroids=centroids)
    if spec.analysis == "stats":
        return stats(records, spec)
    if spec.analysis == "users_list":
        return users_list(records, spec)
    return installids_list(records, spec)


def report_keys(spec: ReportSpec) -> list[str]:
    """Columns that identify a row of the report, in output order."""
    if spec.analysis in ("trends", "co_occurrence"):
        return ["term", *spec.dim_names()]
    if spec.analysis == "sentiment":
        return ["keyword", "label", *spec.dim_names()]
    if spec.analysis == "stats":
        return spec.dim_names()
    if spec.analysis == "users_list":
        return ["user_uuid", *spec.dim_names()]
    return ["install_uuid", *spec.dim_names()]
