"""Sentences, tokens and terms.

A record's text becomes an array of sentence structs inside its own row; the array is narrowed
(selection, collapsing of repeats, stop words) before anything is exploded, so no shuffle is
needed and the explode carries only what a report keeps.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import (
    all_in,
    is_web_noise,
    punctuation_tokens,
    term_windows_sql,
    sentence_structs,
    windows,
)

# Above this many words a stop list is not inlined into the plan.
MAX_INLINE_WORDS = 200_000


def sentences(df: DataFrame, text: str = "text", keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per sentence: ``sent_pos``, ``sentence`` (tokens joined by one space), ``tokens``."""
    return df.select(*keep, F.explode(sentence_structs(text)).alias("_s")).select(
        *keep,
        F.col("_s.sent_pos").alias("sent_pos"),
        F.col("_s.sentence").alias("sentence"),
        F.col("_s.tokens").alias("tokens"),
    )


def tokenize_punctuation(df: DataFrame, sentence: str = "sentence") -> DataFrame:
    """Replace ``tokens`` by tokens with punctuation split off; emoticons, contractions and
    hyphenated words stay whole."""
    return df.withColumn("tokens", punctuation_tokens(sentence))


def collapse_repeats(selected: Column | str) -> Column:
    """Drop each element whose ``sentence`` is contained in the next element's; the last stays."""
    if isinstance(selected, str):
        a = f"`{selected}`"
        return F.expr(
            f"filter({a}, (_s, _i) -> _i = size({a}) - 1 "
            f"OR NOT coalesce(contains(get({a}, _i + 1).sentence, _s.sentence), false))"
        )
    return F.filter(
        selected,
        lambda s, i: (i == F.size(selected) - 1)
        | ~F.coalesce(F.get(selected, i + 1)["sentence"].contains(s["sentence"]), F.lit(False)),
    )


def check_inline(words: Sequence[str]) -> list[str]:
    words = list(words)
    if len(words) > MAX_INLINE_WORDS:
        raise ValueError(f"stop list of {len(words)} words exceeds {MAX_INLINE_WORDS}")
    return words


def term_windows(tokens: Column | str, n, stop: Sequence[str] = (), web_noise: bool = False) -> Column:
    """array<struct<pos, term>> of the terms of one sentence, filtered before the explode.

    ``n`` is a window length, or ``"all"`` for the whole sentence as one term. A window made only
    of stop words is dropped; with ``web_noise`` a term that looks like a web address is dropped.
    """
    stop = check_inline(stop)
    if isinstance(tokens, str):
        return F.expr(term_windows_sql(tokens, n, stop, web_noise))
    if n == "all":
        terms = F.array(
            F.struct(F.lit(0).alias("pos"), F.array_join(tokens, " ").alias("term"), tokens.alias("words"))
        )
        terms = F.filter(terms, lambda w: F.size(w["words"]) > 0)
    else:
        terms = windows(tokens, int(n))
    conds = []
    if stop:
        conds.append(lambda w: ~all_in(w["words"], stop))
    if web_noise:
        conds.append(lambda w: ~is_web_noise(w["term"]))
    if conds:
        terms = F.filter(terms, lambda w: _all(c(w) for c in conds))
    return F.transform(terms, lambda w: F.struct(w["pos"].alias("pos"), w["term"].alias("term")))


def _all(conds) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out & c
    return out


def ngrams(sent_rows: DataFrame, n, stop: Sequence[str] = (), keep: Sequence[str] = ("record_id", "sent_pos")) -> DataFrame:
    """One row per window of n consecutive tokens: ``pos`` (first token) and ``term``."""
    return sent_rows.select(*keep, F.explode(term_windows("tokens", n, stop)).alias("_t")).select(
        *keep, F.col("_t.pos").alias("pos"), F.col("_t.term").alias("term")
    )


def whole_sentence_terms(sent_rows: DataFrame, keep: Sequence[str] = ("record_id", "sent_pos")) -> DataFrame:
    return sent_rows.select(*keep, F.col("sentence").alias("term"))


def drop_stopword_terms(terms: DataFrame, stop: Sequence[str], term: str = "term") -> DataFrame:
    """Drop a term only if every space-separated token is a stop word."""
    stop = check_inline(stop)
    return terms.where(~all_in(F.split(F.col(term), " "), stop))


def drop_web_noise(terms: DataFrame, term: str = "term") -> DataFrame:
    return terms.where(~is_web_noise(term))
