"""Sentence, token and n-gram expressions over lower-cased text.

All patterns are Java regular expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlens.functions.literals import in_words, sql_string

# A run of end marks followed by white space closes a sentence; a line break always does.
END_MARK_RUN = r"([.!?]+)(?=[\s\p{Z}])"
LINE_BREAK = r"[\r\n]"
# Whitespace token: a maximal run of characters that are neither white space nor Unicode separators.
WHITESPACE_TOKEN = r"[^\s\p{Z}]+"
# Token with punctuation split off: emoticon, word joined by single ' or -, else one character.
PUNCTUATION_TOKEN = r"(?U)[:;]-?[()]|[()]-?:|\w+(?:['-]\w+)*|[^\s\p{Z}]"
# Terms that look like web addresses, search strings or file names (checked with spaces removed).
WEB_NOISE = r"http|20&|://|%|/|=|\^uri|\."


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    return F.regexp_extract_all(col_of(text), F.lit(WHITESPACE_TOKEN), 0)


def punctuation_tokens(text: Column | str) -> Column:
    return F.regexp_extract_all(col_of(text), F.lit(PUNCTUATION_TOKEN), 0)


def sentence_token_arrays(text: Column | str) -> Column:
    """array<array<string>>: the whitespace tokens of each non-empty sentence, in text order."""
    marked = F.regexp_replace(F.lower(col_of(text)), END_MARK_RUN, "$1\n")
    pieces = F.split(marked, LINE_BREAK, -1)
    tokens = F.transform(pieces, lambda p: F.regexp_extract_all(p, F.lit(WHITESPACE_TOKEN), 0))
    return F.filter(tokens, lambda t: F.size(t) > 0)


def sentence_structs_sql(text: str) -> str:
    """SQL form of :func:`sentence_structs` over the column named ``text``."""
    marked = f"regexp_replace(lower(`{text}`), {sql_string(END_MARK_RUN)}, {sql_string(chr(36) + '1' + chr(10))})"
    pieces = f"split({marked}, {sql_string(LINE_BREAK)}, -1)"
    toks = f"transform({pieces}, _p -> regexp_extract_all(_p, {sql_string(WHITESPACE_TOKEN)}, 0))"
    return (
        f"transform(filter({toks}, _t -> size(_t) > 0), "
        "(_t, _i) -> struct(_i AS sent_pos, array_join(_t, ' ') AS sentence, _t AS tokens))"
    )


def sentence_structs(text: Column | str) -> Column:
    """array<struct<sent_pos, sentence, tokens>> for a record, numbered after empty ones are dropped.

    Given a column name, the expression is sent as one SQL text (one call to the JVM).
    """
    if isinstance(text, str):
        return F.expr(sentence_structs_sql(text))
    return F.transform(
        sentence_token_arrays(text),
        lambda t, i: F.struct(
            i.alias("sent_pos"), F.array_join(t, " ").alias("sentence"), t.alias("tokens")
        ),
    )


def windows(tokens: Column, n: int) -> Column:
    """array<struct<pos, term, words>> of every run of n consecutive tokens (none if too short)."""
    starts = F.when(F.size(tokens) >= n, F.sequence(F.lit(0), F.size(tokens) - n)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        starts,
        lambda i: F.struct(
            i.alias("pos"),
            F.array_join(F.slice(tokens, i + 1, n), " ").alias("term"),
            F.slice(tokens, i + 1, n).alias("words"),
        ),
    )


def all_in(words: Column, vocabulary: list[str]) -> Column:
    """True when every element of the array is in the given word list."""
    if not vocabulary:
        return F.size(words) < 0
    vocabulary = list(vocabulary)
    return F.forall(words, lambda w: in_words(w, vocabulary))


def is_web_noise(term: Column | str) -> Column:
    return F.regexp_replace(col_of(term), " ", "").rlike(WEB_NOISE)


def window_starts_sql(tokens: str, n: int) -> str:
    return f"CASE WHEN size({tokens}) >= {n} THEN sequence(0, size({tokens}) - {n}) ELSE CAST(array() AS array<int>) END"


def words_sql(words) -> str:
    return ", ".join(sql_string(w) for w in words)


def term_windows_sql(tokens: str, n, stop=(), web_noise: bool = False) -> str:
    """SQL for the terms of one sentence as array<struct<pos, term>>, filtered before any explode."""
    if n == "all":
        terms = f"filter(array(struct(0 AS pos, array_join({tokens}, ' ') AS term, {tokens} AS words)), _w -> size(_w.words) > 0)"
    else:
        n = int(n)
        terms = (
            f"transform({window_starts_sql(tokens, n)}, _i -> struct(_i AS pos, "
            f"array_join(slice({tokens}, _i + 1, {n}), ' ') AS term, slice({tokens}, _i + 1, {n}) AS words))"
        )
    conds = []
    if stop:
        conds.append(f"NOT forall(_w.words, _s -> _s IN ({words_sql(stop)}))")
    if web_noise:
        conds.append(f"NOT (regexp_replace(_w.term, ' ', '') RLIKE {sql_string(WEB_NOISE)})")
    if conds:
        terms = f"filter({terms}, _w -> {' AND '.join(conds)})"
    return f"transform({terms}, _w -> struct(_w.pos AS pos, _w.term AS term))"
