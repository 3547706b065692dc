"""Keywords and the expressions that match them.

A keyword is a word ``w``, a bag of words ``a b``, a phrase ``a_b`` or a pattern ``regex:p``.
A list of keywords is an OR. Words are trimmed and lower-cased; a pattern is kept intact and
always matched ignoring case.

Keyword lists are request parameters held by the caller, so they become literals inside the
plan (hash-set lookups for long lists) instead of joins.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlens.functions.literals import in_words, index_map, sql_string, word_array, word_arrays
from textlens.functions.text import window_starts_sql, windows, words_sql
from textlens.functions.wordlists import EMOJI_START, EMOJI_SYMBOLS

NOT_FOUND = "query not found"
REGEX_PREFIX = "regex:"
# More multi-word keywords than this are looked up by one of their words instead of being tried one by one.
NARROW_ABOVE = 8


@dataclass(frozen=True)
class Keyword:
    text: str
    kind: str  # "bag", "phrase" or "regex"
    words: tuple[str, ...] = ()
    pattern: str | None = None

    @property
    def term(self) -> str:
        """The term a mention of this keyword is counted under."""
        return " ".join(self.words)

    @property
    def literal(self) -> str:
        """The text searched for as a substring: underscores read as spaces."""
        if self.kind == "regex":
            return self.pattern.replace("_", " ")
        return " ".join(self.words)

    @property
    def anchored(self) -> str:
        """Java pattern that matches at the start of a token, ignoring case."""
        return "(?iu)^(?:" + self.pattern + ")"


def parse_keyword(raw: str) -> Keyword | None:
    text = raw.strip()
    if not text:
        return None
    if text[: len(REGEX_PREFIX)].lower() == REGEX_PREFIX:
        pattern = text[len(REGEX_PREFIX):]
        if not pattern:
            return None
        return Keyword(REGEX_PREFIX + pattern, "regex", (), pattern)
    text = text.lower()
    words = tuple(w for w in re.split(r"[\s_]+", text) if w)
    if not words:
        return None
    kind = "phrase" if "_" in text and not re.search(r"\s", text) else "bag"
    if kind == "bag":
        text = " ".join(words)
    return Keyword(text, kind, words)


def parse_keywords(raw: Iterable[str] | None) -> tuple[Keyword, ...]:
    """Parse a keyword list; repeats (after trimming and lower-casing) count once, order kept."""
    seen: dict[str, Keyword] = {}
    for item in raw or ():
        kw = parse_keyword(item)
        if kw is not None and kw.text not in seen:
            seen[kw.text] = kw
    return tuple(seen.values())


def query_words(keywords: Iterable[Keyword]) -> list[str]:
    """Words of the non-pattern keywords, left out when a sentence is embedded."""
    out: dict[str, None] = {}
    for kw in keywords:
        for w in kw.words:
            out[w] = None
    return list(out)


def _word_array(words: Iterable[str]) -> Column:
    return word_array(words)


def _word_keywords(keywords):
    return [k for k in keywords if k.kind != "regex"]


def _regexes(keywords):
    return [k for k in keywords if k.kind == "regex"]


def _all_words_present(tokens: Column, keywords) -> Column:
    """OR over keywords of 'every word of the keyword is one of the tokens'."""
    single = sorted({k.words[0] for k in keywords if len(k.words) == 1})
    multi = [k for k in keywords if len(k.words) > 1]
    cond = F.lit(False)
    if single:
        cond = cond | F.arrays_overlap(tokens, _word_array(single))
    if len(multi) > NARROW_ABOVE:
        return cond | F.exists(indexed_keywords(tokens, multi), _holds_all_words(tokens, multi))
    for k in multi:
        cond = cond | F.forall(_word_array(k.words), _contained_in(tokens))
    return cond


def indexed_keywords(tokens: Column, keywords) -> Column:
    """array<int>: places of the keywords that may be among the tokens.

    Each keyword is found by one of its words, the one that the fewest keywords have, so the cost of a long list
    is that of the few keywords whose word occurs.
    """
    uses = Counter(w for k in keywords for w in set(k.words))
    places: dict[str, list[int]] = {}
    for i, k in enumerate(keywords):
        places.setdefault(min(k.words, key=lambda w: (uses[w], -len(w), w)), []).append(i)
    owners = index_map(sorted(places.items()))
    return F.flatten(F.transform(F.array_intersect(tokens, _word_array(sorted(places))), lambda w: F.element_at(owners, w)))


def _holds_all_words(tokens: Column, keywords):
    words = word_arrays(k.words for k in keywords)
    return lambda i: F.forall(F.get(words, i), _contained_in(tokens))


def _contained_in(pool: Column):
    return lambda w: F.array_contains(pool, w)


def _term_in(terms: list[str]):
    return lambda w: in_words(w["term"], terms)


def _term_starts(kw: Keyword):
    return lambda x: x["term"].rlike(kw.anchored)


def token_starts_with(tokens: Column, kw: Keyword) -> Column:
    return F.exists(tokens, lambda t: t.rlike(kw.anchored))


def record_matches(vocabulary: Column, keywords: tuple[Keyword, ...]) -> Column:
    """Record-level test: every word of some keyword is in the record's vocabulary, in any order
    and any sentence; or a pattern matches at the start of some token. An empty list keeps nothing."""
    cond = _all_words_present(vocabulary, _word_keywords(keywords))
    for kw in _regexes(keywords):
        cond = cond | token_starts_with(vocabulary, kw)
    return F.coalesce(cond, F.lit(False))


def regex_flag_name(i: int) -> str:
    return f"_kw_regex_{i}"


def regex_record_flags(vocabulary: Column, keywords: tuple[Keyword, ...]) -> dict[str, Column]:
    """One boolean per pattern keyword: does the record pass the record-level test for it."""
    return {
        regex_flag_name(i): F.coalesce(token_starts_with(vocabulary, kw), F.lit(False))
        for i, kw in enumerate(_regexes(keywords))
    }


def bag_matches(tokens: Column, kw: Keyword) -> Column:
    return F.forall(_word_array(kw.words), lambda w: F.array_contains(tokens, w))


def phrase_matches(sentence: Column, kw: Keyword) -> Column:
    return F.concat(F.lit(" "), sentence, F.lit(" ")).contains(" " + kw.term + " ")


def regex_matches(sentence: Column, tokens: Column, kw: Keyword, record_flag: Column) -> Column:
    return token_starts_with(tokens, kw) | (sentence.contains(kw.literal) & record_flag)


def sentence_matches(s: Column, keywords: tuple[Keyword, ...]) -> Column:
    """Sentence-level selection for a struct with ``sentence`` and ``tokens`` fields.

    Bags need all their words as tokens in any order, phrases need them adjacent and in order,
    a pattern must start a token or occur literally (the latter only if its record passed the
    record-level test, read from the ``_kw_regex_i`` columns).
    """
    tokens, sentence = s["tokens"], s["sentence"]
    bags = [k for k in keywords if k.kind == "bag"]
    phrases = [k for k in keywords if k.kind == "phrase" and len(k.words) > 1]
    bags += [k for k in keywords if k.kind == "phrase" and len(k.words) == 1]
    cond = _all_words_present(tokens, bags)
    for kw in phrases:
        cond = cond | phrase_matches(sentence, kw)
    for i, kw in enumerate(_regexes(keywords)):
        cond = cond | regex_matches(sentence, tokens, kw, F.col(regex_flag_name(i)))
    return F.coalesce(cond, F.lit(False))


def mentions(tokens: Column, keywords: tuple[Keyword, ...]) -> Column:
    """array<struct<pos int, term string, kw int>>: one element per (occurrence, keyword).

    Words, bags and phrases occur where their words are consecutive tokens in order; a pattern
    occurs at each token it starts, and the matched token is the term. ``kw`` is the keyword's
    index in the list.
    """
    parts = []
    by_length: dict[int, dict[str, list[int]]] = {}
    for idx, kw in enumerate(keywords):
        if kw.kind != "regex":
            by_length.setdefault(len(kw.words), {}).setdefault(kw.term, []).append(idx)
    for n, terms in sorted(by_length.items()):
        hits = F.filter(windows(tokens, n), _term_in(sorted(terms)))
        owners = index_map(sorted(terms.items()))
        parts.append(
            F.flatten(
                F.transform(
                    hits,
                    lambda h: F.transform(
                        F.element_at(owners, h["term"]),
                        lambda k: F.struct(h["pos"].alias("pos"), h["term"].alias("term"), k.alias("kw")),
                    ),
                )
            )
        )
    indexed = F.transform(tokens, lambda t, i: F.struct(i.alias("pos"), t.alias("term")))
    for idx, kw in enumerate(keywords):
        if kw.kind == "regex":
            found = F.filter(indexed, _term_starts(kw))
            parts.append(F.transform(found, _with_kw(idx)))
    if not parts:
        return F.array().cast("array<struct<pos:int,term:string,kw:int>>")
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def mentions_sql(tokens: str, keywords: tuple[Keyword, ...]) -> str:
    """SQL form of :func:`mentions` over the column named ``tokens``."""
    parts = []
    by_length: dict[int, dict[str, list[int]]] = {}
    for idx, kw in enumerate(keywords):
        if kw.kind != "regex":
            by_length.setdefault(len(kw.words), {}).setdefault(kw.term, []).append(idx)
    for n, terms in sorted(by_length.items()):
        owners = "map(" + ", ".join(
            f"{sql_string(t)}, array({', '.join(str(i) for i in ids)})" for t, ids in sorted(terms.items())
        ) + ")"
        wins = f"transform({window_starts_sql(tokens, n)}, _i -> struct(_i AS pos, array_join(slice({tokens}, _i + 1, {n}), ' ') AS term))"
        hits = f"filter({wins}, _w -> _w.term IN ({words_sql(sorted(terms))}))"
        parts.append(
            f"flatten(transform({hits}, _h -> transform(element_at({owners}, _h.term), "
            "_k -> struct(_h.pos AS pos, _h.term AS term, _k AS kw))))"
        )
    indexed = f"transform({tokens}, (_t, _i) -> struct(_i AS pos, _t AS term))"
    for idx, kw in enumerate(keywords):
        if kw.kind == "regex":
            parts.append(
                f"transform(filter({indexed}, _x -> _x.term RLIKE {sql_string(kw.anchored)}), "
                f"_x -> struct(_x.pos AS pos, _x.term AS term, {idx} AS kw))"
            )
    if not parts:
        return "CAST(array() AS array<struct<pos:int,term:string,kw:int>>)"
    return parts[0] if len(parts) == 1 else "concat(" + ", ".join(parts) + ")"


def _with_kw(idx: int):
    return lambda x: F.struct(x["pos"].alias("pos"), x["term"].alias("term"), F.lit(idx).alias("kw"))


def _index_array(ids) -> Column:
    return F.array(*[F.lit(int(i)) for i in ids])


def selecting_keywords(s: Column, keywords: tuple[Keyword, ...]) -> Column:
    """array<int>: indices of the keywords that select the sentence struct ``s`` (see
    :func:`sentence_matches` for the rules, which this spells out per keyword)."""
    tokens, sentence = s["tokens"], s["sentence"]
    none = F.expr("CAST(array() AS array<int>)")
    parts = []
    singles: dict[str, list[int]] = {}
    for idx, kw in enumerate(keywords):
        if kw.kind != "regex" and len(kw.words) == 1:
            singles.setdefault(kw.words[0], []).append(idx)
    if singles:
        owners = index_map(sorted(singles.items()))
        present = F.array_intersect(tokens, _word_array(sorted(singles)))
        parts.append(F.flatten(F.transform(present, lambda w: F.element_at(owners, w))))
    multi = [(idx, kw) for idx, kw in enumerate(keywords) if kw.kind != "regex" and len(kw.words) > 1]
    indexed = len(multi) > NARROW_ABOVE
    if indexed:
        own, listed = F.lit([idx for idx, _ in multi]), [kw for _, kw in multi]
        all_words = _holds_all_words(tokens, listed)
        phrases = _word_array(f" {kw.term} " if kw.kind == "phrase" else "" for kw in listed)
        padded = F.concat(F.lit(" "), sentence, F.lit(" "))
        found = F.filter(indexed_keywords(tokens, listed), lambda i: padded.contains(F.get(phrases, i)) & all_words(i))
        parts.append(F.transform(found, lambda i: F.get(own, i)))
    regex_i = 0
    for idx, kw in enumerate(keywords):
        if kw.kind == "regex":
            cond = regex_matches(sentence, tokens, kw, F.col(regex_flag_name(regex_i)))
            regex_i += 1
        elif len(kw.words) == 1 or indexed:
            continue
        elif kw.kind == "phrase":
            cond = phrase_matches(sentence, kw)
        else:
            cond = bag_matches(tokens, kw)
        parts.append(F.when(F.coalesce(cond, F.lit(False)), _index_array([idx])).otherwise(none))
    if not parts:
        return none
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def first_keyword(sentence: Column, keywords: tuple[Keyword, ...]) -> Column:
    """First listed keyword whose text (underscores as spaces) is a substring of the sentence;
    patterns are never found. Otherwise 'query not found'."""
    literals = [k.literal for k in keywords if k.kind != "regex"]
    if not literals:
        return F.lit(NOT_FOUND)
    found = F.filter(_word_array(literals), lambda k: sentence.contains(k))
    return F.coalesce(F.get(found, 0), F.lit(NOT_FOUND))


def is_emoji(token: Column, symbols=EMOJI_SYMBOLS) -> Column:
    """Whether a token starts with an emoji or is one of the further symbols."""
    starts = token.rlike(EMOJI_START)
    return starts | in_words(token, symbols) if symbols else starts


def has_emoji(tokens: Column, symbols=EMOJI_SYMBOLS) -> Column:
    return F.coalesce(F.exists(tokens, lambda t: is_emoji(t, symbols)), F.lit(False))
