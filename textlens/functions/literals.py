"""Word lists as plan literals, sent to the JVM once.

Building ``col.isin(words)`` or ``array(lit(w), ...)`` costs a few driver-to-JVM calls per word.
Report batches reuse the same stop list and keyword lists many times, so the JVM-side objects are
kept per (session, list) and reused; Spark still turns ``IN`` over a long list into a hash-set
lookup.
"""

from __future__ import annotations

from collections import OrderedDict
from typing import Iterable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.classic.column import _create_column_from_literal, _to_seq

MAX_CACHED = 512
_seqs: OrderedDict = OrderedDict()
_arrays: OrderedDict = OrderedDict()


def _remember(cache: OrderedDict, key, build):
    value = cache.get(key)
    if value is None:
        value = build()
        cache[key] = value
        if len(cache) > MAX_CACHED:
            cache.popitem(last=False)
    else:
        cache.move_to_end(key)
    return value


def _context_key() -> int:
    sc = SparkContext._active_spark_context
    return id(sc._jsc) if sc is not None else 0


def in_words(col: Column, words: Iterable[str]) -> Column:
    """``col IN (words...)`` with the word list built on the JVM once."""
    key = (_context_key(), tuple(words))

    def build():
        sc = SparkContext._active_spark_context
        return _to_seq(sc, [_create_column_from_literal(w) for w in key[1]])

    return Column(col._jc.isin(_remember(_seqs, key, build)))


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r")
    return "'" + escaped + "'"


def word_array(words: Iterable[str]) -> Column:
    """A literal ``array<string>`` column, parsed by the JVM in one call and kept per list."""
    key = (_context_key(), tuple(words))
    return _remember(_arrays, key, lambda: F.expr(f"CAST(array({', '.join(sql_string(w) for w in key[1])}) AS array<string>)"))


def word_arrays(lists: Iterable[Iterable[str]]) -> Column:
    """A literal ``array<array<string>>`` column."""
    lists = tuple(map(tuple, lists))
    body = lambda: ", ".join(f"array({', '.join(map(sql_string, words))})" for words in lists)
    return _remember(_arrays, (_context_key(), "word arrays", lists), lambda: F.expr(f"array({body()})"))


def index_map(items) -> Column:
    """A literal ``map<string, array<int>>`` from (key, indices) pairs, in one JVM call."""
    items = tuple((k, tuple(ids)) for k, ids in items)

    def build() -> Column:
        body = ", ".join(f"{sql_string(k)}, array({', '.join(str(int(i)) for i in ids)})" for k, ids in items)
        return F.expr(f"map({body})")

    return _remember(_arrays, (_context_key(), "index map", items), build)
