"""Stop-word tables and word-vector tables read from text lines."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.wordlists import BUILTIN_STOPWORDS

VECTOR_WIDTH = 300
# A component must be a plain decimal number (optional sign, fraction and exponent).
DECIMAL = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
# Above this many words a stop list is refused rather than inlined into a plan.
MAX_STOPWORDS = 200_000


def clean_words(lines: DataFrame, column: str = "word") -> DataFrame:
    """One-word-per-line table: trimmed, lower-cased, blank lines dropped, repeats once."""
    w = F.lower(F.trim(F.col(column)))
    return lines.select(w.alias("word")).where(F.col("word") != "").distinct()


def stopword_table(spark: SparkSession, extra: DataFrame | None = None, builtin: Sequence[str] = BUILTIN_STOPWORDS, column: str = "word") -> DataFrame:
    """Built-in list plus an optional one-word-per-line table, one row per distinct word."""
    base = spark.createDataFrame([(w,) for w in builtin], "word string")
    if extra is None:
        return clean_words(base)
    return clean_words(base.unionByName(extra.select(F.col(column).alias("word"))))


def read_stopword_lines(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file of one word per line."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def collect_words(words: DataFrame, column: str = "word", limit: int = MAX_STOPWORDS) -> list[str]:
    """Bring a word table to the driver as a list, refusing anything above ``limit`` words."""
    rows = words.select(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"word list holds more than {limit} words")
    return sorted({r[0] for r in rows if r[0] is not None})


def load_word_vectors(lines: DataFrame, column: str = "line", width: int = VECTOR_WIDTH) -> DataFrame:
    """``word f1 ... fn`` lines to (word, vec array<double>), one row per word.

    A line is kept only with exactly ``width`` components that all parse as decimals, so headers,
    short, empty and malformed lines drop out. When a word has several lines the greatest vector
    (component by component) wins; words keep their case.
    """
    line = F.regexp_replace(F.trim(F.col(column)), " +", " ")
    # One check per line: a word, then exactly ``width`` decimal components.
    well_formed = line.rlike(f"^[^ ]+(?: {DECIMAL}){{{width}}}$")
    fields = F.split(line, " ")
    vecs = lines.where(well_formed).select(
        fields[0].alias("word"), F.transform(F.slice(fields, 2, width), lambda c: c.cast("double")).alias("vec")
    )
    return vecs.groupBy("word").agg(F.max("vec").alias("vec"))


def read_word_vectors(spark: SparkSession, path: str, width: int = VECTOR_WIDTH) -> DataFrame:
    return load_word_vectors(spark.read.text(path).select(F.col("value").alias("line")), width=width)
