"""Word vectors: sentence embeddings, concept centroids, cosine distance, sentiment labels.

A sentence vector is the mean of its counted words' vectors. Rows are dealt into groups, and each group gets the
vectors of its own words once, however often they occur in it. Vectors are then added up where the rows are: neither
the vector table nor any sentence vector passes through the driver or is shuffled with the rows. Labels and distances
depend on the counted words alone and are taken once for each different list of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from textlens.functions.literals import in_words
from textlens.functions.wordlists import DEFAULT_CONCEPTS, EMBED_WORD, EMOTICON_WORDS
from textlens.operators.text import check_inline
from textlens.sources.wordlists import VECTOR_WIDTH

# Concepts are request parameters; their centroids are inlined into the plan up to this many.
MAX_CONCEPTS = 1_000
SENTIMENT_NEUTRAL_ABOVE = 0.5
DISAMBIGUATION_THRESHOLD = 0.51
#: Groups that rows are dealt into. A word's vector is sent to each group that has the word.
GROUPS = 48
#: Rows whose vectors are added up at once.
ROWS_AT_ONCE = 2048


def group_of(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(GROUPS)).alias("_group")


def vectors_by_group(tokens: DataFrame, vectors: DataFrame) -> DataFrame:
    """_group, word and vec for each different word of each group of ``tokens``, if the word has a vector.

    A stored vector table is far smaller than in memory, so it is never broadcast on the strength of its size.
    """
    return tokens.select("_group", "word").distinct().join(vectors.select("word", "vec").hint("merge"), "word").select("_group", "word", "vec")


def attach_word_vectors(sent_rows: DataFrame, vectors: DataFrame, keep: Sequence[str] = ("record_id", "sent_pos")) -> DataFrame:
    """One row per token occurrence with a vector: keys, pos, word, vec. Unknown tokens give none."""
    toks = sent_rows.select(*keep, F.posexplode("tokens").alias("pos", "word")).withColumn("_group", group_of(*keep, "pos"))
    found = toks.join(vectors_by_group(toks, vectors).hint("merge"), ["_group", "word"])
    return found.select(*keep, F.col("pos").cast("int").alias("pos"), "word", "vec")


def countable_tokens(tokens: Column, excluded: Sequence[str]) -> Column:
    """Tokens that count as words: letters, digits, _ and - only (or a listed emoticon), not excluded."""
    excluded = check_inline(excluded)

    def cond(t: Column) -> Column:
        return t.rlike(EMBED_WORD) | in_words(t, EMOTICON_WORDS)

    if excluded:
        return F.filter(tokens, lambda t: cond(t) & ~in_words(t, excluded))
    return F.filter(tokens, cond)


def zeros(width: int) -> Column:
    return F.array_repeat(F.lit(0.0), width)


def with_bags(rows: DataFrame, query_words: Sequence[str], stop: Sequence[str]) -> DataFrame:
    """Add ``_bag``: the sentence's counted tokens as one text, null without any. Its vector depends on nothing else."""
    counted = countable_tokens(F.col("tokens"), sorted(set(query_words) | set(stop)))
    return rows.withColumn("_bag", F.array_join(counted, " ")).withColumn("_bag", F.when(F.col("_bag") != "", F.col("_bag")))


def bag_means(bags: pa.Array, places: Mapping[str, int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bag, how many of its tokens have a vector, and the mean of these vectors (zeros without any).

    ``places`` tells a word's row in ``table``. A token with a leading ``-`` counts as the negated vector of the word after it.
    """
    tokens = pc.split_pattern(pc.fill_null(bags, ""), " ")
    coded = tokens.flatten().dictionary_encode()
    different, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    place = np.array([places.get(t.removeprefix("-"), -1) for t in different], np.int64)[codes]
    sign = np.array([-1.0 if t.startswith("-") else 1.0 for t in different])[codes]
    row = np.repeat(np.arange(len(bags)), pc.list_value_length(tokens).to_numpy())[place >= 0]
    counts, means = np.bincount(row, minlength=len(bags)), np.zeros((len(bags), table.shape[1]))
    if len(row):
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        sums = np.add.reduceat(table[place[place >= 0]] * sign[place >= 0, None], starts)
        means[row[starts]] = sums / counts[row[starts], None]
    return counts, means


def with_means(bagged: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Add ``n_words`` and ``vec`` to rows with a ``_bag``: how many of its tokens have a vector, and their mean."""
    rows = bagged.withColumn("_group", group_of(*bagged.columns))
    tokens = rows.select("_group", F.explode(F.split("_bag", " ")).alias("_tok")).select("_group", F.regexp_replace("_tok", "^-", "").alias("word"))
    row = F.struct(*bagged.columns)
    words = vectors_by_group(tokens, vectors).select("_group", "word", "vec", F.lit(None).cast(bagged.schema).alias("row"))
    given = words.union(rows.select("_group", F.lit(None).cast("string"), F.lit(None).cast("array<double>"), row))
    at = bagged.columns.index("_bag")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        parts: list[np.ndarray] = []
        for b in batches:
            word, vec, row = b.columns
            n = len(word) - word.null_count  # words come first
            if n:
                first = sum(map(len, parts))
                places.update(zip(word.slice(0, n).to_pylist(), range(first, first + n), strict=True))
                parts.append(vec.slice(0, n).flatten().to_numpy().reshape(n, -1))
            for k in range(n, len(word), ROWS_AT_ONCE):
                parts = parts if len(parts) == 1 else [np.concatenate(parts or [np.zeros((0, width))])]
                own = row.slice(k, ROWS_AT_ONCE).flatten()
                counts, means = bag_means(own[at], places, parts[0])
                vecs = pa.ListArray.from_arrays(pa.array(np.arange(len(means) + 1, dtype=np.int32) * means.shape[1]), pa.array(means.ravel()))
                yield pa.RecordBatch.from_arrays([*own, pa.array(counts, pa.int32()), vecs], names=names)

    schema = StructType([*bagged.schema.fields]).add("n_words", IntegerType()).add("vec", ArrayType(DoubleType()))
    names = schema.names
    dealt = given.repartition("_group").sortWithinPartitions(F.col("word").isNull())
    return dealt.select("word", "vec", "row").mapInArrow(run, schema)


def bag_vectors(bagged: DataFrame, vectors: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """_bag, n_words and vec for each different bag that has a word with a vector."""
    bags = bagged.where(F.col("_bag").isNotNull()).select("_bag").distinct()
    return with_means(bags, vectors, width).where("n_words > 0")


def embed_sentences(sent_rows: DataFrame, vectors: DataFrame, query_words=(), stop=(), width: int = VECTOR_WIDTH) -> DataFrame:
    """record_id, sent_pos, n_words, vec: one row per sentence row (repeats kept).

    ``vec`` is the mean of the counted words' vectors, zeros if there are none.
    """
    bagged = with_bags(sent_rows.select("record_id", "sent_pos", "tokens"), query_words, stop)
    return with_means(bagged.select("record_id", "sent_pos", "_bag"), vectors, width).drop("_bag")


def seed_centroids(spark: SparkSession, vectors: DataFrame, concepts: Mapping[str, Sequence[str]] | None = None, width: int = VECTOR_WIDTH) -> DataFrame:
    """concept, vec: mean of the vectors of each concept's seeds (repeats count); zeros if none."""
    concepts = dict(concepts or DEFAULT_CONCEPTS)
    seeds = spark.createDataFrame(
        [(c, w, i) for c, words in concepts.items() for i, w in enumerate(words)],
        "concept string, word string, seed_pos int",
    )
    names = spark.createDataFrame([(c,) for c in concepts], "concept string")
    found = (
        seeds.join(vectors, "word")
        .groupBy("concept")
        .agg(Summarizer.mean(array_to_vector("vec")).alias("_mean"))
        .select("concept", vector_to_array("_mean").alias("vec"))
    )
    return names.join(found, "concept", "left").select("concept", F.coalesce("vec", zeros(width)).alias("vec"))


def centroid_values(centroids: DataFrame) -> dict[str, list[float]]:
    """Centroids as driver-side lists, refusing more than MAX_CONCEPTS concepts."""
    rows = centroids.limit(MAX_CONCEPTS + 1).collect()
    if len(rows) > MAX_CONCEPTS:
        raise ValueError(f"more than {MAX_CONCEPTS} concepts")
    return {r["concept"]: [float(x) for x in r["vec"]] for r in rows}


def cosine_distances(vecs: pa.ListArray, centroids: np.ndarray) -> np.ndarray:
    """(vector, centroid): 1 - cos, NaN when either is null or all zeros."""
    found = np.full((len(vecs), len(centroids)), np.nan)
    there = vecs.is_valid().to_numpy(zero_copy_only=False)
    if there.any():
        own = vecs.flatten().to_numpy(zero_copy_only=False).reshape(-1, centroids.shape[1])
        with np.errstate(divide="ignore", invalid="ignore"):
            found[there] = 1 - own @ centroids.T / np.outer(np.linalg.norm(own, axis=1), np.linalg.norm(centroids, axis=1))
    return found


def with_distances(embedded: DataFrame, centroids: Sequence[Sequence[float]], keep: Sequence[str]) -> DataFrame:
    """The columns of ``keep`` and ``distances``, from ``vec`` to each centroid, rounded to 6 places.

    A distance is null when either vector is null or all zeros.
    """
    rows, table = embedded.select(*keep, "vec"), np.array(centroids, float)
    schema = StructType(rows.schema.fields[:-1]).add("distances", ArrayType(DoubleType()))
    names = [*keep, "distances"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            *own, vecs = b.columns
            ends = pa.array(np.arange(len(vecs) + 1, dtype=np.int32) * len(table))
            found = pa.array(cosine_distances(vecs, table).ravel(), pa.float64(), from_pandas=True)
            yield pa.RecordBatch.from_arrays([*own, pa.ListArray.from_arrays(ends, found)], names=names)

    return rows.mapInArrow(run, schema).withColumn("distances", F.transform("distances", lambda d: F.round(d, 6)))


def concept_distance(embedded: DataFrame, centroids: Mapping[str, Sequence[float]], keep=("record_id", "sent_pos")) -> DataFrame:
    """One row per (sentence, concept) with ``distance``."""
    per = F.array(*[F.struct(F.lit(c).alias("concept"), F.get("distances", F.lit(i)).alias("distance")) for i, c in enumerate(centroids)])
    return with_distances(embedded, list(centroids.values()), keep).select(*keep, F.explode(per).alias("_d")).select(*keep, "_d.concept", "_d.distance")


def sentiment_label(pos: Column, neg: Column, neutral_above: float = SENTIMENT_NEUTRAL_ABOVE) -> Column:
    """NEUTRAL if either distance is null or both exceed the bound; else POSITIVE if closer to the
    positive centroid; else NEGATIVE (ties included)."""
    return (
        F.when(pos.isNull() | neg.isNull(), F.lit("NEUTRAL"))
        .when((pos > neutral_above) & (neg > neutral_above), F.lit("NEUTRAL"))
        .when(pos < neg, F.lit("POSITIVE"))
        .otherwise(F.lit("NEGATIVE"))
    )


def label_sentences(
    rows: DataFrame,
    vectors: DataFrame,
    query_words: Sequence[str] = (),
    stop: Sequence[str] = (),
    concepts: Mapping[str, Sequence[str]] | None = None,
    width: int = VECTOR_WIDTH,
    centroids: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Add ``label`` to sentence rows carrying ``tokens``. Sentences with the same counted words are judged once.

    ``centroids`` (positive and negative) may be passed in when several reports share them.
    """
    spark = rows.sparkSession
    cents = centroids or centroid_values(seed_centroids(spark, vectors, concepts or DEFAULT_CONCEPTS, width))
    bagged = with_bags(rows, query_words, stop)
    judged = with_distances(bag_vectors(bagged, vectors, width), [cents["positive"], cents["negative"]], ["_bag"])
    labels = judged.select("_bag", sentiment_label(F.get("distances", F.lit(0)), F.get("distances", F.lit(1))).alias("label"))
    unknown = sentiment_label(F.lit(None).cast("double"), F.lit(None).cast("double"))
    return bagged.join(labels, "_bag", "left").select(*rows.columns, F.coalesce("label", unknown).alias("label"))


def keep_close_sentences(
    rows: DataFrame,
    vectors: DataFrame,
    context_words: Sequence[str],
    query_words: Sequence[str] = (),
    stop: Sequence[str] = (),
    threshold: float = DISAMBIGUATION_THRESHOLD,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Sentence rows within ``threshold`` cosine distance of the context centroid (null drops)."""
    spark = rows.sparkSession
    cents = centroid_values(seed_centroids(spark, vectors, {"context": list(context_words)}, width))
    bagged = with_bags(rows, query_words, stop)
    judged = with_distances(bag_vectors(bagged, vectors, width), [cents["context"]], ["_bag"])
    close = judged.where(F.get("distances", F.lit(0)) <= F.lit(threshold))
    return bagged.join(close.select("_bag"), "_bag", "left_semi").select(*rows.columns)
