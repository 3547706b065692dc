"""Topics of a corpus: latent Dirichlet allocation over word counts."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a model knows, those in most documents first. Its word table is held by the driver and by every task.
VOCABULARY = 100_000
#: A word in fewer documents has no company to learn from.
LEAST_DOCUMENTS = 2
PASSES, SHARE = 2, 0.05
WORDS_TOLD = 10


def topics(documents: DataFrame, k: int = 10, seed: int = 1, words: str = "words") -> DataFrame:
    """topic, rank from 1, word and its probability in the topic (``weight``), for the most probable words of k topics.

    Each row's array ``words`` is a document; those without words don't count. The model reads a random share of the
    documents at a time, so one step's cost doesn't grow with all of them. If two topics come out with the same words, it
    is fitted again from another start. Without any word the result is empty.
    """
    spark, schema = documents.sparkSession, "topic int, rank int, word string, weight double"
    filled = documents.where(F.size(words) > 0)
    used = filled.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").count()
    known = used.where(F.col("count") >= LEAST_DOCUMENTS).orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()
    if not known:
        return spark.createDataFrame([], schema)
    vocabulary = [r["word"] for r in known]
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=words, outputCol="features").transform(filled).select("features")
    for start in range(seed, seed + 5):
        model = LDA(k=k, maxIter=round(PASSES / SHARE), subsamplingRate=SHARE, optimizer="online", seed=start).fit(counts)
        found = model.describeTopics(WORDS_TOLD).orderBy("topic").collect()
        if len({frozenset(r["termIndices"]) for r in found}) == k:
            break
    rows = [(r["topic"], n + 1, vocabulary[i], w) for r in found for n, (i, w) in enumerate(zip(r["termIndices"], r["termWeights"], strict=True))]
    return spark.createDataFrame(rows, schema)
