"""Clusters of sentences and topics of the corpus, by the quality that they reach."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from textlens.functions.text import punctuation_tokens
from textlens.operators import clusters, topics
from textlens.operators.records import quality_ok
from textlens.plans import jobs


def cost(x: np.ndarray, weights: np.ndarray, own: np.ndarray) -> float:
    """Squared distances from all points to the means of their clusters."""
    total = 0.0
    for c in set(own.tolist()):
        part, w = x[own == c], weights[own == c]
        total += float(w @ ((part - np.average(part, axis=0, weights=w)) ** 2).sum(1))
    return total


def best_of_many(x: np.ndarray, weights: np.ndarray, k: int, tries: int = 200) -> float:
    chance, best = np.random.default_rng(0), np.inf
    for _ in range(tries):
        centres, before = x[chance.choice(len(x), k, replace=False)], np.inf
        while True:
            own = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
            now = cost(x, weights, own)
            if now >= before:
                break
            before = now
            centres = np.stack([np.average(x[own == c], axis=0, weights=weights[own == c]) if (own == c).any() else centres[c] for c in range(k)])
        best = min(best, before)
    return best


def test_cost_is_near_the_best_of_many_starts(spark):
    chance = np.random.default_rng(4)
    x = np.concatenate([chance.normal(c, 1, (40, 6)) for c in chance.normal(0, 2, (9, 6))])
    weights = chance.integers(1, 9, len(x)).astype(float)
    points = spark.createDataFrame([(str(i), int(w), v.tolist()) for i, (w, v) in enumerate(zip(weights, x, strict=True))], "id string, weight long, vec array<double>")
    own = {r["id"]: r["cluster"] for r in clusters.nearest(points, clusters.fit(points.repartition(3), 6), "id").collect()}
    assert set(own.values()) == set(range(6))
    assert cost(x, weights, np.array([own[str(i)] for i in range(len(x))])) <= 1.03 * best_of_many(x, weights, 6)


def test_few_different_points_have_clusters_of_their_own(spark):
    points = spark.createDataFrame([(str(i), 5, [float(i % 3), 1.0]) for i in range(30)], "id string, weight long, vec array<double>")
    own = clusters.nearest(points, clusters.fit(points, 8), "id").groupBy("cluster").count().collect()
    assert sorted(r["count"] for r in own) == [10, 10, 10]
    assert clusters.fit(points.limit(0), 8).shape == (0, 0)


def test_sentences_with_the_same_words_share_a_theme(spark, sf001):
    rows = jobs.sentence_clusters(spark, sf001).collect()
    by_sentence: dict[str, set] = {}
    for r in rows:
        by_sentence.setdefault(r["sentence"], set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_sentence.values())
    assert {r["cluster"] for r in rows} == set(range(8))


def test_words_of_a_topic_occur_together(spark, sf001):
    rows = jobs.topic_model(spark, sf001).orderBy("topic", "rank").collect()
    by_topic = {t: [r for r in rows if r["topic"] == t] for t in range(10)}
    assert all([r["rank"] for r in told] == list(range(1, 11)) for told in by_topic.values())
    for told in by_topic.values():
        weights = [r["weight"] for r in told]
        assert weights == sorted(weights, reverse=True) and weights[-1] > 0 and sum(weights) <= 1
    told = [frozenset(r["word"] for r in rows) for rows in by_topic.values()]
    assert len(set(told)) == 10 and all(len(t) == 10 for t in told)
    texts = jobs.fragments(spark, sf001).where(quality_ok()).select(punctuation_tokens(F.lower("text")).alias("w")).dropna().collect()
    holders: dict[str, set] = {w: {i for i, t in enumerate(texts) if w in t["w"]} for w in frozenset().union(*told)}
    lifts = [len(texts) * len(holders[a] & holders[b]) / (len(holders[a]) * len(holders[b])) for t in told for a, b in combinations(t, 2)]
    assert np.mean(lifts) > 2


def test_topics_of_nothing(spark):
    none = spark.createDataFrame([([],), (None,), (["once"],)], "words array<string>")
    assert topics.topics(none).count() == 0
