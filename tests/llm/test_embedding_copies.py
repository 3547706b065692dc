"""Links between embeddings against all pairs."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from samples import comparable

from textlens.llm import embedding_copies
from textlens.llm.embedding_copies import Tables


def table(spark, rows):
    """Embeddings with further columns, whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, node string, copies int")


def near(chance, centre, cosine: float):
    """A vector at about that cosine from the centre."""
    away = chance.normal(size=len(centre))
    away -= centre * (away @ centre) / (centre @ centre)
    return centre / np.linalg.norm(centre) * cosine + away / np.linalg.norm(away) * np.sqrt(1 - cosine**2)


def sample(groups: int, alone: int) -> list[tuple]:
    chance = np.random.default_rng(5)
    found = [chance.normal(size=32) for _ in range(alone)]
    for k in range(groups):
        centre = chance.normal(size=32)
        found += [centre] + [near(chance, centre, c) for c in (0.89, 0.905, 0.93, 0.96, 0.99)[: k % 5 + 1]]
    rows = [(i, (v * (1 + i % 3)).astype(np.float32).tolist()) for i, v in enumerate(found)]
    return rows


def brute_force(rows, least: float) -> list[tuple]:
    usable = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    alike = np.zeros((len(rows),) * 2, bool)
    for width in {len(rows[k][1]) for k in usable}:
        own = [k for k in usable if len(rows[k][1]) == width]
        x = np.array([rows[k][1] for k in own], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        alike[np.ix_(own, own)] = x @ x.T >= least
    np.fill_diagonal(alike, False)
    group = np.arange(len(rows))
    for i, k in zip(*np.nonzero(alike), strict=True):
        group[group == group[i]] = group[k]
    least_id = {g: min((rows[k][0] for k in np.flatnonzero(group == g) if rows[k][0] is not None), default=None) for g in set(group.tolist())}
    return [(i, int(a.sum()), least_id[g], i == least_id[g]) for (i, _), a, g in zip(rows, alike, group.tolist(), strict=True)]


def test_links_of_odd_vectors(spark):
    rows = sample(20, 30)
    odd = [None, [], [0.0] * 32, [nan] * 32, [1.0, inf], [1.0, None], [1.0, 0.0], [2.0, -0.0], [1e-30, 0.0], [3e38, 1e38]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)] + [(3, rows[3][1]), (None, rows[4][1]), (None, None)] + [(2000 + k, rows[40][1]) for k in range(50)]
    assert comparable(embedding_copies.near_vectors(table(spark, rows).repartition(5)).collect()) == comparable(brute_force(rows, 0.9))
    assert embedding_copies.near_vectors(table(spark, [])).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_copies, "BLOCK", 16)
    rows = sample(60, 100)
    assert comparable(embedding_copies.near_vectors(table(spark, rows)).collect()) == comparable(brute_force(rows, 0.9))


@pytest.mark.parametrize("n", [1000, 100_000])
def test_pairs_at_the_threshold_meet(n):
    chance = np.random.default_rng(2)
    one = np.stack([v / np.linalg.norm(v) for v in chance.normal(size=(4000, 64))])
    other = np.stack([near(chance, v, 0.9) for v in one])
    tables = Tables.for_vectors(n, 0.9)
    met = (tables.buckets(one) == tables.buckets(other)).any(1).mean()
    assert met > 0.99
    unrelated = (tables.buckets(one) == tables.buckets(one[::-1])).mean()
    assert unrelated * n < 2 * embedding_copies.BUCKET
