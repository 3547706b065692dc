"""Whitened embeddings against exact sums of whole numbers."""

from __future__ import annotations

from collections import Counter
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.llm import whitening


def vectors(n: int, width: int, seed: int = 0) -> list[list[float]]:
    mixed = np.random.default_rng(seed).normal(size=(n, width)) @ np.random.default_rng(1).normal(size=(width, width))
    return mixed.astype(np.float32).tolist()


def table(spark, rows):
    """Embeddings with further columns, whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, n int, x string")


def steps(vector) -> list[int]:
    return [floor(64 * v) + 1_000_000 for v in vector]


@pytest.fixture(scope="module")
def rows():
    good = vectors(500, 5)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [nan] * 5, [0.0, 0.0, 0.0, 0.0, inf], [1.0, 2.0], good[3], [v + 1e-6 for v in good[4]]]
    return list(enumerate(good + odd)) + [(7, good[7]), (None, good[8])] + [(9000 + k, good[0]) for k in range(300)]


def test_whitened_vectors(spark, rows):
    found = whitening.whitened(table(spark, rows).repartition(7), components=3).collect()
    kept = [(i, steps(v)) for i, v in rows if v and len(v) == 5 and None not in v and np.isfinite(v).all()]
    fitted = np.array(sorted({tuple(x) for _, x in kept}), object)
    n, total = len(fitted), fitted.sum(0)
    centred = ((fitted * n - total) / n).astype(float)
    values, components = np.linalg.eigh(centred.T @ centred / n)
    assert Counter((r["vec_id"], r["component"]) for r in found) == Counter((i, c) for i, _ in kept for c in (1, 2, 3))
    assert {r["n"] for r in found} == {n}
    by_id = {i: np.array(x, object) * n - total for i, x in kept}
    signs: dict[int, set] = {}
    for r in found:
        distance, c = by_id[r["vec_id"]], r["component"]
        assert r["deviation"] == sum(distance**2)
        want = (distance / n).astype(float) @ components[:, -c] / np.sqrt(values[-c])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-9)
        if abs(want) > 1e-6:
            signs.setdefault(c, set()).add(r["whitened"] * want > 0)
        assert r["explained"] == pytest.approx(values[-c] / values.sum())
        assert r["identity_error"] < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_vectors_without_variance(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [(1, None), (2, [])])).count() == 0
    one = whitening.whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in one] == [(1, 0, None, None, None)] * 4
    flat = whitening.whitened(table(spark, [(k, [float(k), 5.0]) for k in range(4)])).orderBy("vec_id", "component").collect()
    assert [r["whitened"] is None for r in flat] == [False, True] * 4


def test_very_large_entries(spark):
    found = whitening.whitened(table(spark, [(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 0.5])])).collect()
    assert {r["deviation"] for r in found if r["vec_id"] != 3} == {None}
    assert len(found) == 6


def test_products_of_columns():
    x = np.random.default_rng(3).integers(0, 1 << 40, (130, 4))
    exact = x.astype(object)
    assert (whitening.products(x) == exact.T @ exact).all()


def test_ways_of_dealing_rows_change_nothing(spark, rows):
    one, other = (whitening.whitened(table(spark, rows).repartition(k)).agg(F.sum("deviation"), F.sum(F.abs("whitened"))).first() for k in (1, 9))
    assert one[0] == other[0] and one[1] == pytest.approx(other[1])
