"""Periodic runs against a search of all periods at all places."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from functools import cache

import numpy as np
import pytest
from samples import comparable, table, texts, words

from textlens.llm import periodic_runs


def all_runs(line: list[str]) -> list[tuple[int, int, int]]:
    """start, period and length of every run: the longest stretches for each period, with the least period of each."""
    least: dict[tuple[int, int], int] = {}
    codes = np.unique(line, return_inverse=True)[1] if line else np.zeros(0, int)
    for q in range(1, len(line) // 3 + 1):
        unlike = np.flatnonzero(codes[q:] != codes[:-q])
        starts, ends = np.append(0, unlike + 1), np.append(unlike, len(line) - q) + q
        for k in np.flatnonzero(ends - starts >= max(24, 3 * q)):
            least.setdefault((int(starts[k]), int(ends[k])), q)
    return sorted((a, q, b - a) for (a, b), q in least.items())


def looping(seed: int) -> str:
    """A text made up of loops: of single words, of loops themselves, nearly touching ones and ones cut short."""
    chance = random.Random(seed)
    out: list[str] = []
    while len(out) < 40 * seed:
        part = [f"w{chance.randrange(chance.choice((2, 50)))}" for _ in range(chance.choice((1, 2, 7, 8, 9, 15, 16, 17, 40)))]
        whole = part * chance.choice((1, 2, 3, 4, 30 // len(part) + 1))
        out += whole[: len(whole) - chance.randrange(len(part))] if chance.random() < 0.5 else whole * chance.choice((1, 3))
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    odd = [(50, "a " * 23), (51, "a " * 24), (52, " a\n" * 2000), (53, "a b " * 12 + "a"), (54, "é è x " * 9), (52, "b " * 30), (52, "b " * 30), (None, "c " * 30)]
    return texts() + odd + [(100 + k, looping(k)) for k in range(30)] + [(200, words(5, 100) + " " + (words(6, 700) + " ") * 4)]


@cache
def expected(text: str | None):
    line = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    runs = all_runs(line)
    dropped = {i for a, q, n in runs for i in range(a + q, a + n)}
    return runs, " ".join(w for i, w in enumerate(line) if i not in dropped)


def test_runs_and_what_is_kept(spark, rows):
    found = periodic_runs.periodic_runs(table(spark, rows).repartition(5)).collect()
    want = []
    for i, t in rows:
        runs, kept = expected(t)
        want.append((i, runs, kept if runs else None, hashlib.sha256(kept.encode()).hexdigest()))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"], r["digest"]) for r in found]
    assert comparable(got) == comparable(want)
    assert sum(len(runs) for _, runs, *_ in want) > 60


def test_report(spark, rows):
    want = []
    for i, t in rows:
        runs, kept = expected(t)
        best = max(runs, key=lambda r: (Fraction(r[2], r[1]), -r[0], -r[1]), default=None)
        told = "".join(f"{a},{n},{q}\n" for a, q, n in runs)
        top = (best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4
        want.append((i, len(runs), *top, *(hashlib.sha256(x.encode()).hexdigest() for x in (told, kept))))
    assert comparable(periodic_runs.run_report(table(spark, rows)).collect()) == comparable(want)
    assert periodic_runs.run_report(table(spark, [])).count() == 0


def test_z_function():
    line = [1, 1, 2, 1, 1, 2, 1, 1]
    assert periodic_runs.z_function(line).tolist() == [0, 1, 0, 5, 1, 0, 2, 1]
