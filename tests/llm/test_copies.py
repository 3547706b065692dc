"""Exact copies, near copies, repeated strings and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F
from samples import comparable, table, texts, words

from textlens.llm import exact_dedup, near_dedup, substring_dedup


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_filter_misses_no_key():
    for n in (0, 1, 5, 3000):
        keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
        found = exact_dedup.FuseFilter.build(keys)
        assert found.may_hold(keys).all()
        assert found.may_hold(keys + np.uint64(1)).mean() < 0.05 if n > 100 else True


def test_sizes_of_intersections(monkeypatch):
    monkeypatch.setattr(near_dedup, "COLUMNS", 8)
    chance = np.random.default_rng(1)
    sets = [np.unique(chance.integers(0, 60, n)) for n in (0, 1, 30, 50, 80)]
    found = near_dedup.shared_sizes(sets)
    assert all(found[i, k] == len(set(a.tolist()) & set(b.tolist())) for i, a in enumerate(sets) for k, b in enumerate(sets) if i != k)


def test_exact_copies(spark):
    groups: dict[bytes, list] = {}
    for i, t in texts():
        groups.setdefault(lowered(t), []).append(i)
    want = []
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(t).hexdigest()) for i in ids]
    for arrived in (F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False)), F.lit(True), F.lit(False)):
        assert comparable(exact_dedup.exact_duplicates(table(spark), arrived).collect()) == comparable(want)
    assert exact_dedup.exact_duplicates(table(spark, []), F.lit(True)).count() == 0


def near_groups(rows, percent: int) -> list[tuple]:
    sets = []
    for _, t in rows:
        w = lowered(t).split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[k][0] for k, h in enumerate(group) if h == g and rows[k][0] is not None), default=None) for g in group}
    return [(i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def test_near_copies(spark):
    chain = [(100 + k, words(9, 200 - 4 * k)) for k in range(12)]
    rows = texts() + chain
    assert comparable(near_dedup.near_duplicates(table(spark, rows), 85).collect()) == comparable(near_groups(rows, 85))
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_near_copies_in_regions_larger_than_a_block(spark, monkeypatch):
    """A family of many near copies, and texts linked with few of them, all compared in blocks of four."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    base = words(21, 120).split()
    rows = [(k, " ".join(base[: 118 - k % 30] + words(30 + k, k % 30 // 3).split())) for k in range(90)]
    rows += [(200 + k, " ".join(base[20 + k :] + words(300 + k, 4).split())) for k in range(20)]
    assert comparable(near_dedup.near_duplicates(table(spark, rows), 85).collect()) == comparable(near_groups(rows, 85))


def test_any_two_texts_of_different_groups_meet(spark):
    labels = [b"a"] * 1300 + [b"b"] * 700 + [b"%d" % k for k in range(900)]
    members = spark.createDataFrame([(0, 7, b"n%d" % k, label) for k, label in enumerate(labels)] + [(0, 8, b"x", b"a"), (0, 8, b"y", b"a")], "tree int, region long, node binary, label binary")
    parts = {}
    for row in near_dedup.meetings(members).collect():
        parts.setdefault(row["region"], []).append(int(row["node"][1:]))
    met = np.zeros((len(labels), len(labels)), bool)
    for nodes in parts.values():
        met[np.ix_(nodes, nodes)] = True
    groups = np.array(labels)
    assert (met | (groups[:, None] == groups[None])).all() and max(map(len, parts.values())) < 1400


def test_all_pairs_of_a_region_are_compared_in_many_partitions(spark):
    rows = [(0, 7, b"n%03d" % k, np.array([k] + [9] * 127, "<u4").tobytes(), b"n%03d" % k) for k in range(60)]
    found = spark.createDataFrame(rows, "tree int, region long, node binary, signature binary, label binary")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        members = near_dedup.open_nodes(found, 0.9)
        assert members.count() == 60
        sets = members.withColumn("shingles", F.array(*(F.lit(k).cast("long") for k in range(5))))
        assert near_dedup.links_between(sets, 80).count() == 59
    finally:
        spark.conf.set(setting, before)


def test_signatures_rule_out_fewer_pairs_than_the_forest():
    for percent in (80, 85):
        share, n = percent / 100, near_dedup.HASHES
        below = math.ceil(near_dedup.least_agreement(percent) * n)
        ruled_out = sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(below))
        assert ruled_out < (1 - share**near_dedup.DEPTH) ** near_dedup.TREES


def test_one_near_copy_stays_with_all_columns(spark):
    docs = table(spark)
    left = near_dedup.without_near_copies(docs)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert 1 in ids and not {2, 3, 13} & set(ids) and ids.count(4) == 1 and {5, 6, 7, 10, 14} <= set(ids)


def test_repeated_strings(spark):
    rows = [(i, t) for i, t in texts() if i is not None]
    rows = list(dict(rows).items()) + [(50, "ab" * 300), (51, "x" * 99), (52, "x" * 100), (53, "é" * 80)]
    seen, want = set(), []
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2).tolist()
        want.append((i, len(data), [tuple(e) for e in edges], bytes(np.frombuffer(data, np.uint8)[~gone])))
    got = substring_dedup.without_repeats(table(spark, rows)).collect()
    assert comparable((r[0], r[1], [tuple(s) for s in r[2]], bytes(r[3])) for r in got) == comparable(want)
    assert substring_dedup.without_repeats(table(spark)).count() == len(texts())
    assert substring_dedup.without_repeats(table(spark, [])).count() == 0


def edits(a: str, b: str) -> int:
    """The edit distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]
