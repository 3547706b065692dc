"""Small tables made up for the tests, with the odd rows that every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, digest string"


def words(seed: int, n: int, stems: int = 300) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(stems)}" for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, near copies, repeated rows, nulls, empty, blank, short and long ones."""
    base, other = words(1, 120), words(2, 90)
    near = base.replace(base.split()[60], "changed", 1)
    return [
        (1, base), (2, base.upper()), (3, near), (4, other), (4, other), (5, None), (6, ""), (7, " \n\t "), (8, "one"), (9, "one two"),
        (10, words(3, 30_000)), (11, base + "\n" + other), (12, "é ü 漢字 ß İ"), (None, words(4, 20)), (None, None), (13, "one"), (14, "##  !!"),
    ]


def table(spark, rows=None):
    """Documents with further columns, whose names operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None if i == 1 else "en", None, None if t is None else len(t), "x", None) for i, t in rows], SCHEMA)


def comparable(rows) -> list[str]:
    return sorted(map(repr, map(tuple, rows)))
