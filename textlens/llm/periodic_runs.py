"""Stretches of a text that repeat the same words over and over, such as loops of a generator or copied tables.

A run is a stretch of consecutive words with smallest period q, at least three periods and LEAST words long, that no
neighbouring word extends. For each octave of periods a text is covered by overlapping tiles, whose size is a few
periods, so the work for a text of n words is n times the number of octaves and no period is left out. A tile is
solved by itself: the Z-function from its boundary tells how far the words agree with those q further on. A run longer
than a tile leaves fragments in several tiles. These are shuffled by text and period and put together again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.shingles import mixed
from textlens.llm.tables import slices, written

LEAST, PERIODS = 24, 3
#: Two periods that fit a tile's boundary agree in at least this many words, as LEAST holds three of up to this length.
SCREEN = LEAST // PERIODS
#: Bytes of text whose tiles are ruled out together. Their words take some ten numbers each meanwhile.
TILED_BYTES = 8 << 20
FRAGMENT = "period long, start long, stop long"


def z_function(line: list[int]) -> np.ndarray:
    """For each place, how many values from there on agree with those from the first one on."""
    n = len(line)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and line[k] == line[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return np.array(z)


def boundaries(line: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """(boundary, least period, tile step) of tiles that can hold two periods right behind their boundary.

    The periods of an octave lie from its step to twice the step; the first octave has all shorter ones too.
    Other tiles are ruled out together, as no SCREEN words of the octave's distances agree with those at the boundary.
    """
    n = len(line) - SCREEN + 1
    grams = np.zeros(max(n, 0), np.uint64)
    for k in range(SCREEN if n > 0 else 0):
        grams = mixed(grams + line[k : k + n].astype(np.uint64) + np.uint64(k + 1))
    step = SCREEN
    while PERIODS * step <= max(longest, LEAST) and n > 0:
        least = 1 if step == SCREEN else step
        blocks = np.zeros((-(-n // step) + 2, step), np.uint64)
        blocks.ravel()[:n] = grams
        first = blocks[:-2, :1]
        alike = (blocks[1:-1] == first).any(1)
        if least == 1:
            alike |= (blocks[:-2, 1:] == first).any(1)
        for tile in np.flatnonzero(alike).tolist():
            yield tile * step, least, step
        step *= 2


def fragments(line: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, stop) of the periodic stretches around each tile's boundary, cut at the tile's ends.

    ``line`` has one number per word, and a number of its own between two texts; no text has more than ``longest``
    words. Every run leaves fragments that cover it and overlap by a period or more.
    """
    for boundary, least, step in boundaries(line, longest):
        low, high = max(boundary - step, 0), boundary + 5 * step
        z = z_function(line[boundary:high].tolist())
        places = np.arange(len(z))
        reach = np.maximum.accumulate(np.concatenate([[0], (places + z)[1:]]))
        shorter = np.concatenate([[0], reach[:-1]])
        # Two periods from the boundary on; a shorter period that reaches as far would be the real one.
        for q in np.flatnonzero((z >= places) & (shorter < 2 * places) & (places >= least) & (places < 2 * step)).tolist():
            behind = line[low:boundary] != line[low + q : boundary + q]
            start = boundary - (int(behind[::-1].argmax()) if behind.any() else boundary - low)
            yield q, start, boundary + q + int(z[q])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All texts' words as numbers, how many each text has, and each one's words with a space between. White space is that of ASCII."""
    parts = pc.ascii_split_whitespace(texts)
    flat, bounds = parts.flatten(), parts.offsets.to_numpy()
    real = pc.not_equal(flat, "")
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    words, bounds = flat.filter(real), kept[bounds - bounds[0]]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ")
    return words.dictionary_encode().indices.to_numpy().astype(np.int64), np.diff(bounds), joined


def solved(docs: DataFrame) -> DataFrame:
    """doc_id, the text's ``key``, its words (null if no tile has a fragment), their digest, and the fragments."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("key", pa.binary()), ("words", pa.string()), ("digest", pa.string())]
        + [("fragments", pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, texts in slices(b, TILED_BYTES):
                codes, sizes, joined = words_of(texts)
                ends = np.cumsum(sizes)
                # Each text is followed by a number that no word has, and that differs from text to text.
                line = np.insert(codes, ends, -1 - np.arange(len(ends)))
                starts = ends - sizes + np.arange(len(ends))
                found: list[list] = [[] for _ in sizes]
                for q, start, stop in fragments(line, int(sizes.max(initial=0))):
                    text = int(np.searchsorted(starts, start, side="right")) - 1
                    found[text].append({"period": q, "start": start - int(starts[text]), "stop": stop - int(starts[text])})
                rows = []
                for i, parts, words in zip(ids.to_pylist(), found, joined.to_pylist(), strict=True):
                    digest = hashlib.sha256(words.encode())
                    key = hashlib.blake2b(f"{i} ".encode() + digest.digest(), digest_size=16).digest()
                    rows.append((i, key, words if parts else None, digest.hexdigest(), parts))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, key binary, words string, digest string, fragments array<struct<{FRAGMENT}>>")


def stitched(found: DataFrame) -> DataFrame:
    """key and its ``runs``: fragments of one period that overlap by a period or more belong together."""
    in_order = Window.partitionBy("key", "period").orderBy("start", "stop")
    each = found.select("key", F.inline("fragments"))
    before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = each.withColumn("opens", F.when(before - F.col("start") >= F.col("period"), 0).otherwise(1))
    whole = opens.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = whole.groupBy("key", "period", "run").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
    long_enough = F.col("length") >= F.greatest(F.lit(LEAST), PERIODS * F.col("period"))
    return runs.where(long_enough).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def kept_words(words: list[str], runs: list[dict]) -> list[str]:
    """The words without those that a run holds after its first period."""
    keep = np.ones(len(words), bool)
    for r in runs:
        keep[r["start"] + r["period"] : r["start"] + r["length"]] = False
    return [w for w, k in zip(words, keep, strict=True) if k]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of the documents its runs and the text that is left when each run keeps one period only.

    doc_id, ``runs`` (array of start, period and length in words, by start and then period) and ``collapsed`` (the kept
    words with one space between them; null if there is no run, as the text stays) with its ``digest``, the SHA-256 of
    the kept words in either case. Null, empty and blank texts have no words and no runs. Rows that share an id are
    told apart by their texts. Columns other than doc_id and text are ignored.
    """
    rows = written(solved(docs), "tiles")
    with_fragments = rows.where(F.size("fragments") > 0)
    runs = stitched(with_fragments.select("key", "fragments"))
    schema = "doc_id long, runs array<struct<start long, period long, length long>>, collapsed string, digest string"

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            left = [None if r is None else " ".join(kept_words(w.split(" "), r)) for w, r in zip(b["words"].to_pylist(), b["runs"].to_pylist(), strict=True)]
            digests = [d if t is None else hashlib.sha256(t.encode()).hexdigest() for t, d in zip(left, b["digest"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["runs"], pa.array(left, pa.string()), pa.array(digests, pa.string())], names=["doc_id", "runs", "collapsed", "digest"])

    joined = with_fragments.select("doc_id", "key", "words", "digest").join(runs, "key", "left").select("doc_id", "words", "digest", "runs")
    none = F.expr("CAST(array() AS array<struct<start: bigint, period: bigint, length: bigint>>)")
    repeated = joined.mapInArrow(collapse, schema).withColumn("runs", F.coalesce("runs", none))
    plain = rows.where(F.size("fragments") == 0).select("doc_id", none.alias("runs"), F.lit(None).cast("string").alias("collapsed"), "digest")
    return repeated.union(plain)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of the documents the number of runs, the one repeated most often, and digests of all runs and of the kept words.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length / period, rounded down) tell of the
    run with the greatest length / period, the first one among equals, and are null without a run.
    """
    found = periodic_runs(docs)
    better = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda a, b: F.when(better(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    told = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(told, 256).alias("runs_sha256"), F.col("digest").alias("collapsed_sha256"),
    )
