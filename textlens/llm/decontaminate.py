"""Benchmark passages in documents, found with a suffix automaton of the benchmark's items.

The automaton holds every word sequence of every item. A document's words run through it while it tracks
how long the longest match that ends here is; wherever that reaches the window, the words belong to a
passage of the benchmark. Stretches whose neighbouring words never stand together in any item can't match
and are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.tables import byte_texts, documents, written

#: Consecutive words that count as a passage.
WINDOW = 10
#: Most words of items in one automaton; more items go to further ones, one pass over the documents each.
BLOCK_WORDS = 1_000_000
#: Digits, letters and bytes of other scripts make words, lower-cased within A to Z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
PAIR_BITS = 22


@dataclass
class Automaton:
    """Suffix automaton of several word sequences. State 0 is the empty sequence."""

    window: int = WINDOW
    words: dict[bytes, int] = field(default_factory=dict)
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: list[set[str]] = field(default_factory=lambda: [set()])
    #: End states of items shorter than the window, which count only as a whole.
    short: dict[int, set[str]] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(1 << PAIR_BITS, bool))
    least: int = WINDOW

    def _state(self, length: int, link: int, copied: int | None = None) -> int:
        self.next.append(dict(self.next[copied]) if copied is not None else {})
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """The state for the sequences that reach ``to`` from ``at`` and its suffixes, apart from longer ones."""
        if self.length[to] == self.length[at] + 1:
            return to
        clone = self._state(self.length[at] + 1, self.link[to], copied=to)
        self.link[to] = clone
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, at = self._state(self.length[last] + 1, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word, self.next[at][word])
        return new

    def add(self, item_id: str | None, text: bytes) -> int:
        """Add an item; gives its number of words. An item without words matches nothing."""
        ids = [self.words.setdefault(w, len(self.words) + 1) for w in text.translate(FOLD).split()]
        names, last = {item_id} - {None}, 0
        for w in ids:
            last = self._extend(last, w)
            self.items[last] |= names
        if 0 < len(ids) < self.window:
            self.short.setdefault(last, set()).update(names)
        if ids:
            self.least = min(self.least, self.window, len(ids))
            self.pairs[self.pair(np.array(ids[:-1], np.int64), np.array(ids[1:], np.int64))] = True
        return len(ids)

    @staticmethod
    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 0x9E3779B1 + b) & ((1 << PAIR_BITS) - 1)

    def finish(self) -> Automaton:
        """Give every sequence of a window's length the items that it occurs in."""
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[s]] >= self.window:
                self.items[self.link[s]] |= self.items[s]
        return self

    def stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of known words that are long enough and whose neighbours stand together in some item."""
        together = (ids[:-1] > 0) & (ids[1:] > 0) & self.pairs[self.pair(ids[:-1], ids[1:])]
        edges = np.flatnonzero(np.concatenate([[True], ~together, [True]]))
        for k in np.flatnonzero(np.diff(edges) >= self.least):
            if ids[edges[k]]:
                yield int(edges[k]), int(edges[k + 1])

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of words inside occurring windows, and the items that these are from."""
        if not words or len(self.words) == 0:
            return [], set()
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        for start, end in self.stretches(ids):
            state = size = 0
            for k, w in enumerate(ids[start:end].tolist(), start + 1):
                while state and w not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
                if w in self.next[state]:
                    state, size = self.next[state][w], size + 1
                hit, at = 0, state
                if size >= self.window:
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    found |= self.items[at]
                    hit = self.window
                at = state if self.short else 0
                while at > 0:
                    if at in self.short and self.length[at] <= size:
                        found |= self.short[at]
                        hit = max(hit, self.length[at])
                    at = self.link[at]
                if hit:
                    spans.append((k - hit, k))
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = out[-1][0], max(e, out[-1][1])
        else:
            out.append((s, e))
    return out


def automata(items: DataFrame, window: int = WINDOW) -> Iterator[Automaton]:
    """Automata over all items, each of about BLOCK_WORDS words at most."""
    now, n = Automaton(window), 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        n += now.add(row["item_id"], (row["text"] or "").encode())
        if n >= BLOCK_WORDS:
            yield now.finish()
            now, n = Automaton(window), 0
    yield now.finish()


def passes(df: DataFrame, items: DataFrame, window: int, step: Callable[[Automaton, pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Apply a step that keeps the columns for each automaton in turn."""
    for k, automaton in enumerate(automata(items, window)):
        shared = df.sparkSession.sparkContext.broadcast(automaton)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield step(shared.value, b)

        df = (written(df, "decontaminate") if k else df).mapInArrow(run, df.schema)
    return df


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of the documents: ``n_words``, ``spans`` of words inside benchmark passages, ``item_ids``.

    A passage is ``window`` consecutive words of an item, or a whole shorter item. Null and empty texts have
    no words, and an empty benchmark finds nothing. Repeated rows and null document ids come back as they
    are. An item without an id marks passages but isn't listed.
    """
    empty = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("item_ids"),
    )

    def step(automaton: Automaton, b: pa.RecordBatch) -> pa.RecordBatch:
        n_words, spans, names = [], [], []
        for text, before, known in zip(byte_texts(b.column(1)), b.column(3).to_pylist(), b.column(4).to_pylist(), strict=True):
            words = text.translate(FOLD).split()
            hit, found = automaton.match(words)
            n_words.append(len(words))
            spans.append([{"start": s, "end": e} for s, e in merged(hit + [(x["start"], x["end"]) for x in before])])
            names.append(sorted(found.union(known)))
        made = [pa.array(x, b.schema.field(k).type) for k, x in enumerate((n_words, spans, names), 2)]
        return pa.RecordBatch.from_arrays([b.column(0), b.column(1), *made], schema=b.schema)

    return passes(empty, items, window, step).drop("text")


def without_passages(text: bytes, spans: list[tuple[int, int]], most: float) -> bytes | None:
    """The text without these ranges of words; None if they make up more than that share of its words."""
    places = [m.span() for m in WORD.finditer(text.translate(FOLD))]
    if sum(e - s for s, e in spans) > most * len(places):
        return None
    kept, at = [], 0
    for s, e in spans:
        kept.append(text[at : places[s][0]])
        at = places[e - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """The documents without benchmark passages; those with more than the share ``most`` of them go.

    All columns stay; ``text`` loses the passages, and ``n_chars``, if there, counts what is left. Rows
    without a passage are unchanged, nulls included. The passages of all items are found before any is cut,
    so the result doesn't depend on how items are dealt to automata.
    """
    at = docs.columns.index("text")
    marks = max(docs.columns, key=len) + "_spans"  # longer than any column's name, so it's new

    def mark(automaton: Automaton, b: pa.RecordBatch) -> pa.RecordBatch:
        spans = []
        for text, before in zip(byte_texts(b.column(at)), b.column(marks).to_pylist(), strict=True):
            hit, _ = automaton.match((text or b"").translate(FOLD).split())
            spans.append([{"start": s, "end": e} for s, e in merged(hit + [(x["start"], x["end"]) for x in before])])
        k = b.schema.get_field_index(marks)
        return b.set_column(k, b.schema.field(k), pa.array(spans, b.schema.field(k).type))

    def cut(b: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[(x["start"], x["end"]) for x in found] for found in b.column(marks).to_pylist()]
        b = b.drop_columns([marks])
        left = [without_passages(x, s, most) if s else x for x, s in zip(byte_texts(b.column(at)), spans, strict=True)]
        gone = pc.and_(pa.array([x is None for x in left], pa.bool_()), b.column(at).is_valid())
        changed = b.set_column(at, b.schema.field(at), pa.array(left, pa.large_binary()).cast(b.schema.field(at).type))
        if "n_chars" in b.schema.names:
            k = b.schema.get_field_index("n_chars")
            same = pa.array([not s for s in spans], pa.bool_())
            n = pc.if_else(same, b.column(k), pc.utf8_length(changed.column(at)).cast(b.schema.field(k).type))
            changed = changed.set_column(k, b.schema.field(k), n)
        return changed.filter(pc.invert(gone))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(cut, batches)

    marked = docs.withColumn(marks, F.expr("cast(array() as array<struct<start: long, end: long>>)"))
    return passes(marked, items, window, mark).mapInArrow(run, docs.schema)


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie inside passages of the benchmark, and of which items."""
    found = contamination(documents(spark, folder), benchmark(spark, folder))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
