"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords, and a linear softmax on that average gives
a probability for each language. Embeddings and softmax are trained together by stochastic gradient
descent. A temperature, fitted on documents that training left out, makes the probabilities match how often
they are right, so that a text can be rejected for a low one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.tables import byte_texts, documents, remainder, slices

#: Subwords are runs of so many bytes within a word; the space around a word counts as a byte of it.
SUBWORD_BYTES = (2, 3, 4)
BUCKETS, WIDTH = 1 << 16, 16
#: Most documents that training takes; each gives its subword counts, so at most BUCKETS numbers.
SAMPLE_DOCUMENTS = 2_000
EPOCHS, RATE = 8, 2.0
#: Every so many documents of the sample set the temperature instead of the embeddings.
CALIBRATE_EVERY = 5
UNDETERMINED = "und"
#: A text is looked at in parts of so many bytes, which bounds memory and changes no result.
PART_BYTES = 1 << 20

#: For each byte: lower-case letters and bytes of other scripts stay, anything else is a space.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords of a whole text, part by part."""
    longest = max(SUBWORD_BYTES)
    data = np.frombuffer(b" " + text + b" " * longest, np.uint8)
    for at in range(0, len(text) + 1, PART_BYTES):
        codes = FOLD[data[at : at + PART_BYTES + longest - 1]]
        n = len(codes) - longest + 1
        gram, inside = codes[:n].copy(), np.ones(n, bool)
        for k in range(1, longest):
            if k > 1:
                inside &= codes[k - 1 : n + k - 1] != 32
            gram = gram * np.uint32(0x01000193) ^ codes[k : n + k]
            if k + 1 in SUBWORD_BYTES:
                full = gram[inside & ((codes[:n] != 32) | (codes[k : n + k] != 32))]
                yield (full * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    #: What each subword adds to each language's score, averaged over the text.
    scores: np.ndarray
    temperature: float

    def probabilities(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for found in subwords(text):
            total += np.ones(len(found), np.float32) @ self.scores.take(found, axis=0)
            n += len(found)
        return softmax(total / max(n, 1) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit to documents given as (bucket numbers, their counts, number of the language)."""
    random = np.random.default_rng(seed)
    embed = random.normal(0, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    weight = np.zeros((WIDTH, len(languages)), np.float32)
    shares = [(b, (c / c.sum()).astype(np.float32), y) for b, c, y in samples if len(b)]
    held = shares[::CALIBRATE_EVERY]
    fitted = [s for k, s in enumerate(shares) if k % CALIBRATE_EVERY] or held
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for k in random.permutation(len(fitted)):
            buckets, share, y = fitted[k]
            mean = share @ embed[buckets]
            error = softmax(mean @ weight)
            error[y] -= 1
            step = weight @ error
            weight -= rate * np.outer(mean, error)
            embed[buckets] -= (rate * len(buckets)) ** np.float32(0.5) * np.outer(share, step)
    scores = embed @ weight
    logits = np.array([share @ scores[b] for b, share, _ in held]).reshape(-1, len(languages))
    truth = np.array([y for *_, y in held], int)
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).sum()
    return LanguageModel(languages, scores, min(np.geomspace(0.25, 20, 60), key=loss))


def fit(docs: DataFrame, learn) -> LanguageModel:
    """Train on labelled documents that the condition ``learn`` admits, at most about SAMPLE_DOCUMENTS.

    The sample is taken by a hash of the id, so it is the same on each run. Rows without a language are
    not used. Raises ValueError if no labelled document has text.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull()).select(F.col("lang").cast("string"), "text", F.xxhash64("doc_id", "lang").alias("pick"))
    rows = labelled.groupBy("lang").count().collect()
    languages, total = sorted(r["lang"] for r in rows), sum(r["count"] for r in rows)
    share = min(1.0, SAMPLE_DOCUMENTS / max(total, 1))
    schema = pa.schema([("lang", pa.string()), ("pick", pa.int64()), ("buckets", pa.binary()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept = []
            for text in byte_texts(pc.fill_null(b.column(1), "")):
                counts = sum((np.bincount(f, minlength=BUCKETS) for f in subwords(text)), np.zeros(BUCKETS, int))
                at = np.flatnonzero(counts)
                kept.append((at.astype(np.uint16).tobytes(), counts[at].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), *(pa.array([k[i] for k in kept], pa.binary()) for i in (0, 1))], schema=schema)

    picked = labelled.where(F.pmod("pick", F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    bags = picked.mapInArrow(run, "lang string, pick long, buckets binary, counts binary").collect()
    bags.sort(key=lambda r: (r["pick"], r["lang"]))
    samples = [(np.frombuffer(r["buckets"], np.uint16).astype(int), np.frombuffer(r["counts"], np.uint32), languages.index(r["lang"])) for r in bags]
    if not any(len(b) for b, *_ in samples):
        raise ValueError("no labelled document with text to learn from")
    return train(samples, languages)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def judged(model: LanguageModel, texts: pa.Array) -> tuple[list[str], list[float]]:
    """Language and probability of each text; undetermined with 0 where there is no letter."""
    languages, scores = [], []
    for text in byte_texts(texts):
        p = model.probabilities(text) if has_letter(text) else np.zeros(1)
        languages.append(model.languages[int(p.argmax())] if p.any() else UNDETERMINED)
        scores.append(float(p.max()))
    return languages, scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, ``lang_pred`` and its calibrated probability ``score`` for every row's whole text.

    A text that is null, empty or has no letter is ``und`` with score 0. Repeated rows and null ids come
    back as they are; only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, texts in slices(b):
                languages, scores = judged(shared.value, texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def recognised(docs: DataFrame, model: LanguageModel, least: float) -> DataFrame:
    """The rows, unchanged, whose text has a letter and a language with at least that probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = [s >= least and s > 0 for s in judged(shared.value, pc.fill_null(b.column(at), ""))[1]]
            yield b.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learnt from two thirds of them."""
    docs = documents(spark, folder)
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    found = identify(docs, fit(docs, ~held_out))
    return found.select("doc_id", F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
