"""Encoding texts piece by piece, each distinct piece once.

Words repeat far more often than texts do. A text is therefore cut at boundaries that no token of the
vocabulary can cross, every piece not met before is encoded in batches of bounded size, and the text's
result is put together from its pieces. This gives what encoding the whole text gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Most bytes of text in one call of the library, and most pieces that a worker remembers.
BATCH_BYTES = 1 << 18
MAX_PIECES = 1_500_000
#: Marks that always end the token of a letter before them and start a token of their own.
END_MARKS = ".,!?;:#$|"


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The vocabulary, loaded once in each worker process."""
    return Tokenizer.from_file(path)


def balanced(texts: Iterable[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Batches of about the same number of characters; a longer text stands alone."""
    batch, size = [], 0
    for t in texts:
        if batch and size + len(t) > most:
            yield batch
            batch, size = [], 0
        batch.append(t)
        size += len(t)
    if batch:
        yield batch


class Pieces(dict):
    """What each piece encodes to: ``encode`` gives it for a batch of pieces, ``marks`` for the end marks of one."""

    def __init__(self, encode: Callable[[list[str]], Iterable], marks: Callable[[str], object]) -> None:
        self.encode, self.marks = encode, lru_cache(maxsize=10_000)(marks)

    def values_of(self, pieces: list[str]) -> list:
        """The value of each piece. New ones are encoded; end marks after a letter are looked up apart."""
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > MAX_PIECES:
            self.clear()
            new = pieces
        parts = {}
        for p in new:
            stem = p.rstrip(END_MARKS)
            if stem and len(stem) < len(p) and stem[-1].lower().isalpha():
                parts[p] = stem, p[len(stem):]
        stems = {s for s, _ in parts.values()}.union(p for p in new if p not in parts)
        for batch in balanced(s for s in stems if s not in self):
            self.update(zip(batch, self.encode(batch), strict=True))
        for p, (stem, marks) in parts.items():
            self[p] = self[stem] + self.marks(marks)
        return list(map(self.__getitem__, pieces))


def cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut at every space: the distinct pieces, each piece's number among them, each text's bounds."""
    parts = pc.split_pattern(texts, " ")
    coded = parts.flatten().dictionary_encode()
    bounds = parts.offsets.to_numpy()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), bounds - bounds[0]
