"""Sets of word shingles as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Elements of a set that meet the hash functions at once, which bounds memory.
BLOCK = 1 << 12


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a finaliser with odd multipliers)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text's words, which are lower-cased within A to Z.

    A text of fewer words has its whole sequence as one shingle; without words the set is empty.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = parts.flatten().dictionary_encode()
    words = coded.dictionary.to_pandas().to_numpy(object)
    hashes = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    codes = coded.indices.to_numpy()
    real, line = (words != "")[codes] if len(words) else np.zeros(0, bool), hashes[codes]
    bounds = parts.offsets.to_numpy()
    for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0], strict=True):
        row = line[a:b][real[a:b]]
        n = max(len(row) - SHINGLE_WORDS + 1, min(len(row), 1))
        found = np.zeros(n, np.uint64)
        for k in range(min(SHINGLE_WORDS, len(row))):
            found = mixed(found + row[k : k + n] + np.uint64(k + 1))
        yield np.unique(found)


def multipliers(n: int) -> np.ndarray:
    """Odd multipliers of n hash functions, the same ones on each run."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least 32-bit hash of the set under each hash function."""
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), BLOCK):
        h = (factors[:, None] * shingles[None, at : at + BLOCK]) >> np.uint64(32)
        least = np.minimum(least, h.min(1).astype(np.uint32))
    return least
