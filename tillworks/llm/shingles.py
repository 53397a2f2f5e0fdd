"""Word shingling and MinHash signatures."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SIGNATURE_SIZE = 128

_SHINGLE_BATCH_SIZE = 1024


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_MULTIPLIERS = (
    splitmix64(np.arange(SIGNATURE_SIZE, dtype=np.uint64)).astype(np.uint32)[:, None]
    | 1
)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct `width`-word shingles in a UTF-8 text.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words gives one
    shingle, and a text with no words gives none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = splitmix64(shingles) + hashes[offset : offset + len(shingles)]
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Return one 16-bit MinHash value per permutation. Two sets' match rate estimates their Jaccard similarity."""
    minima = np.full(SIGNATURE_SIZE, np.iinfo(np.uint32).max, np.uint32)
    values = shingles.astype(np.uint32) | 1
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (_MULTIPLIERS * values[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=minima,
        )
    return (minima >> 1).astype(np.uint16)
