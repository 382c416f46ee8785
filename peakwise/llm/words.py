"""Words of a text and hashes of word runs, for use inside tasks.

A word is a maximal run of characters other than the six ASCII white-space
characters. Hashes have 64 bits and depend on nothing but the bytes, so every
executor computes the same ones.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN = 0x9E3779B97F4A7C15


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words as UTF-8; ``lower`` folds A-Z only."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += hashes[i:i + n] * np.uint64(pow(_GOLDEN, i + 1, 2**64))
    return scatter(total)


def scatter(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(_GOLDEN)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` lower-cased words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes = hash_words(split_words(text, lower=True))
    return np.unique(hash_windows(hashes, min(size, len(hashes)) or 1))
