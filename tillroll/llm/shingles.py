"""Shingle sets of texts and their MinHash signatures, in numpy."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

WIDTH = 5
# Odd multipliers drawn once from a fixed seed: the first places weigh words in a shingle.
_draws = np.random.default_rng(5)
PLACES = _draws.integers(1, 2**63, WIDTH + 1, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """The distinct 64-bit hashes, sorted, of all runs of five words (ASCII white space
    divides words, A-Z count as a-z). A shorter text is one run; without words it has none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = hash_array(np.array(words, object), categorize=False)
    width = min(WIDTH, len(hashed))
    count = len(hashed) - width + 1
    runs = hashed[:count] * PLACES[0]
    for i in range(1, width):
        runs += hashed[i : i + count] * PLACES[i]
    runs ^= runs >> np.uint64(32)
    runs *= PLACES[WIDTH]
    return np.unique(runs ^ (runs >> np.uint64(29)))


def multipliers(count: int) -> np.ndarray:
    """One hash function for each signature value."""
    return np.random.default_rng(75).integers(1, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(runs: np.ndarray, functions: np.ndarray, block: int = 4096) -> np.ndarray:
    """The smallest value of each function over the set (32 leading bits)."""
    least = np.full(len(functions), 2**64 - 1, np.uint64)
    for first in range(0, len(runs), block):
        np.minimum(least, (runs[first : first + block] * functions[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)
