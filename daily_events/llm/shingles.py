"""Shingle sets and circulant MinHash signatures of texts, in numpy.

The helpers work on one text at a time inside Spark tasks.  A text's words are
its runs of non-blank characters with A-Z lower-cased; its set holds every
distinct run of ``WIDTH`` words, or all its words as one shingle when it has
fewer.  Shingles are 64-bit hashes.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd

WIDTH = 5
#: Size of the universe that both permutations of the signatures act on.
UNIVERSE = 1 << 20
#: Shingles signed at once, which bounds memory for texts of any length.
BLOCK = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    v = values.copy()
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; empty without words."""
    # bytes.lower() changes A-Z only and bytes.split() cuts at \x20 and \x09-\x0D.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    span = min(width, len(words))
    rolled = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        rolled = (rolled + hashed[k : len(words) - span + 1 + k]) * _MIX ^ _STEP
    return np.unique(mixed(rolled))


@cache
def _second_permutation(coordinates: int) -> np.ndarray:
    """A permutation of the universe, repeated at its end so that shifts wrap."""
    order = np.random.default_rng(20).permutation(UNIVERSE).astype(np.uint32)
    return np.concatenate([order, order[:coordinates]])


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of a non-empty set.

    The first permutation (a mixing of the hash) scatters the shingles over the
    universe.  Coordinate k is the least value that the second permutation,
    shifted circularly by k, gives any of them; the shifted values of one shingle
    lie next to each other in memory.
    """
    windows = np.lib.stride_tricks.sliding_window_view(_second_permutation(coordinates), coordinates)
    places = (shingles >> np.uint64(44)).astype(np.int64)
    least = np.full(coordinates, UNIVERSE, np.uint32)
    for start in range(0, len(places), BLOCK):
        np.minimum(least, windows[places[start : start + BLOCK]].min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates, different between bands."""
    bands = least.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * _MIX
    for k in range(rows):
        keys = mixed(keys * _STEP + bands[:, k])
    return keys.view(np.int64)
