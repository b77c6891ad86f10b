"""Where the spellings of sorted words part.

Written in bits, words form a binary tree.  While all words of a branch go on alike, the
next bit is certain; only at a fork has it to be predicted.  As a fork has two sides, there
is exactly one between any two neighbours in sorted order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Forks(NamedTuple):
    """Forks between words, which are given by their places in sorted order.

    Words ``first`` to ``before`` go on with a 0 after ``depth`` equal bits, those up to
    ``last`` with a 1.
    """

    before: np.ndarray
    first: np.ndarray
    last: np.ndarray
    depth: np.ndarray

    def sums(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sums of the words' ``values`` on both sides of each fork."""
        total = np.concatenate([[0], values.cumsum()])
        middle = total[self.before + 1]
        return middle - total[self.first], total[self.last + 1] - middle

    def along(self, zero: np.ndarray, one: np.ndarray, words: int) -> np.ndarray:
        """For each word, the sum of what its side costs at the forks on its way."""
        change = np.bincount(self.first, zero, words + 1) - np.bincount(self.last + 1, one, words + 1)
        return (change + np.bincount(self.before + 1, one - zero, words + 1)).cumsum()[:words]


def forks(words: Sequence[bytes], shared: int = 0) -> Forks:
    """The forks after at least ``shared`` equal bits.

    Words are distinct, and none is the beginning of another.  Those that share so many
    bits stand together and are sorted.
    """
    depth, first, last, unfinished = [], [], [], []
    for i, (word, following) in enumerate(pairwise(words)):
        size = min(len(word), len(following))
        unequal = int.from_bytes(word[:size]) ^ int.from_bytes(following[:size])
        depth.append(8 * size - unequal.bit_length())
        while unfinished and depth[unfinished[-1]] > depth[i]:
            last[unfinished.pop()] = i
        first.append(unfinished[-1] + 1 if unfinished else 0)
        last.append(len(words) - 1)
        unfinished.append(i)
    found = np.array([range(len(depth)), first, last, depth], np.int64)
    return Forks(*found[:, found[3] >= shared])
