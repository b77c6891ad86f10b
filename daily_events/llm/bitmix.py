"""Predict bits by mixing several context statistics in the logistic domain."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

import numpy as np

#: Places of the refinement curve, over log odds from -RANGE to RANGE.
STEPS, RANGE = 33, 8.0
#: Learning rates of the weights and of the curves, for the mean error in a batch.
WEIGHT_RATE, CURVE_RATE = 0.3, 1.0
BATCH = 16_384


def log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


class BitMixer:
    """Mixes one prediction per context into the probability that a bit is 1.

    ``counts`` has, for each context table, how often each slot was followed by 0 and by
    1.  A gate, a small number known before the bit, chooses the weights of the mix and
    the curve that corrects its result.  Weights and curves are learned online, from each
    batch of bits after it has been predicted.  The bits learned from are those that were
    counted, so each is predicted as if its own count were missing.

    Callers can pass ``given`` further predictions with each bit, as log odds.  The mix then
    starts from these alone, and learns how far the contexts help.
    """

    def __init__(self, counts: np.ndarray, gates: int, given: int = 0):
        self.inputs = self._odds(counts)
        #: For each slot, the prediction without one 0 and without one 1.
        self.others = np.stack([self._odds(np.maximum(counts - own, 0)) for own in np.eye(2, dtype=np.int64)], axis=-1)
        first = [0.0] * len(counts) + [1.0 / given] * given if given else [1.0 / len(counts)] * len(counts)
        self.weights = np.tile(first, (gates, 1))
        self.curves = np.tile(np.linspace(-RANGE, RANGE, STEPS), (gates, 1))
        #: How many bits are behind each gate's weights and each place of its curve.
        self.weighed, self.bent = np.zeros(gates), np.zeros(self.curves.shape)

    @staticmethod
    def _odds(counts: np.ndarray) -> np.ndarray:
        return log_odds((counts[..., 1] + 0.2) / (counts.sum(axis=-1) + 0.4)).astype(np.float32)

    def state(self) -> tuple[np.ndarray, np.ndarray]:
        """All weights and curve places in a row, and the number of bits behind each."""
        behind = np.repeat(self.weighed, self.weights.shape[1])
        return np.concatenate([self.weights.ravel(), self.curves.ravel()]), np.concatenate([behind, self.bent.ravel()])

    def settled_on(self, values: np.ndarray) -> BitMixer:
        """A mixer of the same contexts with the weights and curves in ``values``, for predictions only."""
        mixer = copy(self)
        mixer.others = None
        mixer.weights = values[: self.weights.size].reshape(self.weights.shape)
        mixer.curves = values[self.weights.size :].reshape(self.curves.shape)
        return mixer

    def _mixed(self, tables: np.ndarray, slots: np.ndarray, gate: np.ndarray, given: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.stack([*(table.take(s) for table, s in zip(tables, slots, strict=True)), *given])
        total = np.zeros(len(gate))
        for k, row in enumerate(inputs):
            total += row * self.weights[:, k].take(gate)
        return inputs, total.clip(-RANGE + 1e-6, RANGE - 1e-6)

    def _refined(self, total: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = (total + RANGE) * ((STEPS - 1) / (2 * RANGE))
        low = place.astype(np.int64)
        at, part = gate * STEPS + low, place - low
        flat = self.curves.ravel()
        return flat.take(at) * (1 - part) + flat.take(at + 1) * part, at, part

    def learn(
        self, slots: np.ndarray, gate: np.ndarray, bits: np.ndarray, given: Sequence[np.ndarray] = (), times: np.ndarray | None = None
    ) -> None:
        """Learn from ``bits``, each of which counts once or as many ``times`` as stated."""
        times = np.ones(len(bits)) if times is None else times
        for start in range(0, len(bits), BATCH):
            part = slice(start, start + BATCH)
            g, b, n = gate[part], bits[part], times[part]
            inputs, total = self._mixed(self.others, slots[:, part] * 2 + b, g, [row[part] for row in given])
            wrong = n * (b - 1 / (1 + np.exp(-total)))
            seen = np.bincount(g, n, len(self.weights))
            self.weighed += seen
            for k, row in enumerate(inputs):
                self.weights[:, k] += WEIGHT_RATE * np.bincount(g, wrong * row, len(self.weights)) / (seen + 1)
            refined, at, share = self._refined(total, g)
            wrong = b - 1 / (1 + np.exp(-refined))
            size = self.curves.size
            low, high = n * (1 - share), n * share
            step = np.bincount(at, wrong * low, size) + np.bincount(at + 1, wrong * high, size)
            weight = np.bincount(at, low, size) + np.bincount(at + 1, high, size)
            self.bent += weight.reshape(self.bent.shape)
            self.curves += (CURVE_RATE * step / (weight + 50)).reshape(self.curves.shape)

    def cost(self, slots: np.ndarray, gate: np.ndarray, bits: np.ndarray, given: Sequence[np.ndarray] = ()) -> np.ndarray:
        """log10 of the probability given to each bit."""
        refined, _, _ = self._refined(self._mixed(self.inputs, slots, gate, given)[1], gate)
        return np.logaddexp(0, np.where(bits == 1, -refined, refined)) * (-1 / np.log(10))


def counted(slots: np.ndarray, bits: np.ndarray, size: int) -> np.ndarray:
    """How often each slot of each context table was followed by 0 and by 1."""
    return np.stack([np.bincount(s * 2 + bits, minlength=2 * size).reshape(size, 2) for s in slots])
