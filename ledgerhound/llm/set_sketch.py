"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element generates an ascending sequence of exponentially spaced points, each assigned to a random
register. A register stores only the truncated logarithm of its smallest point. The sketch of a union is
the register-wise maximum, and the register collision probability approximates the Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Logarithm base and per-register exponential rate, chosen so that two-byte registers cover any cardinality.
LOG_BASE = 1.001
EXPONENTIAL_RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_SPLITMIX64_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class SetSketch:
    """A sketch with ``bands`` LSH bands of ``band_registers`` registers each.

    A similarity is rejected when its log-likelihood is more than ``max_surprise`` below the maximum.
    With the defaults, the false negative rate (no shared band, or rejected) is about one in seven
    million at similarity 0.8, and less than one in ten billion at 0.85.
    """

    bands: int = 40
    band_registers: int = 5
    max_surprise: float = 16.0

    @property
    def size(self) -> int:
        return self.bands * self.band_registers

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the sketch of a set of 64-bit hashes. The empty set yields all zeros."""
        minima = np.full(self.size, np.inf)
        last_points, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            steps = math.ceil(self.size * math.log1p(self.size) / len(hashes))
            bits = splitmix64(
                hashes
                + _SPLITMIX64_GAMMA
                * np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)[
                    :, None
                ]
            )
            spacings = np.log(((bits >> 24) + 0.5) / 2.0**40) / (
                -EXPONENTIAL_RATE * self.size
            )
            points = last_points + spacings.cumsum(axis=0)
            np.minimum.at(
                minima,
                ((bits & 0xFFFFFF) * self.size >> 24).astype(np.intp).ravel(),
                points.ravel(),
            )
            # Once an element's last point exceeds every minimum, it can no longer update any register.
            is_active = points[-1] < minima.max()
            hashes = hashes[is_active]
            last_points = points[-1, is_active]
            num_drawn = num_drawn + steps
        return (
            np.floor(1 - np.log(minima) / math.log(LOG_BASE))
            .clip(0, np.iinfo(REGISTER_DTYPE).max)
            .astype(REGISTER_DTYPE)
        )

    def band_keys(self, sketch_col: str) -> Column:
        """Return an array with one hash per LSH band of a binary sketch column."""
        band_bytes = self.band_registers * REGISTER_DTYPE.itemsize
        key_exprs = (
            f"xxhash64({band}, substring({sketch_col}, {1 + band * band_bytes}, {band_bytes}))"
            for band in range(self.bands)
        )
        return F.expr(f"array({', '.join(key_exprs)})")

    def share_band(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in ``candidates`` that match ``sketch`` on at least one full band."""
        return (
            (candidates == sketch)
            .reshape(-1, self.bands, self.band_registers)
            .all(axis=2)
            .any(axis=1)
        )

    def may_reach(self, threshold: float, comparison: "Comparison") -> np.ndarray:
        """Return a mask of the pairs whose similarity may be at least ``threshold``, using a likelihood-ratio test."""
        estimate = comparison.estimate()
        log_likelihood_ratio = comparison.log_likelihood(
            estimate
        ) - comparison.log_likelihood(threshold)
        return (estimate >= threshold) | (log_likelihood_ratio <= self.max_surprise)


class Comparison:
    """Estimates the Jaccard similarity of row-aligned sketch pairs from their registers and set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = (left > right).sum(axis=-1)
        self._below = (left < right).sum(axis=-1)
        self._registers = left.shape[-1]
        self._left_share = left_sizes / (left_sizes + right_sizes)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the joint log-likelihood of the counts of greater, smaller and equal registers."""
        u, v = self._left_share, 1 - self._left_share
        p_greater = _exceedance_probability(u - v * similarity)
        p_less = _exceedance_probability(v - u * similarity)
        num_equal = self._registers - self._above - self._below
        outcomes = (
            (self._above, p_greater),
            (self._below, p_less),
            (num_equal, 1 - p_greater - p_less),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity, using the closed form for a base close to 1."""
        u, v = self._left_share, 1 - self._left_share
        left_term = u**2 * (self._registers - self._above)
        right_term = v**2 * (self._registers - self._below)
        root = np.sqrt(
            (left_term - right_term) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (left_term + right_term - root) / (2 * self._registers * u * v)


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union unique to that set."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 0) * (LOG_BASE - 1) / LOG_BASE
    ) / math.log(LOG_BASE)
