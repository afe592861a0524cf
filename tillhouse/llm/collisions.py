"""LSH collision counting over random projections, and calibration of the collision threshold for similar pairs.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015). On a
random Gaussian projection, the difference between two unit vectors is normally distributed with a standard deviation
equal to their distance. The probability that one falls in a window centred on the other is therefore known, and the
number of such collisions is binomial.
"""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Half-width of the window around a query, as a multiple of the distance at the similarity threshold.
WINDOW_STDDEVS = 2.0
# Minimum half-width, to allow for rounding error between vectors with the same direction.
MIN_WINDOW = 1e-6


def _build_prefix_bitsets(order: np.ndarray, num_words: int) -> np.ndarray:
    """Return an array whose row i is the bitset of the first i indices in ``order``."""
    bitsets = np.zeros((len(order) + 1, num_words), np.uint64)
    bitsets[np.arange(len(order)) + 1, order // 64] = np.uint64(1) << (
        order % 64
    ).astype(np.uint64)
    return np.bitwise_or.accumulate(bitsets, out=bitsets)


class CollisionFilter(NamedTuple):
    """A filter that accepts pairs no more than ``window`` apart on at least ``needed`` of the ``projections``."""

    projections: int
    window: float
    needed: int

    @classmethod
    def calibrated(
        cls, cosine: float, projections: int, miss_rate: float
    ) -> CollisionFilter:
        """Return the strictest filter with a false negative rate of at most ``miss_rate`` at this cosine similarity."""
        collision_prob = math.erf(WINDOW_STDDEVS / math.sqrt(2))
        pmf = (
            math.comb(projections, n)
            * collision_prob**n
            * (1 - collision_prob) ** (projections - n)
            for n in range(projections)
        )
        min_collisions = sum(cdf <= miss_rate for cdf in accumulate(pmf))
        if not min_collisions:
            raise ValueError(
                f"{projections} projections are too few for a recall of {1 - miss_rate}"
            )
        return cls(
            projections,
            max(WINDOW_STDDEVS * math.sqrt(2 - 2 * cosine), MIN_WINDOW),
            min_collisions,
        )

    def passing(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a byte-packed bitmask of passing candidates per query. Both inputs have shape (vectors, projections).

        A window is a contiguous range of a sorted projection, so its members are the difference of two prefix
        bitsets. The counters are bit-sliced, so one operation updates 64 pairs. They count misses rather than
        collisions, which takes fewer bits, and are initialised to overflow as soon as the miss limit is exceeded.
        """
        max_misses = self.projections - self.needed
        num_words = -(-len(candidates) // 64)
        num_bits = max_misses.bit_length()
        all_ones = np.iinfo(np.uint64).max
        bit_planes = [
            np.full(
                (len(queries), num_words),
                all_ones * (~max_misses >> bit & 1),
                np.uint64,
            )
            for bit in range(num_bits)
        ]
        rejected, carry, scratch = np.zeros((3, len(queries), num_words), np.uint64)
        for centres, values in zip(queries.T, candidates.T):
            order = np.argsort(values)
            prefixes = _build_prefix_bitsets(order, num_words)
            prefixes.take(
                np.searchsorted(values[order], centres + self.window, "right"),
                0,
                carry,
                "clip",
            )
            prefixes.take(
                np.searchsorted(values[order], centres - self.window, "left"),
                0,
                scratch,
                "clip",
            )
            np.invert(np.bitwise_xor(carry, scratch, out=carry), out=carry)
            for plane in bit_planes:
                np.bitwise_and(plane, carry, out=scratch)
                plane ^= carry
                carry, scratch = scratch, carry
            rejected |= carry
        return np.invert(rejected).astype("<u8", copy=False).view(np.uint8)


class LshPartitioning(NamedTuple):
    """Partitioning of vectors into tasks: ``deals`` hash tables, each keyed by the signs of ``signs`` projections."""

    signs: int
    deals: int

    @classmethod
    def calibrated(
        cls, cosine: float, num_vectors: int, tile_rows: int, miss_rate: float
    ) -> LshPartitioning:
        """Return the partitioning with the least replication that meets ``miss_rate`` at this cosine similarity."""
        same_sign_prob = 1 - math.acos(cosine) / math.pi

        def build_partitioning(num_bits: int) -> LshPartitioning:
            collision_prob = same_sign_prob**num_bits
            return cls(
                num_bits,
                (
                    math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
                    if collision_prob < 1
                    else 1
                ),
            )

        def estimate_replication(partitioning: LshPartitioning) -> float:
            return partitioning.deals * max(
                num_vectors / 2**partitioning.signs / tile_rows, 1
            )

        return min(map(build_partitioning, range(32)), key=estimate_replication)
