"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Two similar sets differ in a bounded number of features. For each band of set sizes, the feature domain is hashed
into groups and each group into parts. A signature hashes a set's features in one subset of a group's parts, and all
subsets that omit a fixed number of parts are enumerated. A differing feature affects only the subsets containing its
part, and each band has more subsets than the differences can affect, so similar sets always share a signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tillhouse.llm.words import STEP, counts_to_offsets, mix64, segment_sums

# Ratio of a band's subset count to the required minimum. The surplus lets each set drop its most frequent signatures.
SURPLUS = 1.4


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band ``b`` of each size, such that ``2 ** (b - 1) < size <= 2 ** b``."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard threshold of ``percent``. Each subset omits ``spared`` of a group's ``parts``."""

    percent: int = 75
    parts: int = 3
    spared: int = 1

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 <= self.spared < self.parts):
            raise ValueError(
                "percent must be from 50 to 100, and a subset must keep at least one part"
            )

    def most_spoiled(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of subsets in which two similar sets of the given combined size can differ."""
        max_hamming_distance = (
            combined_sizes * (100 - self.percent) // (100 + self.percent)
        )
        return max_hamming_distance * math.comb(self.parts - 1, self.spared)

    def signatures(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute ``signature`` values for non-empty sets, each with its ``set``, ``band`` and that band's ``spare``.

        A pair is matched in the band of its larger set, so each set emits signatures for its own band, and for the next
        if a similar set could be that large. A set that drops fewer than ``spare`` signatures still shares one with
        every similar set. Empty subsets get negative signatures, emitted only if there are too few non-empty subsets.
        """
        sizes = np.diff(offsets)
        bands = _size_band(sizes)
        max_match_sizes = sizes * 100 // self.percent
        in_next = _size_band(max_match_sizes) > bands
        results = [
            self._in_bands(features, np.arange(len(sizes)), sizes, bands),
            self._in_bands(
                features[np.repeat(in_next, sizes)],
                np.flatnonzero(in_next),
                sizes[in_next],
                bands[in_next] + 1,
            ),
        ]
        return {
            name: np.concatenate([columns[name] for columns in results])
            for name in results[0]
        }

    def _in_bands(
        self,
        features: np.ndarray,
        set_ids: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
    ) -> dict:
        subsets = list(combinations(range(self.parts), self.parts - self.spared))
        group_counts = (SURPLUS * self.most_spoiled(2 << bands) / len(subsets)).astype(
            np.int64
        ) + 1
        group_offsets = counts_to_offsets(group_counts)
        part_indices = (features >> 1).astype(np.int64) % np.repeat(
            group_counts * self.parts, sizes
        )
        part_indices += np.repeat(group_offsets[:-1] * self.parts, sizes)
        hash_sums = np.zeros(group_offsets[-1] * self.parts, np.uint64)
        np.add.at(hash_sums, part_indices, mix64(features))
        hash_sums = hash_sums.reshape(-1, self.parts)
        hash_sums = np.column_stack(
            [hash_sums[:, subset].sum(axis=1) for subset in subsets]
        ).ravel()

        subset_offsets = group_offsets * len(subsets)
        set_indices = np.repeat(np.arange(len(set_ids)), group_counts * len(subsets))
        salts = (
            (np.arange(len(set_indices)) - subset_offsets[set_indices]) * 64
            + bands[set_indices]
        ).astype(np.uint64)
        signatures = (mix64(hash_sums + salts * STEP) >> 1).astype(np.int64)
        non_empty = hash_sums != 0
        max_match_sizes = np.minimum(sizes * 100 // self.percent, 1 << bands)
        spare_counts = segment_sums(non_empty, subset_offsets) - self.most_spoiled(
            sizes + max_match_sizes
        )
        emit_mask = non_empty | (spare_counts <= 0)[set_indices]
        set_indices = set_indices[emit_mask]
        return {
            "set": set_ids[set_indices],
            "band": bands[set_indices].astype(np.int8),
            "spare": spare_counts[set_indices].astype(np.int32),
            "signature": np.where(non_empty, signatures, ~signatures)[emit_mask],
        }
