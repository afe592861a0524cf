"""Find word pairs at edit distance 1 by comparing tiles of padded code points.

Two distinct words differ by one insertion, deletion or substitution if and only if their common prefix and suffix
lengths sum to at least the longer word's length minus one. Left-aligning the words gives the prefix and right-aligning
them gives the suffix. Each takes a few array operations per column, vectorized over all word pairs in two tiles and
over many tile pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.words import counts_to_offsets

TILE_WORDS = 64
# Approximate limit on the number of code points, or word pairs, held in memory at once.
MAX_CELLS_PER_BATCH = 2**19
CODE_POINT_SENTINEL = np.iinfo(np.uint32).max


def _enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run id and its index within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(sizes)[run_ids]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise common prefix lengths of the words in two arrays indexed by (column, word, tile)."""
    shape = left.shape[1], right.shape[1], left.shape[2]
    equal = np.ones(shape, bool)
    lengths = np.zeros(shape, np.min_scalar_type(2 * len(left)))
    for left_column, right_column in zip(left, right):
        equal &= left_column[:, None] == right_column
        lengths += equal.view(np.uint8)
    return lengths


class CodePoints:
    """Words stored as a flat array of code points."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.intp, len(words))
        self._bounds = counts_to_offsets(self.lengths)
        self._points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")

    def single_edits(
        self, block_sizes: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (lower index, higher index, common prefix length) arrays for pairs at edit distance 1 within a block.

        Blocks are contiguous runs of distinct words, sized by ``block_sizes``. Each word has its block's length in
        ``max_lengths`` or is one shorter, and a pair must include a full-length word. Blocks of similar shape are
        batched together.
        """
        starts = counts_to_offsets(block_sizes)
        max_tile_sizes = np.clip(MAX_CELLS_PER_BATCH // max_lengths, 2, TILE_WORDS)
        tile_sizes = np.minimum(
            2 ** np.ceil(np.log2(block_sizes)).astype(np.intp), max_tile_sizes
        )
        shapes = np.where(
            block_sizes > 1, max_lengths * (TILE_WORDS + 1) + tile_sizes, 0
        )
        for shape in np.unique(shapes[shapes > 0]):
            (length, tile_size), blocks = divmod(
                int(shape), TILE_WORDS + 1
            ), np.flatnonzero(shapes == shape)
            tile_to_block, right_tiles = _enumerate_runs(
                -(-block_sizes[blocks] // tile_size)
            )
            pair_to_tile, left_tiles = _enumerate_runs(right_tiles + 1)
            blocks = blocks[tile_to_block[pair_to_tile]]
            pairs = np.stack(
                [
                    starts[blocks] + left_tiles * tile_size,
                    starts[blocks] + right_tiles[pair_to_tile] * tile_size,
                ]
            )
            batch_size = max(
                MAX_CELLS_PER_BATCH // (tile_size * max(tile_size, length)), 1
            )
            for batch_start in range(0, len(blocks), batch_size):
                batch_slice = slice(batch_start, batch_start + batch_size)
                left, right = (
                    pairs[:, None, batch_slice] + np.arange(tile_size)[:, None]
                )
                yield self._compare(
                    left, right, starts[blocks[batch_slice] + 1], length
                )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, block_ends: np.ndarray, length: int
    ) -> tuple[np.ndarray, ...]:
        """Find single edits between tiles of word indices, shaped (position, tile pair) and bounded by ``block_ends``."""
        tiles = [np.minimum(side, block_ends - 1) for side in (left, right)]
        prefix, suffix = (
            _common_prefix_lengths(
                *(self._matrix(tile, length, from_end) for tile in tiles)
            )
            for from_end in (False, True)
        )
        is_match = prefix + suffix >= length - 1
        is_match &= right < block_ends
        row, column, pair = np.nonzero(is_match)
        left_ids = left[row, pair]
        right_ids = right[column, pair]
        is_valid = (left_ids < right_ids) & (
            np.maximum(self.lengths[tiles[0][row, pair]], self.lengths[right_ids])
            == length
        )
        return (
            left_ids[is_valid],
            right_ids[is_valid],
            prefix[row, column, pair][is_valid],
        )

    def _matrix(self, word_ids: np.ndarray, length: int, from_end: bool) -> np.ndarray:
        columns = np.arange(length)[:, None, None]
        indices = (
            self._bounds[word_ids + 1] - 1 - columns
            if from_end
            else self._bounds[word_ids] + columns
        )
        return np.where(
            columns < self.lengths[word_ids],
            self._points.take(indices, mode="clip"),
            CODE_POINT_SENTINEL,
        )
