"""A ball tree that assigns integer points to their nearest codebook entry (centroid), mostly whole nodes at a time.

Based on Moore, "The Anchors Hierarchy: Using the Triangle Inequality to Survive High Dimensional Data" (2000). The
tree is built middle-out: points are partitioned among about sqrt(n) anchors, which are merged bottom-up into larger
balls and recursively subdivided in the same way. Each node caches the count and sum of its points. Operations are
vectorised across all nodes of a level, which are stored as contiguous segments of one array.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import counts_to_offsets

LEAF_SIZE = 16
NO_CHILD = -1
# Relative distance margin required to prune a centroid, well above any floating-point error.
TOLERANCE = 1e-9


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _paired_squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the squared distance of each row pair. On narrow rows ``take`` is several times faster than indexing."""
    return squared_norms(left.take(left_rows, axis=0) - right.take(right_rows, axis=0))


def _find_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each unique row, and the inverse indices mapping each input row to its unique row."""
    order = np.lexsort(rows.T)
    is_first = np.append(True, np.diff(rows.take(order, axis=0), axis=0).any(axis=1))
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    offsets = counts_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _segmented_argmin(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the index into ``values`` of the first minimum in each segment of the given ``sizes``."""
    starts = counts_to_offsets(sizes)[:-1]
    min_indices = np.flatnonzero(
        values == np.repeat(np.minimum.reduceat(values, starts), sizes)
    )
    return min_indices[np.searchsorted(min_indices, starts)]


def _assign_anchors(
    points: np.ndarray, sizes: np.ndarray, num_anchors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition each segment among its anchors. Return each point's anchor, and the pivots and radii per segment.

    The point farthest from its anchor becomes the next pivot. By the triangle inequality, a point can be reassigned
    only if its distance to its pivot exceeds half the distance between the two pivots, so other points are skipped.
    """
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    anchor_ids = np.zeros(len(points), np.intp)
    pivots = np.repeat(points[counts_to_offsets(sizes)[:-1], None], num_anchors, axis=1)
    sq_dists = squared_norms(points - pivots[:, 0].repeat(sizes, axis=0))
    for new_anchor in range(1, num_anchors):
        pivots[:, new_anchor] = points[_segmented_argmin(-sq_dists, sizes)]
        pivot_sq_dists = squared_norms(
            pivots[:, :new_anchor] - pivots[:, new_anchor, None]
        )
        candidates = np.flatnonzero(
            sq_dists > (pivot_sq_dists / 4).take(segment_ids * new_anchor + anchor_ids)
        )
        new_sq_dists = _paired_squared_distances(
            points, candidates, pivots[:, new_anchor], segment_ids[candidates]
        )
        is_closer = new_sq_dists < sq_dists[candidates]
        anchor_ids[candidates[is_closer]], sq_dists[candidates[is_closer]] = (
            new_anchor,
            new_sq_dists[is_closer],
        )
    radii = np.zeros(pivots.shape[:2])
    np.maximum.at(radii, (segment_ids, anchor_ids), np.sqrt(sq_dists))
    return anchor_ids, pivots, radii


def _compute_merge_order(centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return each segment's sequence of merges, always merging the pair with the smallest enclosing ball.

    Anchor ids start at 0, and each merged node takes the next id.
    """
    (num_segments, num_anchors), segments = radii.shape, np.arange(len(radii))
    node_ids = np.tile(np.arange(num_anchors), (num_segments, 1))
    merges = np.empty((num_segments, num_anchors - 1, 2), np.intp)

    def compute_enclosing_radii(centre: np.ndarray, radius: np.ndarray) -> np.ndarray:
        distances = np.sqrt(squared_norms(centres - centre[:, None]))
        return np.maximum(
            (distances + radii + radius[:, None]) / 2,
            np.maximum(radii, radius[:, None]),
        )

    pair_radii = np.stack(
        [
            compute_enclosing_radii(centres[:, slot], radii[:, slot])
            for slot in range(num_anchors)
        ],
        axis=1,
    )
    pair_radii[:, np.arange(num_anchors), np.arange(num_anchors)] = np.inf
    for step in range(num_anchors - 1):
        target, source = np.divmod(
            pair_radii.reshape(num_segments, -1).argmin(axis=1), num_anchors
        )
        merges[:, step] = np.column_stack(
            [node_ids[segments, target], node_ids[segments, source]]
        )
        radius, direction = (
            pair_radii[segments, target, source],
            centres[segments, source] - centres[segments, target],
        )
        shift_fraction = (radius - radii[segments, target]) / np.maximum(
            np.sqrt(squared_norms(direction)), TOLERANCE
        )
        centres[segments, target] += direction * np.minimum(shift_fraction, 1)[:, None]
        node_ids[segments, target], radii[segments, target], radii[segments, source] = (
            num_anchors + step,
            radius,
            np.inf,
        )
        pair_radii[segments, target] = pair_radii[segments, :, target] = (
            compute_enclosing_radii(centres[segments, target], radius)
        )
        pair_radii[segments, source] = pair_radii[segments, :, source] = pair_radii[
            segments, target, target
        ] = np.inf
    return merges


def _build_hierarchy(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree over distinct points, rooted at node 0. Return each node's two children and each point's leaf."""
    children = np.full((1, 2), NO_CHILD)
    leaf_ids = np.zeros(len(points), np.intp)
    while len(
        split_indices := np.flatnonzero(np.bincount(leaf_ids)[leaf_ids] > LEAF_SIZE)
    ):
        split_indices = split_indices[
            np.argsort(leaf_ids[split_indices], kind="stable")
        ]
        nodes, sizes = np.unique(leaf_ids[split_indices], return_counts=True)
        num_anchors = min(math.isqrt(len(split_indices) // len(nodes)), sizes.min())
        anchor_ids, pivots, radii = _assign_anchors(
            points.take(split_indices, axis=0), sizes, num_anchors
        )
        # Add a node for every anchor and every merge except the last, which is the node being split.
        first_new_ids = len(children) + np.arange(len(nodes)) * (2 * num_anchors - 2)
        merges = _compute_merge_order(pivots, radii) + first_new_ids[:, None, None]
        children[nodes] = merges[:, -1]
        new_children = np.concatenate(
            [np.full((len(nodes), num_anchors, 2), NO_CHILD), merges[:, :-1]], axis=1
        )
        children = np.concatenate([children, new_children.reshape(-1, 2)])
        leaf_ids[split_indices] = np.repeat(first_new_ids, sizes) + anchor_ids
    return children, leaf_ids


def _parents_by_level(children: np.ndarray) -> Iterator[np.ndarray]:
    level = np.zeros(1, np.intp)
    while len(level := level[children[level, 0] != NO_CHILD]):
        yield level
        level = children[level].ravel()


class CentroidAssignment(NamedTuple):
    """Centroid assignments for whole nodes, and for individual points in leaves with several candidate centroids."""

    balls: np.ndarray
    ball_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


class BallTree(NamedTuple):
    """A tree of deduplicated ``points`` and their counts (``copies``), ordered so each node is a contiguous range."""

    points: np.ndarray
    copies: np.ndarray
    children: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray) -> tuple[BallTree, np.ndarray]:
        """Build a tree from one or more integer rows. Return the tree and each row's index in its ``points``."""
        unique_indices, inverse = _find_unique_rows(rows)
        points = rows[unique_indices]
        copies = np.bincount(inverse)
        children, leaf_ids = _build_hierarchy(points.astype(float))
        levels, (left, right) = list(_parents_by_level(children)), children.T
        starts = np.zeros(len(children), np.intp)
        sizes = np.bincount(leaf_ids, minlength=len(children))
        for level in reversed(levels):
            sizes[level] = sizes[children[level]].sum(axis=1)
        for level in levels:
            starts[left[level]], starts[right[level]] = (
                starts[level],
                starts[level] + sizes[left[level]],
            )
        order = np.argsort(starts[leaf_ids], kind="stable")
        points = points[order]
        copies = copies[order]
        leaf_ids = leaf_ids[order]

        prefix_sums = np.pad(
            np.cumsum(np.column_stack([copies, points * copies[:, None]]), axis=0),
            ((1, 0), (0, 0)),
        )
        totals = prefix_sums[starts + sizes] - prefix_sums[starts]
        centres = totals[:, 1:] / totals[:, :1]
        radii = np.zeros(len(children))
        np.maximum.at(
            radii, leaf_ids, np.sqrt(squared_norms(points - centres[leaf_ids]))
        )
        for level in reversed(levels):
            child_dists = np.sqrt(
                squared_norms(centres[children[level]] - centres[level, None])
            )
            radii[level] = (child_dists + radii[children[level]]).max(axis=1)
        tree = cls(
            points, copies, children, starts, sizes, totals[:, 0], totals[:, 1:], radii
        )
        return tree, np.argsort(order)[inverse]

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        stream = pa.BufferReader(
            pa.input_stream(pa.py_buffer(data), compression="zstd").read_buffer()
        )
        return cls(*(pa.ipc.read_tensor(stream).to_numpy() for _ in cls._fields))

    def to_bytes(self) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.output_stream(sink, compression="zstd") as stream:
            for values in self:
                pa.ipc.write_tensor(
                    pa.Tensor.from_numpy(np.ascontiguousarray(values)), stream
                )
        return sink.getvalue().to_pybytes()

    def ownership(self, entries: np.ndarray) -> CentroidAssignment:
        """Assign nodes and points to their nearest centroid in ``entries``, pruning candidates top-down.

        A candidate is pruned once the whole ball lies beyond the bisecting hyperplane between it and the candidate
        nearest to the ball's centre. Nodes with one remaining candidate are not expanded. Exact per-point distances
        are computed only in leaves that still have several candidates, with ties going to the lower index.
        """
        centroid_dists = np.sqrt(
            squared_norms((entries[:, None] - entries).astype(float))
        )
        assignments = []
        candidates = np.sort(_find_unique_rows(entries)[0])
        centres = self.sums / self.counts[:, None]
        nodes, lengths = np.zeros(1, np.intp), np.array([len(candidates)])
        while len(nodes):
            candidate_nodes = np.repeat(nodes, lengths)
            sq_dists = _paired_squared_distances(
                entries.astype(float), candidates, centres, candidate_nodes
            )
            nearest = np.repeat(_segmented_argmin(sq_dists, lengths), lengths)
            prune_bound = (
                2
                * self.radii[candidate_nodes]
                * centroid_dists.take(candidates * len(entries) + candidates[nearest])
            )
            keep_mask = sq_dists - sq_dists[nearest] <= prune_bound + TOLERANCE * (
                sq_dists + prune_bound
            )
            candidates, lengths = candidates[keep_mask], np.add.reduceat(
                keep_mask, counts_to_offsets(lengths)[:-1], dtype=np.intp
            )

            offsets, is_resolved, is_leaf = (
                counts_to_offsets(lengths)[:-1],
                lengths == 1,
                self.children[nodes, 0] == NO_CHILD,
            )
            scan_mask, expand_mask = ~is_resolved & is_leaf, ~is_resolved & ~is_leaf
            leaves = nodes[scan_mask]
            point_ids = _concat_ranges(self.starts[leaves], self.sizes[leaves])
            point_offsets, point_lengths = (
                np.repeat(values[scan_mask], self.sizes[leaves])
                for values in (offsets, lengths)
            )
            point_candidates = candidates[_concat_ranges(point_offsets, point_lengths)]
            best = _segmented_argmin(
                _paired_squared_distances(
                    self.points,
                    np.repeat(point_ids, point_lengths),
                    entries,
                    point_candidates,
                ),
                point_lengths,
            )
            assignments.append(
                (
                    nodes[is_resolved],
                    candidates[offsets[is_resolved]],
                    point_ids,
                    point_candidates[best],
                )
            )

            nodes, lengths = self.children[nodes[expand_mask]].ravel(), np.repeat(
                lengths[expand_mask], 2
            )
            candidates = candidates[
                _concat_ranges(np.repeat(offsets[expand_mask], 2), lengths)
            ]
        return CentroidAssignment(*map(np.concatenate, zip(*assignments)))

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the rows nearest to each centroid, using cached totals for whole nodes."""
        assignment = self.ownership(entries)
        counts = np.zeros(len(entries), np.int64)
        sums = np.zeros_like(entries)
        np.add.at(counts, assignment.ball_entries, self.counts[assignment.balls])
        np.add.at(sums, assignment.ball_entries, self.sums[assignment.balls])
        np.add.at(counts, assignment.point_entries, self.copies[assignment.points])
        np.add.at(
            sums,
            assignment.point_entries,
            self.points[assignment.points] * self.copies[assignment.points, None],
        )
        return counts, sums

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each point."""
        assignment = self.ownership(entries)
        labels = np.empty(len(self.points), np.intp)
        sizes = self.sizes[assignment.balls]
        labels[_concat_ranges(self.starts[assignment.balls], sizes)] = np.repeat(
            assignment.ball_entries, sizes
        )
        labels[assignment.points] = assignment.point_entries
        return labels
