"""Verify exact Jaccard similarity within candidate groups, including skewed groups that hold much of the corpus.

Each group is partitioned into blocks of bounded size, with its centre replicated to every block, and pairs are compared
within each block. Nodes that end up in the centre's connected component need not be compared with each other; the rest
are flagged ``unsettled``. A multi-block group with unsettled nodes is *unresolved*, and is completed by one of two
strategies that give the same result:

- *Tiling* compares each block of unsettled nodes with every block of the group. This is cheap when few are unsettled.
- *Splitting* by differences from the group's template gives subgroups, which are processed in the same way. A split is
  accepted only if it at least halves the rows that tiling would need, which guarantees termination. Otherwise the group
  falls back to tiling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.documents import stored
from tillhouse.llm.templates import split_large_groups
from tillhouse.llm.words import get_bytes_and_offsets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup

BLOCK_NODES = 256
BLOCK_SHINGLES = 500_000
COLUMNS_PER_PRODUCT = 4096
# Up to this many blocks of unsettled nodes, tiling shuffles a set no more often than splitting would.
TILED_BLOCKS = 4


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using only shingles that occur more than once."""
    sort_order = np.argsort(shingles, kind="stable")
    is_duplicate = shingles[sort_order][1:] == shingles[sort_order][:-1]
    equals_prev = np.concatenate([[False], is_duplicate])
    equals_next = np.concatenate([is_duplicate, [False]])
    rows = np.repeat(np.arange(len(sizes)), sizes)[sort_order][
        equals_prev | equals_next
    ]
    columns = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verify_tile(tile: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Return all edges in a tile if ``every_link`` is set, else one from each node to its component's smallest node."""
    nodes, rows = np.unique(tile["node"].to_numpy(), return_index=True)
    data, offsets = get_bytes_and_offsets(tile["shingles"].take(rows).combine_chunks())
    sizes = np.diff(offsets) // 8
    adjacency = (100 + percent) * _compute_intersection_sizes(
        data.view(np.uint64), sizes
    ) >= percent * (sizes[:, None] + sizes)
    if every_link:
        src, dst = np.nonzero(np.tril(adjacency, -1))
    else:
        labels = np.arange(len(nodes))
        while (
            labels
            > (
                neighbour_min := np.where(adjacency, labels, labels[:, None]).min(
                    axis=1
                )
            )
        ).any():
            labels = np.minimum(labels, neighbour_min)
        src = np.flatnonzero(labels != np.arange(len(nodes)))
        dst = labels[src]
    return pa.table({"node": nodes[src], "to": nodes[dst]})


def _required_block_count() -> Column:
    return ceil(
        greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)
    )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), col(count) - 1))


def _tiles_per_node() -> Column:
    """Return the number of tile assignments for a node of an unresolved group."""
    return col("other_blocks") + when(col("unsettled"), col("blocks")).otherwise(0)


def _assign_tiles(groups: DataFrame) -> DataFrame:
    replicated = groups.select(
        "group", "node", "block", _explode_range("other_blocks").alias("other_block")
    )
    unsettled_block = pmod(xxhash64("node"), "other_blocks")
    return replicated.union(
        groups.where("unsettled").select(
            "group", "node", _explode_range("blocks"), unsettled_block
        )
    )


def _filter_within_budget(
    budgets: DataFrame, parts: DataFrame, rows: Column
) -> DataFrame:
    """Filter ``budgets`` to groups whose subgroups (``parts``) use at most half the budget, at ``rows`` per node."""
    costs = parts.groupBy("parent").agg(F.sum(rows).alias("cost"))
    return stored(
        budgets.join(costs, "parent", "left")
        .where("2 * coalesce(cost, 0) <= budget")
        .drop("cost")
    )


def _join_budgets(
    members: DataFrame, key: str, budgets: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup(
        members,
        budgets.select(col("parent").alias(key)),
        key,
        spread_by=["node"],
        how=how,
    )


def _flag_disconnected_from_centre(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Flag members as ``unsettled`` if they are not in the same connected component as their centre."""
    for join_key, spread_col in (("node", "group"), ("centre", "node")):
        members = lookup(
            members,
            components.toDF(join_key, f"{join_key}_root"),
            join_key,
            spread_by=[spread_col],
        )
    is_disconnected = coalesce("node_root", "node") != coalesce("centre_root", "centre")
    return members.withColumn("unsettled", is_disconnected).drop(
        "node_root", "centre_root"
    )


@dataclass(frozen=True)
class Verifier:
    """Finds pairs of nodes in the same group with a Jaccard similarity of at least ``percent``.

    ``shingles`` holds the shingle set of each ``node``. ``sizes`` holds its ``n_shingles`` and how many of those are
    ``shared`` with any other set. With ``every_link``, all nodes are treated as unsettled.
    """

    shingles: DataFrame
    sizes: DataFrame
    percent: int
    every_link: bool

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return edges (``node``, ``to``) where ``to`` < ``node``: all of them, or enough to preserve connectivity.

        ``candidates`` pairs each group's ``centre`` with every other ``node`` in the group.
        """
        groups = candidates.withColumns(
            dict.fromkeys(("parent", "group"), col("centre"))
        )
        edges, unresolved = self._within_blocks(groups, None)
        while not (
            large_groups := unresolved.where(col("other_blocks") > TILED_BLOCKS)
        ).isEmpty():
            budgets = large_groups.groupBy(col("group").alias("parent")).agg(
                F.sum(_tiles_per_node()).alias("budget")
            )
            subgroups = stored(
                split_large_groups(
                    self._with_shingles(large_groups, "group"), self.percent
                )
            )
            viable_splits = _filter_within_budget(budgets, subgroups, lit(1))
            edges, unresolved_subgroups = self._within_blocks(
                _join_budgets(subgroups, "parent", viable_splits), edges
            )
            accepted_splits = _filter_within_budget(
                viable_splits, unresolved_subgroups, _tiles_per_node()
            )
            edges = self._across_blocks(
                _join_budgets(unresolved, "group", accepted_splits, "left_anti"), edges
            )
            unresolved = stored(
                _join_budgets(unresolved_subgroups, "parent", accepted_splits)
            )
        return self._across_blocks(unresolved, edges)

    def _with_shingles(self, members: DataFrame, *spread_by: str) -> DataFrame:
        return lookup(members, self.shingles, "node", spread_by=spread_by, how="inner")

    def _verified(self, tiles: DataFrame) -> DataFrame:
        keys = ("group", "block", "other_block")
        percent = self.percent
        every_link = self.every_link
        edges = self._with_shingles(tiles, *keys).groupBy(*keys)
        edges = edges.applyInArrow(
            lambda tile: _verify_tile(tile, percent, every_link),
            "node bigint, to bigint",
        )
        return stored(edges)

    def _within_blocks(
        self, groups: DataFrame, known_edges: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the edges found within each block merged with ``known_edges``, and the groups still unresolved."""
        members = stored(
            lookup(groups, self.sizes, "node", spread_by=["group"], how="inner")
        )
        group_stats = members.groupBy("group", "centre")
        group_stats = stored(
            group_stats.agg(
                _required_block_count().alias("blocks"),
                F.min("n_shingles").alias("smallest"),
            )
        )
        members = lookup(
            members,
            group_stats.drop("centre"),
            "group",
            spread_by=["node"],
            how="inner",
        )
        # Salt the hash with the group, so nodes in separate blocks of one group can share a block in another.
        members = members.withColumn("block", pmod(xxhash64("group", "node"), "blocks"))
        centres = group_stats.select(
            "group",
            col("centre").alias("node"),
            _explode_range("blocks").alias("block"),
        )
        edges = self._verified(
            members.select(centres.columns)
            .union(centres)
            .withColumn("other_block", lit(0))
        )
        edges = edges if known_edges is None else edges.union(known_edges)

        can_match = (100 + self.percent) * col("shared") >= self.percent * (
            col("n_shingles") + col("smallest")
        )
        members = members.where((col("blocks") > 1) & can_match).withColumn(
            "unsettled", lit(True)
        )
        if not (self.every_link or members.isEmpty()):
            edges = find_connected_components(edges).toDF("node", "to")
            members = stored(_flag_disconnected_from_centre(members, edges))
        block_counts = stored(
            members.where("unsettled")
            .groupBy("group")
            .agg(_required_block_count().alias("other_blocks"))
        )
        return edges, stored(
            lookup(members, block_counts, "group", spread_by=["node"], how="inner")
        )

    def _across_blocks(self, groups: DataFrame, known_edges: DataFrame) -> DataFrame:
        return (
            known_edges
            if groups.isEmpty()
            else known_edges.union(self._verified(_assign_tiles(groups)))
        )
