"""Split large groups of templated documents by how their shingle sets differ from the template.

Pages generated from the same template share most of their signatures, even when they are not near-duplicates. Define a
set's *diff* (the ``departures`` column) as its symmetric difference with a reference set. Two sets differ in exactly
the same shingles as their diffs, and with the group's template as the reference, only page-specific content remains.
Define a set's *excess* as ``(100 + percent) * diff size - (100 - percent) * set size``. Two sets then meet the
similarity threshold if and only if

    2 * (100 + percent) * size of the intersection of their diffs >= the sum of their excesses.

This holds for any reference set, so a poor template hurts performance but never recall.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.documents import stored
from tillhouse.operators.joins import lookup


def _sets(block: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.int64) for shingles in block["shingles"].to_pylist()
    ]


def _build_template(block: pa.Table) -> pa.Table:
    """Build a template from the shingles that occur in more than half of a block's sets."""
    shingles, doc_freqs = np.unique(np.concatenate(_sets(block)), return_counts=True)
    template = pa.array([shingles[2 * doc_freqs > len(block)].tobytes()])
    return (
        block.select(["group", "blocks"])
        .slice(0, 1)
        .append_column("shingles", template)
    )


def _diff_block_against_template(block: pa.Table) -> pa.Table:
    """Diff each set against the template: the row with a null node, or the empty set if there is no such row."""
    (template,) = _sets(block.filter(block["node"].is_null())) or [
        np.empty(0, np.int64)
    ]
    members = block.filter(block["node"].is_valid())
    diffs = [
        np.setxor1d(shingles, template, assume_unique=True)
        for shingles in _sets(members)
    ]
    members = members.select(["group", "node", "n_shingles", "unsettled"])
    return members.append_column("departures", pa.array(diffs, pa.list_(pa.int64())))


def _compute_template_diffs(groups: DataFrame) -> DataFrame:
    """Build each group's template from its first block, replicate it once per block, and compute the diffs."""
    first_blocks = groups.where(col("block") == 0).select("group", "blocks", "shingles")
    templates = first_blocks.groupBy("group").applyInArrow(
        _build_template, "group bigint, blocks bigint, shingles binary"
    )
    block_index = explode(sequence(lit(0).cast("bigint"), col("blocks") - 1)).alias(
        "block"
    )
    blocks = groups.select(
        "group", "block", "node", "n_shingles", "unsettled", "shingles"
    ).unionByName(
        stored(templates).select("group", block_index, "shingles"),
        allowMissingColumns=True,
    )
    schema = "group bigint, node bigint, n_shingles bigint, unsettled boolean, departures array<bigint>"
    return stored(
        blocks.groupBy("group", "block").applyInArrow(
            _diff_block_against_template, schema
        )
    )


def split_large_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Split each group so that every ``unsettled`` node still shares a subgroup with each node similar to it.

    ``groups`` holds the nodes of each ``group`` with their ``shingles``, partitioned into blocks of bounded size. The
    result has one row per non-centre ``node`` of a subgroup, with the ``parent`` group, new ``group`` and ``centre``.
    """
    excess = (100 + percent) * size("departures").cast("bigint") - (
        100 - percent
    ) * col("n_shingles")
    members = (
        _compute_template_diffs(groups)
        .withColumnRenamed("group", "parent")
        .withColumn("excess", excess)
    )
    min_excess = stored(
        members.groupBy("parent").agg(F.min(struct("excess", "node")).alias("plainest"))
    )
    members = lookup(members, min_excess, "parent", spread_by=["node"], how="inner")
    members = members.withColumn("needed", col("excess") + col("plainest.excess"))
    # Sets that can match despite disjoint diffs all match the set with the lowest excess.
    near_template = members.where(col("needed") <= 0).select(
        "parent", xxhash64("parent"), "plainest.node", "node"
    )

    diff_shingles = members.select(
        "parent", "node", "needed", "unsettled", explode("departures").alias("shingle")
    )
    # Shingles from the same template field value occur in the same nodes, so key their subgroup by min and max node.
    shared_shingles = diff_shingles.groupBy("parent", "shingle").agg(
        count("*").alias("holders"),
        F.min("node").alias("centre"),
        xxhash64("parent", F.min("node"), F.max("node")).alias("group"),
        bool_or("unsettled").alias("wanted"),
    )
    shared_shingles = stored(
        shared_shingles.where(col("wanted") & (col("holders") > 1)).drop("wanted")
    )
    memberships = lookup(
        diff_shingles,
        shared_shingles,
        ["parent", "shingle"],
        spread_by=["node"],
        how="inner",
    )
    memberships = memberships.groupBy(
        "parent", "node", "needed", "holders", "group", "centre"
    ).count()
    # Prefix filtering: all nodes use the same ordering and skip fewer shingles than the required overlap, so both
    # nodes of a matching pair keep their rarest shared shingle.
    frequency_window = Window.partitionBy("parent", "node").orderBy(
        desc("holders"), "group"
    )
    memberships = memberships.withColumn(
        "so_far", F.sum("count").over(frequency_window)
    )
    subgroups = memberships.where(2 * (100 + percent) * col("so_far") >= col("needed"))
    subgroups = subgroups.select("parent", "group", "centre", "node").union(
        near_template
    )
    return subgroups.where(col("node") != col("centre")).distinct()
