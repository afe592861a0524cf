"""Resolve ancestors in a parent-child hierarchy of any depth, handling missing parents and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    size,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def resolve_ancestry(
    nodes: DataFrame, node_id: str, parent_id: str, label: str
) -> DataFrame:
    """Return each node with its ``path``, an array of (id, label) from itself upward, and the traversal ``outcome``.

    The outcome is 'rooted' if the path ends at a null parent, 'broken' if a parent is missing from ``nodes``, and
    'loop' if there is a cycle, in which case the path still lists each node only once. Each iteration appends the
    path of the next ancestor (pointer jumping), so depth d takes about log2(d) iterations.
    """
    paths = nodes.select(
        col(node_id).alias("node"),
        array(struct(col(node_id).alias("id"), col(label).alias("label"))).alias(
            "path"
        ),
        col(parent_id).alias("next"),
        when(col(parent_id).isNull(), "rooted").alias("outcome"),
    )
    while not paths.where(col("outcome").isNull()).isEmpty():
        paths = materialize(_pointer_jump(paths))
    return paths.select(col("node").alias(node_id), "path", "outcome")


def _pointer_jump(paths: DataFrame) -> DataFrame:
    ancestors = paths.toDF("next", "path_above", "next_above", "outcome_above")
    joined = lookup(paths, ancestors, "next", spread_by=["node"])
    extended_path = concat("path", "path_above")
    can_extend = col("outcome").isNull() & col("path_above").isNotNull()
    outcome = (
        when(col("path_above").isNull(), "broken")
        .when(size(array_distinct(extended_path)) < size(extended_path), "loop")
        .otherwise(col("outcome_above"))
    )
    return joined.select(
        "node",
        when(can_extend, array_distinct(extended_path))
        .otherwise(col("path"))
        .alias("path"),
        when(can_extend, col("next_above")).alias("next"),
        coalesce("outcome", outcome).alias("outcome"),
    )
