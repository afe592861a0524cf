"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in a chain's length, the edge count never increases, and no step collects a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is connected to a smaller one, with the ``smallest`` node id in its component.

    ``edges`` has two columns of node ids, in either order. Null ids and self-loops are ignored.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = materialize(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "smallest")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low", spread_by=["high"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges, "high"), "high", spread_by=["low"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (one edge, to a smaller node) or a root (only edges to larger nodes)."""
    endpoints = edges.select(col("high").alias("node"), lit(1).alias("down")).union(
        edges.select("low", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("all")
    )
    return degrees.where((col("down") > 0) & (col("all") > 1)).isEmpty()
