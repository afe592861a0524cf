"""Exact frequent item pair counts, without enumerating the pairs in the largest baskets.

A pair that occurs in at least ``n`` baskets must occur in a basket outside the ``n - 1`` largest. Those baskets
are therefore excluded from pair generation: each item carries a bitmask of the ones it appears in, which is used
to complete the counts of pairs found elsewhere. Items in fewer than ``n`` baskets are pruned first. The remaining
baskets are split into bounded-size tiles distributed across the cluster, and pair counts are partially aggregated
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

ITEMS_PER_BLOCK = 128
BITS_IN_MASK = 63


def find_frequent_pairs(df: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` in at least ``min_baskets``, with pair (``together``) and item counts.

    ``df`` must contain distinct, non-null (``basket``, ``item``) rows. It is scanned several times.
    """
    sizes_df = materialize(
        df.groupBy("basket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    largest = [
        row.basket
        for row in sizes_df.orderBy(desc("size"), "basket").take(
            min(min_baskets - 1, BITS_IN_MASK)
        )
    ]
    bits = (
        when(col("basket") == basket, 1 << bit_index)
        for bit_index, basket in enumerate(largest)
    )
    mask = bit_or(coalesce(*bits, lit(0)).cast("bigint"))
    items_df = df.groupBy("item").agg(
        count("*").alias("baskets"), mask.alias("in_largest")
    )
    items_df = materialize(items_df.where(col("baskets") >= min_baskets))

    remaining_df = df.where(~col("basket").isin(largest))
    joined_df = lookup(
        remaining_df, items_df, "item", spread_by=["basket"], how="inner"
    )
    joined_df = lookup(
        joined_df,
        sizes_df,
        "basket",
        spread_by=["item"],
        keys_from=remaining_df,
        how="inner",
    )
    pairs_df = _pairs_by_tile(
        joined_df.select("basket", "size", struct(items_df.columns).alias("member"))
    ).select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        col("a.baskets").alias("baskets_a"),
        col("b.baskets").alias("baskets_b"),
        bit_count(col("a.in_largest").bitwiseAND(col("b.in_largest"))).alias(
            "shared_largest"
        ),
    )
    counts_df = pairs_df.groupBy(pairs_df.columns).agg(
        (count("*") + col("shared_largest")).alias("together")
    )
    frequent_df = counts_df.where(col("together") >= min_baskets)
    return frequent_df.select("item_a", "item_b", "together", "baskets_a", "baskets_b")


def _pairs_by_tile(df: DataFrame) -> DataFrame:
    """Generate each basket's item pairs by hashing items into blocks and crossing each pair of blocks (a tile)."""
    num_blocks = ceil(col("size") / ITEMS_PER_BLOCK).cast("int")
    replicated_df = df.select(
        "basket",
        "member",
        pmod(F.hash("member.item"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    block, partner = col("block"), col("partner")
    tiles_df = replicated_df.groupBy(
        "basket", least(block, partner), greatest(block, partner)
    ).agg(
        collect_list(when(block <= partner, col("member"))).alias("firsts"),
        collect_list(when(block > partner, col("member"))).alias("seconds"),
        F.max(block == partner).alias("one_block"),
    )
    second_items = (
        when(col("one_block"), col("firsts")).otherwise(col("seconds")).alias("seconds")
    )
    exploded_df = tiles_df.select(
        "one_block", second_items, explode("firsts").alias("first")
    )
    pairs_df = exploded_df.select(
        "one_block", "first", explode("seconds").alias("second")
    )
    is_ordered = col("first.item") < col("second.item")
    return pairs_df.where(is_ordered | ~col("one_block")).select(
        when(is_ordered, col("first")).otherwise(col("second")).alias("a"),
        when(is_ordered, col("second")).otherwise(col("first")).alias("b"),
    )
