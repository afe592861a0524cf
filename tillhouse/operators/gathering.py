"""Partition rows by a column of the table they reference, such as order lines by their order's customer.

A directory maps each id to one of 65,536 buckets, using two bytes per id. Both sides of a join look up their bucket
in it, so the result matches a regular join whatever it contains. Like a bitmap, it has one row per non-empty block of
ids, so sparse ids make it large. In that case no directory is built, and the caller falls back to a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from tillhouse.functions.names import column
from tillhouse.operators.bitmaps import is_integral_column
from tillhouse.operators.joins import compute_hot_key_salts, salt_count
from tillhouse.operators.sizes import (
    BROADCAST_HEADROOM,
    HASHED_ROW_BYTES,
    broadcast_limit,
)
from tillhouse.sources.layout import COMPRESSION
from tillhouse.sources.scratch import materialize

PART, SALT = "_part", "_salt"
PARTS, BLOCK_BITS = 2**16, 8
BLOCK_BYTES = 2 * 2**BLOCK_BITS + 2 * HASHED_ROW_BYTES


def _block_and_slot(key: str) -> tuple[Column, Column]:
    """Return an id's block and its slot within that block."""
    id_value = column(key).cast("bigint")
    return shiftright(id_value, BLOCK_BITS), id_value.bitwiseAND(
        2**BLOCK_BITS - 1
    ).cast("int")


def directory_of(table: DataFrame, key: str, bucket_by: str) -> DataFrame | None:
    """Map each ``key`` to a bucket, or return None if it is not integral or the directory is too large to broadcast.

    Rows with the same ``bucket_by`` value share a bucket, except for hot values, which are salted to avoid skew.
    """
    block, slot = _block_and_slot(key)
    max_blocks = BROADCAST_HEADROOM * broadcast_limit(table) // BLOCK_BYTES
    if (
        max_blocks < 1
        or not is_integral_column(table, key)
        or table.select(block).distinct().count() > max_blocks
    ):
        return None
    salt = pmod(
        F.hash(column(key)),
        salt_count(table, [bucket_by], compute_hot_key_salts(table, [bucket_by])),
    )
    bucket = (pmod(xxhash64(column(bucket_by), salt), lit(PARTS)) - PARTS // 2).cast(
        "smallint"
    )
    aggregates = collect_list(slot).alias("slot"), collect_list(bucket).alias("part")
    blocks = table.groupBy(block.alias("_block")).agg(*aggregates)
    slots = sequence(lit(0), lit(2**BLOCK_BITS - 1))
    dense_buckets = transform(
        slots,
        lambda index: get("part", (array_position("slot", index) - 1).cast("int")),
    )
    return materialize(
        blocks.select("_block", dense_buckets.alias("_parts")), COMPRESSION
    )


def copartition_for_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    directory: DataFrame,
    spread_by: Sequence[str],
    keys_from: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add ``PART`` and ``SALT`` to both sides. Joining on these and ``key`` is equivalent to joining on ``key`` alone.

    As in ``lookup``, a hot key's rows are salted across several buckets, and its ``table`` row is replicated to each.
    """
    block, slot = _block_and_slot(key)
    num_salts = salt_count(df, [key], compute_hot_key_salts(keys_from, [key]))

    def assign_bucket(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn(SALT, salt).join(
            broadcast(directory), col("_block") == block, "left"
        )
        bucket = coalesce(
            get("_parts", slot), pmod(F.hash(block, slot), lit(PARTS))
        ) + col(SALT)
        return joined.withColumn(PART, bucket).drop("_block", "_parts")

    row_salt = pmod(F.hash(*spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return assign_bucket(df, row_salt), assign_bucket(table, all_salts)
