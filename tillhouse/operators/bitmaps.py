"""Exact sets of integer ids stored as bitmaps, for testing membership in a large table without a shuffle.

Auto-increment ids are dense, so a hundred million of them take 15 MB. A bitmap has one row per non-empty block of
ids, so sparse ids make it large. In that case no bitmap is built, and the caller falls back to a regular join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    getbit,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.names import column
from tillhouse.operators.sizes import HASHED_ROW_BYTES, broadcast_limit

WORD_BITS, BLOCK_BITS = 6, 12
WORDS_PER_BLOCK = 2 ** (BLOCK_BITS - WORD_BITS)
BLOCK_BYTES = 8 * WORDS_PER_BLOCK + 2 * HASHED_ROW_BYTES


def _bit_position(key: str) -> tuple[Column, Column, Column]:
    """Return an id's block, word index within the block and bit index within the word. Null gets its own block."""
    id_value = column(key).cast("bigint")
    offset = coalesce(id_value.bitwiseAND(2**BLOCK_BITS - 1).cast("int"), lit(0))
    return (
        shiftright(id_value, BLOCK_BITS),
        shiftright(offset, WORD_BITS),
        offset.bitwiseAND(2**WORD_BITS - 1),
    )


def is_integral_column(df: DataFrame, key: str) -> bool:
    return isinstance(df.select(column(key)).schema[0].dataType, IntegralType)


def build_bitmap(ids: DataFrame, key: str, headroom: int) -> DataFrame | None:
    """Build a bitmap of ``key``, or return None if it is not integral or over ``headroom`` times the broadcast limit."""
    block, word, bit = _bit_position(key)
    max_blocks = headroom * broadcast_limit(ids) // BLOCK_BYTES
    if (
        max_blocks < 1
        or not is_integral_column(ids, key)
        or ids.select(block).distinct().count() > max_blocks
    ):
        return None
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    words = ids.groupBy(block.alias("_block"), word.alias("_word")).agg(
        bits.alias("_bits")
    )
    blocks = words.groupBy("_block").agg(
        map_from_entries(collect_list(struct("_word", "_bits"))).alias("_set")
    )
    word_indices = sequence(lit(0), lit(WORDS_PER_BLOCK - 1))
    dense_words = transform(
        word_indices, lambda index: coalesce(try_element_at("_set", index), lit(0))
    )
    return blocks.select("_block", dense_words.alias("_words"))


def join_bitmap(df: DataFrame, bitmap: DataFrame, key: str, how: str) -> DataFrame:
    """Join each row of ``df`` to the row of ``bitmap`` that contains its ``key``, using null-safe equality."""
    block, word, bit = _bit_position(key)
    condition = [col("_block").eqNullSafe(block), getbit(get("_words", word), bit) == 1]
    return df.join(broadcast(bitmap), condition, how).drop("_block", "_words")
