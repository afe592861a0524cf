"""Pre-filter rows before a shuffle with a Bloom filter of the keys that a later join will match.

This is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007):
all bits of a key are in one 64-bit word. It can therefore be built with an aggregate and probed with a join on the
word index, within the query that uses it. Only non-zero words are stored as rows, so a filter of a few keys is tiny.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of rows in a filter, regardless of key count: 32 MB of values. The false positive rate is about 1%
# at ten million keys. More keys make the filter less selective, but never cause false negatives.
FILTER_WORDS = 2**21
BITS_PER_KEY = 4


def _word_and_bits(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    positions = (
        shiftrightunsigned(key_hash, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (call_function("shiftleft", one, pos) for pos in positions),
    )
    return shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words, mask


def apply_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys_df``, plus some false positives, without shuffling ``df``."""
    word, mask = _word_and_bits(col(key).try_cast(df.schema[key].dataType), num_words)
    bloom = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom),
        [col("_word") == word, mask.bitwiseAND(col("_bits")) == mask],
        "left_semi",
    )
