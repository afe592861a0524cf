"""Many-to-one joins that keep tasks balanced when the join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from tillhouse.functions.names import column
from tillhouse.operators.sizes import (
    fits_broadcast,
    disable_broadcast,
    shuffle_partitions,
)

SAMPLE_FRACTION = 0.05
# Keys outside the 100 most frequent each account for under 1% of the rows, and are not salted.
MAX_SALTED_KEYS = 100
SALTS_PER_PARTITION = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def compute_hot_key_salts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping of key hash to salt count for the keys that would skew a shuffle partition.

    A single pass over the key columns builds a frequent-items sketch, and only the sketch is shuffled.
    """
    partitions = shuffle_partitions(df)
    hashes = df.select(xxhash64(*keys).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=1
    )
    top_keys = call_function(
        "approx_top_k", "key_hash", lit(MAX_SALTED_KEYS), lit(40 * MAX_SALTED_KEYS)
    )
    total, counts = hashes.agg(F.count("*"), top_keys).first()
    salt_counts = {
        key_hash: math.floor(SALTS_PER_PARTITION * partitions * count / total)
        for key_hash, count in counts
    }
    return {
        key_hash: num_salts
        for key_hash, num_salts in salt_counts.items()
        if num_salts > 1
    }


def salt_count(
    df: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int]
) -> Column:
    """Return the salt count for a row's key, defaulting to 1. Keys are cast to their types in ``df`` before hashing."""
    if not salt_counts:
        return lit(1)
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    counts_by_hash = create_map(
        *map(lit, chain.from_iterable(salt_counts.items()))
    ).cast("map<bigint,int>")
    return coalesce(try_element_at(counts_by_hash, key_hash), lit(1))


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: Sequence[str],
    keys_from: DataFrame | None = None,
    null_safe: bool = False,
    how: str = "left",
) -> DataFrame:
    """Join each row of ``df`` to the row of ``table`` that matches on the join keys ``on``.

    A table within Spark's broadcast limit is joined directly. Otherwise the hot keys of ``df``, including null,
    are salted: their rows are distributed by a hash of ``spread_by``, the columns that distinguish them, and the
    matching ``table`` row is replicated for each salt. The salt is deterministic per row, so task retries are safe,
    and the result matches a regular join whichever keys are detected as hot. ``keys_from`` supplies a cheaper
    DataFrame for detecting them, such as ``df`` before its upstream joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    is_large = not fits_broadcast(table)
    if is_large and not set(spread_by) <= set(keys):
        if salt_counts := compute_hot_key_salts(
            df if keys_from is None else keys_from, keys
        ):
            num_salts = salt_count(df, keys, salt_counts)
            df = df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
            table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
            keys.append("_salt")
    table = disable_broadcast(table) if is_large else table
    joined = (
        join_null_safe(df, table, keys, how) if null_safe else df.join(table, keys, how)
    )
    return joined.drop("_salt")
