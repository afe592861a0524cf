"""Table size estimates and the decisions based on them. They affect the execution plan, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Per-row overhead in a hash table, excluding the row's values.
HASHED_ROW_BYTES = 48
# Spark's broadcast limit applies to compressed file size. In memory, a table is allowed this multiple of the limit.
BROADCAST_HEADROOM = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a scan, or a loose upper bound for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables of ``df``, before column pruning."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def row_bytes(df: DataFrame) -> int:
    """Estimate the size of one row in task memory."""
    return df._jdf.schema().defaultSize() + HASHED_ROW_BYTES


def _hash_table_bytes(table: DataFrame) -> int:
    return table.count() * row_bytes(table)


def fits_broadcast(table: DataFrame, headroom: int = BROADCAST_HEADROOM) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``, and within ``headroom`` times it in memory.

    Spark takes a column for its share of the file's width, so millions of keys of a wide table pass for a few
    megabytes. Where only that brings a table under the limit, its rows are counted.
    """
    limit = broadcast_limit(table)
    if estimated_bytes(table) > limit:
        return False
    return scanned_bytes(table) <= limit or _hash_table_bytes(table) <= headroom * limit


def fits_in_memory(table: DataFrame) -> bool:
    """Return whether ``table`` fits the broadcast memory budget, even if its files exceed Spark's broadcast limit."""
    max_bytes = BROADCAST_HEADROOM * broadcast_limit(table)
    return fits_broadcast(table) or (
        estimated_bytes(table) <= max_bytes and _hash_table_bytes(table) <= max_bytes
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark would otherwise consider ``table`` small enough to broadcast."""
    return (
        table.hint("merge")
        if estimated_bytes(table) <= broadcast_limit(table)
        else table
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
