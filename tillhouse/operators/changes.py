"""Choosing among the versions of a row, and merging changed rows into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.functions.names import column
from tillhouse.operators.bitmaps import build_bitmap, is_integral_column, join_bitmap
from tillhouse.operators.joins import join_null_safe, lookup
from tillhouse.operators.sizes import fits_broadcast, disable_broadcast

# Every reader of a changed table holds its own copy of the changed keys, and several read at once.
KEYS_HEADROOM = 4


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """One whole row per key: the greatest by ``order_by``, null being smallest.

    The other columns break ties, so a retried task picks the same row. As an aggregate, it thins out a key
    that repeats very often before the shuffle.
    """
    ranked = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    if not ranked:
        return rows.distinct()
    winners = rows.groupBy(*map(column, keys)).agg(
        F.max(struct(*map(column, ranked))).alias("_winner")
    )
    return winners.select(
        [
            column(name) if name in keys else col("_winner")[name].alias(name)
            for name in rows.columns
        ]
    )


def _try_build_key_bitmap(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """The keys of ``others`` as a bitmap, if they are too many to broadcast as they are and it can take their place."""
    if (
        len(keys) > 1
        or not is_integral_column(rows, keys[0])
        or fits_broadcast(others, KEYS_HEADROOM)
    ):
        return None
    return build_bitmap(others, keys[0], KEYS_HEADROOM)


def with_ids(
    rows: DataFrame,
    others: DataFrame,
    id_column: str,
    spread_by: Sequence[str] = (),
    *,
    packed: bool = False,
) -> DataFrame:
    """The rows whose id occurs in ``others``. Where many rows can share an id, ``spread_by`` tells them apart.

    Ids grow with time and changes concern recent rows, so the lowest id of ``others`` lets Parquet's statistics
    skip most of an old table unread. ``packed`` spends a pass over the ids to see if they can be broadcast as a
    bitmap, which pays where ``rows`` are many or wide.
    """
    recent = rows.where(col(id_column) >= others.agg(F.min(id_column)).scalar())
    if (
        packed
        and (
            bitmap := _try_build_key_bitmap(rows, others.select(id_column), [id_column])
        )
        is not None
    ):
        return join_bitmap(recent, bitmap, id_column, "left_semi")
    return lookup(
        recent,
        others.select(id_column).distinct(),
        id_column,
        spread_by=spread_by,
        how="left_semi",
    )


def flag_matching_ids(
    rows: DataFrame,
    others: DataFrame,
    id_column: str,
    mark: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """All ``rows``, with a column ``mark`` that is true if their id occurs in ``others`` and null if not."""
    ids = others.select(id_column).dropna()
    if (bitmap := _try_build_key_bitmap(rows, ids, [id_column])) is not None:
        return join_bitmap(rows, bitmap.withColumn(mark, lit(True)), id_column, "left")
    return lookup(
        rows, ids.distinct().withColumn(mark, lit(True)), id_column, spread_by=spread_by
    )


def with_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], *, packed: bool = False
) -> DataFrame:
    """The rows whose key occurs in ``others``, null equalling null. Parquet skips what lies outside their range."""
    others, key = others.select(*map(column, keys)), column(keys[0])
    lowest, highest = (others.agg(extreme(key)).scalar() for extreme in (F.min, F.max))
    within_reach = rows.where(((key >= lowest) & (key <= highest)) | key.isNull())
    if packed and (bitmap := _try_build_key_bitmap(rows, others, keys)) is not None:
        return join_bitmap(within_reach, bitmap, keys[0], "left_semi")
    wanted = (
        others.distinct()
        if fits_broadcast(others, KEYS_HEADROOM)
        else disable_broadcast(others.distinct())
    )
    return join_null_safe(within_reach, wanted, keys, "left_semi")


def without_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], *, packed: bool = False
) -> DataFrame:
    """The rows whose key does not occur in ``others``, null equalling null.

    Where the join needs a shuffle, the rows below the lowest key of ``others``, most of an old table, go past it.
    """
    others = others.select(*map(column, keys))
    if fits_broadcast(others, KEYS_HEADROOM):
        return join_null_safe(rows, others, keys, "left_anti")
    if packed and (bitmap := _try_build_key_bitmap(rows, others, keys)) is not None:
        return join_bitmap(rows, bitmap, keys[0], "left_anti")
    key = column(keys[0])
    lowest = others.agg(F.min(key)).scalar()
    out_of_reach = rows.where(coalesce(key < lowest, key.isNotNull()))
    within_reach = rows.where((key >= lowest) | key.isNull())
    return out_of_reach.union(
        join_null_safe(
            within_reach, disable_broadcast(others.distinct()), keys, "left_anti"
        )
    )


def deduplicate_by_latest_batch(changes: DataFrame, key: str) -> DataFrame:
    """Each key's row from the last extract that delivered it, whatever its stamp."""
    return get_latest_per_key(changes, [key], ["batch_no"])


def apply_all_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """A source table, keyed by its first column, as it stands after all its extracts."""
    key = table.columns[0]
    unchanged = without_keys(table, changes, [key], packed=True)
    return unchanged.unionByName(
        deduplicate_by_latest_batch(changes, key).drop("batch_no")
    )


def as_initial_batch(table: DataFrame) -> DataFrame:
    """A source table in the shape of its extracts: a null ``batch_no`` sorts before all of theirs."""
    return table.withColumn("batch_no", lit(None).cast("int"))


def filter_newer_changes(
    changes: DataFrame, stored: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Each id's greatest change by ``order_by``, null being smallest, unless the stored row is at least as great."""
    versions = with_ids(stored, changes, id_column).select(
        id_column, struct(*order_by).alias("_stored")
    )
    compared = get_latest_per_key(changes, [id_column], order_by).join(
        versions, id_column, "left"
    )
    return compared.where(
        coalesce(struct(*order_by) > col("_stored"), lit(True))
    ).select(changes.columns)
