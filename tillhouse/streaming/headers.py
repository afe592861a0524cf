"""Streaming jobs over the order header change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    exists,
    get,
    lit,
    size,
    sort_array,
    struct,
    window,
)

from tillhouse.model.sales import ORDER_ID
from tillhouse.operators.changes import as_initial_batch, filter_newer_changes
from tillhouse.plans.manifest import WATERMARK_COLUMN
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake, StoredTable
from tillhouse.sources.scratch import create_small_dataframe
from tillhouse.streaming.feeds import process_available_batches, read_feed

HEADER_FEED = "order_header_changes"
PARTS_PER_CHANGE = 1024


def _upsert_stream_results(
    table: StoredTable, results_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into ``table``. The write is idempotent."""
    process_available_batches(
        results_df, lambda batch_df, _: table.upsert(batch_df, keys), table.location
    )
    return (
        table.read()
        if table.exists()
        else create_small_dataframe(results_df.sparkSession, [], results_df.schema)
    )


def stream_bronze_upsert(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert header changes into Bronze, keeping the latest version by timestamp and breaking ties by ``batch_no``.

    Only versions newer than the stored one are written, so stale and duplicate rows have no effect.
    """
    table = Lake.at(spark, lake_dir).bronze.table("streamed_order_header")
    if not table.exists():
        table.replace(
            as_initial_batch(ExportCatalog(spark, source_dir).read("order_header"))
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            filter_newer_changes(
                batch_df, table.read(), ORDER_ID, [WATERMARK_COLUMN, "batch_no"]
            ),
            [ORDER_ID],
        )

    process_available_batches(
        read_feed(spark, feed_dir or source_dir, HEADER_FEED),
        process_batch,
        table.location,
    )
    return table.read()


def stream_header_change_windows(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count distinct changes per status in 24-hour event-time windows that slide every 6 hours.

    Backdated changes can fall in any window, so no watermark is set and the state retains every change seen.
    """
    # Streaming distinct has no partial aggregation before the shuffle, so salt first to avoid skew from duplicates.
    salt = (col("_metadata.row_index") % PARTS_PER_CHANGE).alias("part")
    salted_df = (
        read_feed(spark, source_dir, HEADER_FEED)
        .select(ORDER_ID, WATERMARK_COLUMN, "order_status", salt)
        .dropna(subset=WATERMARK_COLUMN)
    )
    changes_df = salted_df.distinct().drop("part").distinct()
    windowed_df = changes_df.groupBy(
        window(WATERMARK_COLUMN, "24 hours", "6 hours"), "order_status"
    ).agg(
        count("*").alias("change_count"),
        F.min(WATERMARK_COLUMN).alias("first_stamp"),
        F.max(WATERMARK_COLUMN).alias("last_stamp"),
    )
    bounds = (
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    )
    table = Lake.at(spark, lake_dir).gold.table("header_change_windows")
    return _upsert_stream_results(
        table,
        windowed_df.select(*bounds, "*").drop("window"),
        ["window_start", "order_status"],
    )


def _build_order_progress_columns(versions: Column) -> list[Column]:
    """Build columns summarizing an order's status history from its versions, sorted by ``batch_no``."""
    statuses = versions["order_status"]
    status_changes = F.filter(
        statuses, lambda status, i: (i > 0) & ~status.eqNullSafe(get(statuses, i - 1))
    )
    shipped_batch_no = array_min(
        F.filter(versions, lambda version: version["shipped"])["batch_no"]
    )
    is_withdrawn = exists(
        versions,
        lambda version: ~version["shipped"] & (version["batch_no"] > shipped_batch_no),
    )
    return [
        size(versions).alias("version_count"),
        element_at(statuses, 1).alias("first_status"),
        element_at(statuses, -1).alias("last_status"),
        size(status_changes).alias("status_changes"),
        shipped_batch_no.alias("shipped_batch_no"),
        coalesce(is_withdrawn, lit(False)).alias("ship_date_withdrawn"),
    ]


def stream_order_progress(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track each order's status history and whether its ship date was set and later cleared.

    The state holds each order's set of versions, at most one per extract, so late versions are ordered correctly.
    """
    version = struct(
        "batch_no", "order_status", col("ship_date").isNotNull().alias("shipped")
    )
    changes_by_order = read_feed(spark, source_dir, HEADER_FEED).groupBy(ORDER_ID)
    versions_df = changes_by_order.agg(
        sort_array(collect_set(version)).alias("versions")
    )
    table = Lake.at(spark, lake_dir).gold.table("order_progress")
    return _upsert_stream_results(
        table,
        versions_df.select(ORDER_ID, *_build_order_progress_columns(col("versions"))),
        [ORDER_ID],
    )
