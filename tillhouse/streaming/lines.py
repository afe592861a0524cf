"""Streaming jobs over the order line feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline_outer, lit, struct, when

from tillhouse.model.operational import CUSTOMER, SHIP_ADDRESS, build_operational_model
from tillhouse.model.sales import LINE_ID, ORDER_ID
from tillhouse.operators.changes import as_initial_batch, filter_newer_changes, with_ids
from tillhouse.operators.joins import join_null_safe, lookup
from tillhouse.plans.manifest import WATERMARK_COLUMN
from tillhouse.silver.incremental import narrowed_to
from tillhouse.sources.catalog import Catalog, Overlay
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize, create_small_dataframe
from tillhouse.streaming.feeds import process_available_batches, read_feed
from tillhouse.streaming.headers import HEADER_FEED

LINE_FEED = "order_detail_changes"

ENRICHED_COLUMNS = (
    "sales_order_detail_id",
    "sales_order_id",
    "order_date",
    "days_to_ship",
    "order_qty",
    "line_total",
    "is_discounted",
    "price_vs_list",
    "product_id",
    "product_name",
    "color",
    "category_name",
    "customer_id",
    "sales_person",
    "ship_country_region",
)

MATCH_WINDOW = timedelta(days=7)


def stream_silver_lines(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Enrich incoming order lines using the Silver rules and append them to a table.

    Each micro-batch joins only the orders, customers and addresses it references. The batch ID is committed with
    the rows, so a batch replayed after a failure is not appended twice.
    """
    exports = ExportCatalog(spark, source_dir)
    table = Lake.at(spark, lake_dir).silver.table("streamed_lines")
    feed_df = read_feed(spark, feed_dir or source_dir, "order_detail")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress() != batch_id:
            table.append(enrich_lines(materialize(batch_df), exports), batch_id)

    process_available_batches(feed_df, process_batch, table.location)
    return (
        table.read()
        if table.exists()
        else enrich_lines(create_small_dataframe(spark, [], feed_df.schema), exports)
    )


def enrich_lines(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Enrich order lines with their attributes, filtering large tables to the referenced keys before joining."""
    catalog = narrowed_to(lines_df, catalog)
    headers_df = catalog.read("order_header")
    filtered_dimensions = {
        link.table: with_ids(
            catalog.read(link.table),
            headers_df.select(col(link.key).alias(link.target)),
            link.target,
        )
        for link in (CUSTOMER, SHIP_ADDRESS)
    }
    return build_operational_model(Overlay(catalog, **filtered_dimensions)).lines(
        *ENRICHED_COLUMNS
    )


def _compute_product_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
    """Compute each line's signed delta to its product totals. Non-null counts distinguish a sum of 0 from null."""
    return lines_df.select(
        "product_id",
        lit(sign).cast("bigint").alias("line_count"),
        (sign * col("order_qty").cast("bigint")).alias("quantity"),
        (sign * col("line_total")).alias("revenue"),
        when(col("order_qty").isNull(), 0).otherwise(sign).alias("quantities"),
        when(col("line_total").isNull(), 0).otherwise(sign).alias("revenues"),
    )


def _sum_product_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in deltas_df.columns[1:])
    )
    count_cols = {"quantity": "quantities", "revenue": "revenues"}
    nullable_sums = {
        sum_col: when(col(count_col) > 0, col(sum_col))
        for sum_col, count_col in count_cols.items()
    }
    return totals_df.withColumns(nullable_sums)


def stream_product_revenue(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Maintain line count, quantity and revenue per product, retracting the previous values of corrected lines.

    The current version of each line is stored to compute retractions. Each micro-batch writes totals only for
    affected products. Totals are committed first, with the batch ID, so a batch replayed after a failure
    completes the line upsert without double counting.
    """
    lake = Lake.at(spark, lake_dir)
    line_cols = (LINE_ID, "product_id", "order_qty", "line_total", "batch_no")
    lines_table = lake.silver.table("current_lines")
    totals_table = lake.gold.table("product_revenue")
    if not totals_table.exists():
        initial_lines_df = lines_table.replace(
            as_initial_batch(
                ExportCatalog(spark, source_dir).read("order_detail")
            ).select(*line_cols)
        )
        totals_table.replace(
            _sum_product_deltas(_compute_product_deltas(initial_lines_df, 1))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df = lines_table.read()
        updates_df = materialize(
            filter_newer_changes(batch_df, current_df, LINE_ID, ["batch_no"])
        )
        if totals_table.progress() != batch_id:
            deltas_df = _compute_product_deltas(updates_df, 1).union(
                _compute_product_deltas(with_ids(current_df, updates_df, LINE_ID), -1)
            )
            deltas_df = materialize(deltas_df)
            old_totals_df = join_null_safe(
                totals_table.read(),
                deltas_df.select("product_id").distinct(),
                ["product_id"],
                "left_semi",
            )
            new_totals_df = materialize(
                _sum_product_deltas(old_totals_df.union(deltas_df))
            )
            has_lines = col("line_count") > 0
            totals_table.upsert(
                new_totals_df.where(has_lines),
                ["product_id"],
                removed=new_totals_df.where(~has_lines),
                progress=batch_id,
            )
        lines_table.upsert(updates_df, [LINE_ID])

    process_available_batches(
        read_feed(spark, feed_dir or source_dir, LINE_FEED).select(*line_cols),
        process_batch,
        totals_table.location,
    )
    return totals_table.read().select("product_id", "line_count", "quantity", "revenue")


def stream_line_header_match(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Left join each line change to its order's header changes within a week, with nulls where none match.

    A stream-stream outer join requires a watermark, which would drop late rows, and keeps a large order's state
    in one task. Both sides are stored in tables instead. Each micro-batch matches its own lines and rematches the
    stored lines of orders with incoming headers. The result depends only on stored rows, so replay is idempotent.
    """
    silver = Lake.at(spark, lake_dir).silver
    headers_table = silver.table("header_versions")
    matches_table = silver.table("matched_line_versions")
    line_feed_df = read_feed(spark, source_dir, LINE_FEED).select(
        LINE_ID,
        ORDER_ID,
        col("batch_no").alias("line_batch_no"),
        col(WATERMARK_COLUMN).alias("line_modified"),
        "line_total",
    )
    header_feed_df = read_feed(spark, source_dir, HEADER_FEED).select(
        ORDER_ID,
        col("batch_no").alias("header_batch_no"),
        col(WATERMARK_COLUMN).alias("header_modified"),
        "sub_total",
    )
    line_key = [LINE_ID, "line_batch_no"]

    def match_headers(lines_df: DataFrame, header_versions_df: DataFrame) -> DataFrame:
        versions = collect_list(
            struct("header_batch_no", "header_modified", "sub_total")
        )
        order_versions_df = header_versions_df.groupBy(ORDER_ID).agg(
            versions.alias("versions")
        )
        line_modified = col("line_modified")
        headers_in_window = F.filter(
            "versions",
            lambda header: F.abs(header["header_modified"] - line_modified)
            <= lit(MATCH_WINDOW),
        )
        return lookup(lines_df, order_versions_df, ORDER_ID, spread_by=line_key).select(
            *line_feed_df.columns, headers_in_window.alias("headers")
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df.distinct())
        new_headers_df = batch_df.where(col(LINE_ID).isNull()).select(
            header_feed_df.columns
        )
        lines_df = batch_df.where(col(LINE_ID).isNotNull()).select(line_feed_df.columns)
        headers_table.upsert(new_headers_df, [ORDER_ID, "header_batch_no"])
        if matches_table.exists():
            affected_lines_df = with_ids(
                matches_table.read(), new_headers_df, ORDER_ID, spread_by=line_key
            )
            lines_df = materialize(
                lines_df.union(
                    affected_lines_df.select(line_feed_df.columns)
                ).distinct()
            )
        matches_table.upsert(
            match_headers(lines_df, with_ids(headers_table.read(), lines_df, ORDER_ID)),
            line_key,
        )

    process_available_batches(
        line_feed_df.unionByName(header_feed_df, allowMissingColumns=True),
        process_batch,
        matches_table.location,
    )
    if not matches_table.exists():
        matches_table.replace(
            match_headers(
                *(
                    create_small_dataframe(spark, [], feed_df.schema)
                    for feed_df in (line_feed_df, header_feed_df)
                )
            )
        )
    return matches_table.read().select(*line_feed_df.columns, inline_outer("headers"))
