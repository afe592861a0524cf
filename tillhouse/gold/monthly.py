"""Order lines partitioned by month. Changes overwrite only the affected partitions."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.dates import null_safe_isin
from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import LINE_ID, ORDER_ID
from tillhouse.operators.changes import apply_all_changes, with_ids, without_keys
from tillhouse.sources.catalog import Catalog, Overlay
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake
from tillhouse.sources.partitions import PartitionedTable
from tillhouse.sources.scratch import materialize, own_scratch

MONTH_COLUMN = "order_month"
INCREMENTAL_TABLES = ("order_detail", "order_header")
LINE_COLUMNS = (
    LINE_ID,
    ORDER_ID,
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
)


def lines_with_month(catalog: Catalog) -> DataFrame:
    """Return the source order lines with their order date and order month."""
    line_attributes = (
        "line_product_id" if name == "product_id" else name for name in LINE_COLUMNS
    )
    lines_df = build_operational_model(catalog).lines(
        *line_attributes, "order_date", "order_month_start"
    )
    return lines_df.toDF(*LINE_COLUMNS, "order_date", MONTH_COLUMN)


def overwrite_affected_months(
    table: PartitionedTable,
    changes: Catalog,
    current: Catalog,
    last_batch_no: int | None = None,
) -> set[date | None]:
    """Apply the changes and return the months that contain an affected line before or after the update.

    ``current`` provides the order headers with the changes applied. Only affected lines are joined to them.
    Other lines in an affected partition are copied unchanged, and no other partition is written.
    """
    existing_df = table.read()
    line_changes_df = changes.read("order_detail")
    header_changes_df = changes.read("order_header")
    changed_order_lines_df = materialize(
        with_ids(existing_df, header_changes_df, ORDER_ID, spread_by=[LINE_ID])
    )
    affected_df = apply_all_changes(
        changed_order_lines_df.select(*LINE_COLUMNS),
        line_changes_df.select(*LINE_COLUMNS, "batch_no"),
    )
    affected_df = materialize(affected_df)
    headers_df = with_ids(current.read("order_header"), affected_df, ORDER_ID)
    rebuilt_df = materialize(
        lines_with_month(Overlay(order_detail=affected_df, order_header=headers_df))
    )

    before_and_after_dfs = (
        changed_order_lines_df,
        with_ids(existing_df, line_changes_df, LINE_ID),
        rebuilt_df,
    )
    months_df = reduce(
        DataFrame.union, (df.select(MONTH_COLUMN) for df in before_and_after_dfs)
    ).distinct()
    affected_months = {row[MONTH_COLUMN] for row in months_df.collect()}
    unchanged_df = without_keys(
        existing_df.where(null_safe_isin(col(MONTH_COLUMN), affected_months)),
        rebuilt_df,
        [LINE_ID],
    )
    table.replace_partitions(
        unchanged_df.unionByName(rebuilt_df), affected_months, last_batch_no
    )
    return affected_months


def _aggregate_by_month(table: PartitionedTable, suffix: str) -> DataFrame:
    aggregations = count("*").alias(f"lines_{suffix}"), F.sum("line_total").alias(
        f"revenue_{suffix}"
    )
    return table.read().groupBy(MONTH_COLUMN).agg(*aggregations)


def gold_fact_month_replacement(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Create the month-partitioned table if missing, apply pending extracts, and report monthly before/after totals."""
    exports = ExportCatalog(spark, source_dir)
    table = PartitionedTable(
        Lake.at(spark, lake_dir).gold.location / "monthly_sales", MONTH_COLUMN, LINE_ID
    )
    if not table.exists():
        table.replace(lines_with_month(exports))
    before_df = materialize(_aggregate_by_month(table, "before"))

    affected_months = set()
    if pending_batches := exports.extract_numbers(
        INCREMENTAL_TABLES, after=table.progress()
    ):
        current = exports.after_all_extracts(
            ["order_header"], through=pending_batches[-1]
        )
        with own_scratch(spark):
            affected_months = overwrite_affected_months(
                table,
                exports.delivered(pending_batches, INCREMENTAL_TABLES),
                current,
                pending_batches[-1],
            )

    totals_df = before_df.unionByName(
        _aggregate_by_month(table, "after"), allowMissingColumns=True
    )
    return totals_df.groupBy(MONTH_COLUMN).agg(
        null_safe_isin(col(MONTH_COLUMN), affected_months).alias("touched"),
        *(
            coalesce(F.max(name), lit(0)).alias(name)
            for name in ("lines_before", "lines_after")
        ),
        *(F.max(name).alias(name) for name in ("revenue_before", "revenue_after")),
    )
