"""Amount reconciliation checks that show why revenue uses only line totals, and how reliable those totals are."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tillhouse.functions.amounts import AMOUNT_TYPE
from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import LINE_ID, ORDER_ID
from tillhouse.sources.lake import open_catalog

ONE_CENT = Decimal("0.01")


def reconcile_order_totals(
    spark: SparkSession, source_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return each order's subtotal minus its line totals, labeled 'match', 'mismatch', 'no_lines' or 'unknown'."""
    catalog = open_catalog(spark, source_dir)
    line_totals = (
        build_operational_model(catalog)
        .order_totals()
        .withColumnRenamed("revenue", "lines_total")
    )
    diff = (col("sub_total") - col("lines_total")).cast(AMOUNT_TYPE)
    outcome = (
        when(col("line_count").isNull(), "no_lines")
        .when(diff.isNull(), "unknown")
        .when(F.abs(diff) > tolerance, "mismatch")
        .otherwise("match")
    )
    orders = catalog.read("order_header").join(line_totals, ORDER_ID, "left")
    line_count = coalesce("line_count", lit(0)).alias("line_count")
    return orders.select(
        ORDER_ID,
        "sub_total",
        line_count,
        "lines_total",
        diff.alias("gap"),
        outcome.alias("outcome"),
    )


def reconcile_totals_summary(
    spark: SparkSession, source_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Summarize reconciliation in one row: order counts, the largest difference and its order, and the net difference."""
    diff, outcome = col("gap"), col("outcome")
    max_diff_order = F.min(when(diff.isNotNull(), struct(-F.abs(diff), ORDER_ID)))
    return reconcile_order_totals(spark, source_dir, tolerance).agg(
        count("*").alias("order_count"),
        count_if(outcome == "no_lines").alias("orders_without_lines"),
        count(diff).alias("compared_orders"),
        count_if(outcome == "mismatch").alias("mismatched_orders"),
        F.max(F.abs(diff)).alias("largest_gap"),
        max_diff_order[ORDER_ID].alias("worst_order_id"),
        F.sum(diff).alias("net_gap"),
    )


def line_total_audit(
    spark: SparkSession, source_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Validate line totals against ``quantity * price * (1 - discount)`` and aggregate by outcome.

    The outcome is 'match', 'mismatch', 'no_total' (the line can be priced but has no total, so every report omits
    its revenue) or 'no_price' (the expected total cannot be computed). A null discount is treated as zero.
    """
    lines = open_catalog(spark, source_dir).read("order_detail")
    gross = col("order_qty") * col("unit_price")
    actual_total = col("line_total")
    expected_total = (gross * (1 - coalesce("unit_price_discount", lit(0)))).cast(
        AMOUNT_TYPE
    )
    outcome = (
        when(gross.isNull(), "no_price")
        .when(actual_total.isNull(), "no_total")
        .when(F.abs(actual_total - expected_total) > tolerance, "mismatch")
        .otherwise("match")
    )
    return lines.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("line_count"),
        F.sum(actual_total).alias("revenue"),
        F.sum(expected_total).alias("priced_revenue"),
    )


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate lines: those with the same order, product, quantity, price, discount and total.

    Silver does not deduplicate them; ``repeated_revenue`` is the revenue the extra lines add to every report.
    """
    match_cols = [
        ORDER_ID,
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
    ]
    lines = open_catalog(spark, source_dir).read("order_detail")
    groups = lines.groupBy(*match_cols).agg(
        F.min(LINE_ID).alias("first_line_id"), count("*").alias("copies")
    )
    duplicate_revenue = (
        (col("line_total") * (col("copies") - 1))
        .cast(AMOUNT_TYPE)
        .alias("repeated_revenue")
    )
    return groups.where(col("copies") > 1).select(
        "first_line_id", *match_cols, "copies", duplicate_revenue
    )
