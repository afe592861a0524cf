"""Approximate aggregations using sketches, which shuffle a few kilobytes per group instead of every key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from tillhouse.model import open_sales
from tillhouse.model.sales import ORDER_ID, SalesModel
from tillhouse.sources.lake import Lake, open_catalog

# 2 ** 14 buckets give distinct counts a standard error of 0.8%; low cardinalities are nearly exact.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)
# This many counters keep the error in a product's estimated line count below 0.04% of all lines.
MAX_TRACKED_PRODUCTS = 10_000
# Midpoint between 0.5% of lines (definitely frequent) and 0.25% (definitely not frequent below this).
MIN_FREQUENT_SHARE = 0.00375


def _approx_distinct_count(col_name: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(col_name, HLL_LG_CONFIG_K))


def approx_orders_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and active customers by category and month, alongside exact line counts."""
    lines = open_sales(spark, data_dir).lines(
        "category_name", "order_month_start", ORDER_ID, "customer_id"
    )
    has_null_customer = F.max(col("customer_id").isNull().cast("int"))
    return lines.groupBy(
        "category_name", col("order_month_start").alias("order_month")
    ).agg(
        count("*").alias("line_count"),
        _approx_distinct_count(ORDER_ID).alias("orders_estimate"),
        (_approx_distinct_count("customer_id") + has_null_customer).alias(
            "customers_estimate"
        ),
    )


def build_daily_buyer_sketches(sales: SalesModel) -> DataFrame:
    """Build a theta sketch of customer ids, ``buyers``, per ``order_date``. Each sketch is at most 128 KB."""
    orders = sales.order_totals(
        "order_date", "customer_id", totals=["line_count"]
    ).dropna()
    return orders.groupBy("order_date").agg(
        theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers")
    )


def estimate_customers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, quarter, year and overall using only the daily sketches.

    A theta sketch retains the smallest hashes, so merging is idempotent and order-independent.
    """
    periods = {
        grain: trunc("order_date", grain) for grain in ("month", "quarter", "year")
    }
    periods["all"] = lit(None).cast("date")
    period_structs = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    )
    return (
        daily_sketches.select("*", inline(array(*period_structs)))
        .groupBy("grain", "period_start")
        .agg(
            size(collect_set("order_date")).cast("bigint").alias("sales_days"),
            theta_sketch_estimate(theta_union_agg("buyers", HLL_LG_CONFIG_K)).alias(
                "customers_estimate"
            ),
        )
    )


def approx_customers_from_daily_summaries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write daily buyer sketches to Gold and estimate distinct customers per period without rescanning sales."""
    daily_sketches = build_daily_buyer_sketches(open_sales(spark, data_dir))
    return estimate_customers_by_period(
        Lake.at(spark, lake_dir).gold.table("daily_buyers").replace(daily_sketches)
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by shipping country and channel."""
    group_cols = ["ship_country_region", "online_order_flag"]
    orders = (
        open_sales(spark, data_dir)
        .order_totals(*group_cols, totals=["revenue"])
        .dropna(subset="revenue")
    )
    estimates = percentile_approx(
        "revenue", [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    # The sketch stores doubles, so clamp each estimate to the observed range to guard against rounding error.
    percentile_cols = (
        least(greatest(estimates[index], F.min("revenue")), F.max("revenue")).alias(
            f"p{percentile}_value"
        )
        for index, percentile in enumerate(PERCENTILES)
    )
    return orders.groupBy(*group_cols).agg(
        count("*").alias("orders_count"), *percentile_cols
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent products (heavy hitters) and their estimated line counts in one pass. Reads exports or Bronze."""
    lines = (
        open_catalog(spark, data_dir).read("order_detail").dropna(subset="product_id")
    )
    max_candidates = int(2 / MIN_FREQUENT_SHARE)
    top_k = call_function(
        "approx_top_k", "product_id", lit(max_candidates), lit(MAX_TRACKED_PRODUCTS)
    )
    sketch = lines.agg(top_k.alias("heaviest"), count("*").alias("total_lines"))
    products = sketch.select(inline("heaviest"), "total_lines").toDF(
        "product_id", "lines_estimate", "total_lines"
    )
    return products.where(
        col("lines_estimate") >= MIN_FREQUENT_SHARE * col("total_lines")
    )
