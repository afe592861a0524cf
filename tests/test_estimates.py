"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_timestamp_ntz, when

from tests.comparing import assert_tables_equal, run_sql
from tillhouse.model.operational import build_operational_model
from tillhouse.reports import estimates
from tillhouse.sources.catalog import Overlay
from tillhouse.sources.scratch import materialize

ORDER_LINES_FROM_CLAUSE = """
    FROM order_detail
    LEFT JOIN order_header USING (sales_order_id)
    LEFT JOIN street_address ON address_id = ship_to_address_id
    LEFT JOIN product USING (product_id)
    LEFT JOIN product_category USING (product_category_id)
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def shop(request, data_root, awkward_shop, empty_shop):
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_shop,
        "empty": empty_shop,
    }[request.param]


def index_by_key(table, num_key_columns: int = 2) -> dict:
    records = [tuple(row.values()) for row in table.to_pylist()]
    return {record[:num_key_columns]: record[num_key_columns:] for record in records}


def is_close(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(3, 0.05 * exact)


def test_approx_orders_and_customers(spark, shop):
    approx = index_by_key(estimates.approx_orders_and_customers(spark, shop).toArrow())
    select_clause = "SELECT category_name, date_trunc('month', order_date)::DATE"
    count_exprs = (
        "count(*), count(DISTINCT sales_order_id), count(DISTINCT [customer_id])"
    )
    exact = index_by_key(
        run_sql(
            f"{select_clause}, {count_exprs} {ORDER_LINES_FROM_CLAUSE} GROUP BY ALL",
            shop,
        )
    )
    assert approx.keys() == exact.keys()
    for key, (line_count, order_count, customer_count) in exact.items():
        assert (
            approx[key][0] == line_count
            and is_close(approx[key][1], order_count)
            and is_close(approx[key][2], customer_count)
        )


def test_approx_customers_from_daily_summaries(spark, shop):
    approx = index_by_key(
        estimates.approx_customers_from_daily_summaries(spark, shop).toArrow()
    )
    select_clause = "SELECT grain, date_trunc(nullif(grain, 'all'), order_date)::DATE"
    count_exprs = "count(DISTINCT order_date::DATE), count(DISTINCT customer_id)"
    grains = "unnest(['month', 'quarter', 'year', 'all']) t (grain)"
    where_clause = "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL"
    exact = index_by_key(
        run_sql(
            f"{select_clause}, {count_exprs} {ORDER_LINES_FROM_CLAUSE}, {grains} {where_clause} GROUP BY ALL",
            shop,
        )
    )
    assert approx.keys() == exact.keys()
    for key, (day_count, customer_count) in exact.items():
        assert approx[key][0] == day_count and is_close(approx[key][1], customer_count)


def test_high_cardinality_sketches_stay_small_and_merge_idempotently(spark):
    orders_df = spark.range(400_000).select(
        col("id").alias("sales_order_id"),
        (col("id") % 250_000).alias("customer_id"),
        make_timestamp_ntz(
            *map(lit, (2008, 1)), col("id") % 3 + 1, *map(lit, (0, 0, 0))
        ).alias("order_date"),
    )
    model = build_operational_model(
        Overlay(order_detail=orders_df.select("sales_order_id"), order_header=orders_df)
    )
    sketches_df = materialize(estimates.build_daily_buyer_sketches(model))
    assert sketches_df.agg(F.max(length("buyers"))).first()[0] < 132 * 1024
    baseline_df = estimates.estimate_customers_by_period(sketches_df)
    assert all(
        is_close(row.customers_estimate, 250_000) for row in baseline_df.collect()
    )
    assert_tables_equal(
        estimates.estimate_customers_by_period(sketches_df.union(sketches_df.limit(1))),
        baseline_df,
    )


def test_approx_order_value_percentiles(spark, shop):
    approx = index_by_key(
        estimates.approx_order_value_percentiles(spark, shop).toArrow()
    )
    orders_query = f"SELECT country_region, online_order_flag, sales_order_id, sum(line_total) AS value {ORDER_LINES_FROM_CLAUSE} GROUP BY ALL"
    select_clause = "SELECT country_region, online_order_flag, list(value)"
    exact = index_by_key(
        run_sql(
            f"{select_clause} FROM ({orders_query}) WHERE value IS NOT NULL GROUP BY ALL",
            shop,
        )
    )
    assert approx.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, *percentiles = approx[key]
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert min(values) <= estimate <= max(values)
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * count - 1
            )


def assert_heavy_hitters(approx: dict, exact: dict) -> None:
    total = sum(line_count for (line_count,) in exact.values())
    assert {
        key for key, (line_count,) in exact.items() if line_count >= 0.005 * total
    } <= approx.keys()
    for key, (estimate, total_lines) in approx.items():
        assert total_lines == total and exact[key][0] >= 0.0025 * total
        assert abs(estimate - exact[key][0]) <= math.ceil(0.001 * total)


def test_approx_frequent_products(spark, shop):
    approx = index_by_key(estimates.approx_frequent_products(spark, shop).toArrow(), 1)
    counts_query = "SELECT product_id, count(*) FROM order_detail WHERE product_id IS NOT NULL GROUP BY ALL"
    assert_heavy_hitters(approx, index_by_key(run_sql(counts_query, shop), 1))


def test_approx_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    id_ = col("id")
    product_id = (
        when(id_ % 190 == 0, -1)
        .when(id_ % 410 == 1, -2)
        .when(id_ % 3 == 2, -3)
        .otherwise(id_)
    )
    lines_df = spark.range(300_000).select(product_id.alias("product_id"))
    lines_df.write.parquet(str(tmp_path / "order_detail.parquet"))
    approx = index_by_key(
        estimates.approx_frequent_products(spark, str(tmp_path)).toArrow(), 1
    )
    assert approx.keys() == {(-1,), (-3,)}
    assert_heavy_hitters(
        approx, index_by_key(lines_df.groupBy("product_id").count().toArrow(), 1)
    )
