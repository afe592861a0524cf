"""Tests that order headers and lines bucketed by order ID join without a shuffle, with broadcast joins disabled."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, when

from tests.comparing import (
    assert_tables_equal,
    get_physical_plan,
    measure_max_shuffle_rows,
)
from tests.shop import make_rows, write_shop
from tillhouse.bronze.loads import initial_load
from tillhouse.model.operational import build_operational_model
from tillhouse.plans.manifest import SALES_MANIFEST, bucketed_by_order
from tillhouse.quality.totals import reconcile_order_totals
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.layout import Layout

ORDERS, LINES, BUCKETS = 10_000, 40_000, 3
HEADER_COLUMNS = "sales_order_id customer_id order_status modified_date"
DETAIL_COLUMNS = "sales_order_detail_id sales_order_id line_total modified_date"


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset whose change batch updates the last header, reassigns the last line and inserts a new line."""
    created_at = datetime(2008, 7, 1)
    updated_at = datetime(2008, 7, 2)
    return write_shop(
        tmp_path_factory.mktemp("shop"),
        order_header=make_rows(
            HEADER_COLUMNS,
            *((order_id, order_id, 1, created_at) for order_id in range(ORDERS)),
        ),
        order_detail=make_rows(
            DETAIL_COLUMNS,
            *((line_id, line_id // 4, line_id, created_at) for line_id in range(LINES)),
        ),
        shop_customer=make_rows("customer_id sales_person", (7, "north")),
        order_header_changes=make_rows(
            f"{HEADER_COLUMNS} batch_no", (ORDERS - 1, 7, 5, updated_at, 1)
        ),
        order_detail_changes=make_rows(
            f"{DETAIL_COLUMNS} batch_no",
            (LINES - 1, 5, 0, updated_at, 1),
            (LINES, -1, 9, updated_at, 1),
        ),
    )


@pytest.fixture(scope="module")
def bronze(shuffling_spark, shop, tmp_path_factory):
    bronze = Lake.at(shuffling_spark, str(tmp_path_factory.mktemp("lake"))).bronze
    initial_load(
        ExportCatalog(shuffling_spark, shop),
        bronze,
        bucketed_by_order(SALES_MANIFEST, BUCKETS),
    )
    return bronze


def test_bucketed_aggregation_and_join_avoid_shuffle(shuffling_spark, shop, bronze):
    orders_df = reconcile_order_totals(shuffling_spark, bronze.location.path)
    assert (
        "Exchange" not in get_physical_plan(orders_df)
        and get_physical_plan(orders_df).count("Bucketed: true") == 2
    )
    assert_tables_equal(orders_df, reconcile_order_totals(shuffling_spark, shop))
    assert not [
        table
        for table in shuffling_spark.catalog.listTables()
        if table.name.startswith("tillhouse_")
    ]


def test_customer_join_shuffles_headers_but_not_lines(bronze):
    lines_df = build_operational_model(bronze).lines(
        "sales_order_detail_id", "sales_person"
    )
    assert measure_max_shuffle_rows(lines_df) == ORDERS


def test_skewed_bucket_key_is_written_by_multiple_tasks(spark, tmp_path):
    lines_df = spark.range(LINES).withColumn(
        "order", when(col("id") % 2 == 0, -1).otherwise(col("id"))
    )
    layout = Layout(range_by=("id",), bucket_by="order", buckets=BUCKETS)
    stored_df = (
        Layer(spark, str(tmp_path)).table("lines").replace(lines_df, layout=layout)
    )
    assert (
        stored_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < LINES / 5
    )
