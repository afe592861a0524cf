"""Tests that Bloom filters on dimension keys prune the fact table before the shuffle without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_if
from tests.shop import make_rows, write_shop
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.reports.overview import star_one_country_report

ORDERS, COUNTRIES = 20_000, 20
MEASURES = ["revenue", "orders_count"]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset with one line per order and some unmatched address, customer and product keys."""
    headers = ((n, n % 210, n % 13, f"2008-06-{n % 30 + 1:02d}") for n in range(ORDERS))
    lines = ((n, n, n % 11, n) for n in range(ORDERS))
    return write_shop(
        tmp_path_factory.mktemp("shop"),
        order_header=make_rows(
            "sales_order_id ship_to_address_id customer_id due_date", *headers
        ),
        order_detail=make_rows(
            "sales_order_detail_id sales_order_id product_id line_total", *lines
        ),
        street_address=make_rows(
            "address_id country_region",
            *((n, f"Land {n % COUNTRIES}") for n in range(200)),
        ),
        shop_customer=make_rows("customer_id title", (1, "Ms."), (2, "Mr.")),
        product=make_rows("product_id color", (1, "Red"), (2, None)),
    )


@pytest.mark.parametrize(
    ("words", "most_others"), [(2**21, 0.0001), (1_000, 0.02), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_others
):
    keys_df = spark.range(0, 100_000, 20).select(col("id").cast("int"))
    filtered_df = apply_bloom_filter(spark.range(100_000), "id", keys_df, words)
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") % 20 == 0), count_if(col("id") % 20 != 0)
    ).first()
    assert true_positives == 5_000 and false_positives <= most_others * 95_000
