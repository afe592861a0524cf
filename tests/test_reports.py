"""Tests for the reports, using small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.shop import SMALL_SHOP, make_rows, write_shop
from tillhouse.model import open_sales
from tillhouse.reports import customers, fulfilment, overview, products
from tillhouse.reports.restatement import revenue_restatement
from tillhouse.reports.trends import rolling_active_customers, summarize_by_period
from tillhouse.reports.variance import revenue_price_volume_split


def write_shop_from_orders(
    folder, header_columns: str, *orders: tuple, **tables
) -> str:
    """Write a dataset of single-line orders, each given as (line_total, *header_values)."""
    headers = make_rows(
        f"sales_order_id {header_columns}",
        *((n, *order[1:]) for n, order in enumerate(orders)),
    )
    lines = make_rows(
        "sales_order_detail_id sales_order_id line_total",
        *((n, n, order[0]) for n, order in enumerate(orders)),
    )
    return write_shop(folder, order_header=headers, order_detail=lines, **tables)


def test_order_with_both_discount_flags_counts_once_in_subtotals(spark, small_shop):
    cube = overview.measures_flags_cube(spark, small_shop).where(
        "grouped_by IN ('0000', '0100', '1000')"
    )
    assert set(
        cube.select(
            "grouped_by", "order_status", "is_discounted", "revenue", "orders_count"
        ).collect()
    ) == {
        ("0000", None, None, 405, 4),
        ("0100", None, False, 315, 4),
        ("0100", None, True, 90, 1),
        ("1000", 5, None, 350, 2),
        ("1000", 1, None, 50, 1),
        ("1000", None, None, 5, 1),
    }


def test_region_rollup_distinguishes_nulls_from_subtotals(spark, tmp_path):
    addresses = make_rows(
        "address_id country_region state_province city",
        (1, "Here", "North", "A"),
        (2, "Here", None, "A"),
    )
    shop = write_shop_from_orders(
        tmp_path,
        "ship_to_address_id customer_id",
        (1, 1, 7),
        (2, 2, 7),
        (4, 9, 8),
        street_address=addresses,
    )
    assert set(
        overview.measures_region_rollup(spark, shop).drop("avg_order_value").collect()
    ) == {
        (0, None, None, None, 7, 3, 2),
        (1, "Here", None, None, 3, 2, 1),
        (2, "Here", "North", None, 1, 1, 1),
        (3, "Here", "North", "A", 1, 1, 1),
        (2, "Here", None, None, 2, 1, 1),
        (3, "Here", None, "A", 2, 1, 1),
        *((depth, None, None, None, 4, 1, 1) for depth in (1, 2, 3)),
    }


def test_backlog_excludes_orders_shipped_before_order_date(spark, tmp_path):
    orders = [
        (1, "2008-06-01 09:00", "2008-06-02", "2008-06-04 08:00", 5),
        (2, "2008-06-03", "2008-06-01", "2008-06-02", 5),
        (4, "2008-06-02", None, None, 1),
        (8, "2008-06-02", "2008-06-02", None, 6),
        (16, "2008-06-04 01:00", "2008-06-09", "2008-06-04 23:00", 5),
    ]
    shop = write_shop_from_orders(
        tmp_path, "order_date due_date ship_date order_status", *orders
    )
    rows = fulfilment.open_order_backlog_daily(spark, shop).collect()
    assert sorted((day.day, *rest) for day, *rest in rows) == [
        (1, 1, 1, 0),
        (2, 2, 5, 0),
        (3, 2, 5, 1),
        (4, 1, 4, 0),
    ]


def test_cohort_retention_and_revenue_pareto(spark, tmp_path):
    orders = [
        (10, 1, "2007-12-31"),
        (20, 1, "2008-02-01"),
        (30, 2, "2007-12-01"),
        (40, 3, "2008-02-29"),
        (-5, 4, None),
        (9, None, "2008-02-01"),
    ]
    shop = write_shop_from_orders(tmp_path, "customer_id order_date", *orders)
    assert set(customers.customer_cohort_retention(spark, shop).collect()) == {
        (date(2007, 12, 1), 0, 2, 2, 1.0, 40),
        (date(2007, 12, 1), 2, 2, 1, 0.5, 20),
        (date(2008, 2, 1), 0, 1, 1, 1.0, 40),
    }
    assert set(customers.customer_revenue_pareto(spark, shop).collect()) == {
        (3, 40, 1, 40, 0.4),
        (1, 30, 2, 70, 0.7),
        (2, 30, 3, 100, 1.0),
    }


@pytest.fixture(scope="module")
def two_years(spark, tmp_path_factory):
    dates_by_total = {
        1: "2007-02-10",
        2: "2007-02-28",
        4: "2007-03-20",
        8: "2008-01-05",
        16: "2008-02-29 23:00",
        32: "2008-03-10",
        64: "2008-03-20",
    }
    orders = [
        *((total, day, True) for total, day in dates_by_total.items()),
        (128, "2008-03-01", False),
        (256, None, True),
    ]
    return open_sales(
        spark,
        write_shop_from_orders(
            tmp_path_factory.mktemp("years"), "order_date online_order_flag", *orders
        ),
    )


@pytest.mark.parametrize(
    ("grain", "days", "expected"),
    [
        (
            "year",
            (None, None),
            {
                (date(2007, 1, 1), 7, 3, None, 7, None),
                (date(2008, 1, 1), 120, 4, 7, 120, 113 / 7),
            },
        ),
        (
            "month",
            (date(2008, 2, 15), date(2008, 3, 15)),
            {
                (date(2008, 2, 1), 16, 1, 2, 24, 7.0),
                (date(2008, 3, 1), 32, 1, None, 56, None),
            },
        ),
        (
            "day",
            (date(2008, 2, 28), date(2008, 2, 29)),
            {
                (date(2008, 2, 28), None, None, 2, 8, -1.0),
                (date(2008, 2, 29), 16, 1, 2, 24, 7.0),
            },
        ),
    ],
)
def test_time_measures_read_outside_date_range_but_respect_other_filters(
    two_years, grain, days, expected
):
    measures = [
        "revenue",
        "orders_count",
        "previous_year_revenue",
        "revenue_ytd",
        "yoy_growth",
    ]
    online_filter = {"online_order_flag": col("online_order_flag")}
    assert (
        set(
            summarize_by_period(
                two_years, measures, [], grain, online_filter, *days
            ).collect()
        )
        == expected
    )


def test_revenue_restatement_covers_each_change_type(spark, tmp_path):
    line_changes = make_rows(
        "sales_order_detail_id sales_order_id product_id line_total batch_no",
        (1, 1, 1, 210, 1),
        (6, 1, 1, 7, 1),
    )
    shop = write_shop(
        tmp_path,
        **SMALL_SHOP,
        order_detail_changes=line_changes,
        order_header_changes=make_rows(
            "sales_order_id order_date batch_no", (2, "2008-07-01", 1)
        ),
        order_detail_keys=make_rows(
            "sales_order_detail_id", (1,), (3,), (4,), (5,), (6,), (6,)
        ),
        order_header_keys=make_rows("sales_order_id", (1,), (2,)),
    )
    assert set(revenue_restatement(spark, shop).collect()) == {
        (date(2008, 6, 1), "Bikes", 340, 7, 90, 0, 50, 10, 217),
        (date(2008, 7, 1), "Bikes", 0, 0, 0, 50, 0, 0, 50),
        (date(2009, 6, 1), None, 60, 0, 0, 0, 60, 0, 0),
        (None, None, 0, 0, 0, 60, 0, 0, 60),
        (None, "Bikes", 5, 0, 0, 0, 0, 0, 5),
    }


def test_yoy_revenue_change_is_split_into_price_volume_and_assortment(spark, tmp_path):
    prior_year_lines = [
        (1, 1, 10, 100),
        (1, 2, 1, 7),
        (1, 4, 0, 5),
        (1, None, 2, "0.000001"),
    ]
    current_year_lines = [(2, 1, 12, 132), (2, 3, 1, 9), (2, 4, 3, 6), (2, None, 1, 0)]
    lines = (
        (line_id, *line)
        for line_id, line in enumerate(prior_year_lines + current_year_lines)
    )
    shop = write_shop(
        tmp_path,
        order_header=make_rows(
            "sales_order_id order_date", (1, "2007-06-30 23:59"), (2, "2008-04-01")
        ),
        order_detail=make_rows(
            "sales_order_detail_id sales_order_id product_id order_qty line_total",
            *lines,
        ),
    )
    assert set(
        revenue_price_volume_split(spark, shop).drop("category_name").collect()
    ) == {
        (date(2007, 4, 1), 0, 0, 0, Decimal("112.000001"), 0, Decimal("112.000001")),
        (date(2008, 4, 1), Decimal("112.000001"), 13, Decimal("19.999999"), 9, 7, 147),
    }


def test_top_ten_products_break_ties_by_id(spark, tmp_path):
    lines = [(n, 1, n, min(n, 11)) for n in range(13)] + [(13, 1, 99, 500)]
    shop = write_shop(
        tmp_path,
        order_header=make_rows("sales_order_id order_date", (1, "2008-01-01")),
        order_detail=make_rows(
            "sales_order_detail_id sales_order_id product_id line_total", *lines
        ),
        product=[{"product_id": n} for n in range(13)],
    )
    ranked = (
        products.top_products_per_category(spark, shop)
        .orderBy("revenue_rank")
        .collect()
    )
    assert [row.product_id for row in ranked] == [11, 12, 10, 9, 8, 7, 6, 5, 4, 3]


def test_gross_margin_excludes_uncosted_lines_and_does_not_count_returns_as_losses(
    spark, tmp_path
):
    lines = [
        (1, 1, 1, 2, 42),
        (2, 1, 1, 1, 9),
        (3, 1, 1, -1, -11),
        (4, 1, 1, None, 99),
        (5, 1, 2, 1, 99),
    ]
    shop = write_shop(
        tmp_path,
        order_detail=make_rows(
            "sales_order_detail_id sales_order_id product_id order_qty line_total",
            *lines,
        ),
        product=make_rows("product_id standard_cost", (1, 10), (2, None)),
    )
    assert products.gross_margin_by_model(spark, shop).collect() == [
        (None, None, 3, 2, 40, 20, 20, 1, 0.5)
    ]


def test_discount_by_price_band_separates_explicit_discount_from_list_price_markdown(
    spark, tmp_path
):
    columns = "sales_order_detail_id sales_order_id product_id order_qty unit_price unit_price_discount line_total"
    lines = [
        (1, 1, 1, 2, 69, "0.5", 69),
        (2, 1, 1, 1, 70, None, 70),
        (3, 1, 1, 1, 110, 0, 110),
        (4, 1, 2, 1, 5, 0, 5),
    ]
    list_prices = make_rows("product_id list_price", (1, 100), (2, 0))
    shop = write_shop(
        tmp_path, order_detail=make_rows(columns, *lines), product=list_prices
    )
    assert set(products.discount_by_price_band(spark, shop).collect()) == {
        (60, True, 1, 69, 69, 62, 131),
        (70, False, 1, 70, 0, 30, 30),
        (110, False, 1, 110, 0, -10, -10),
    }


def test_customer_stays_active_for_28_days_and_counts_once(spark, tmp_path):
    orders = (
        (1, "2008-01-01", 7),
        (2, "2008-01-02", 7),
        (4, "2008-01-02", None),
        (8, "2008-01-31", 8),
    )
    rows = rolling_active_customers(
        spark, write_shop_from_orders(tmp_path, "order_date customer_id", *orders)
    ).collect()
    measures_by_day = {day.day: tuple(measures) for day, *measures in rows}
    assert len(measures_by_day) == 31 and [
        measures_by_day[day] for day in (1, 2, 28, 29, 30, 31)
    ] == [(1, 1, 1), (7, 3, 2), (7, 3, 2), (6, 2, 2), (None, 0, 0), (8, 1, 1)]
