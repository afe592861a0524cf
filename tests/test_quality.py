"""Tests for the data quality audits, using small datasets with hand-computed results."""

from __future__ import annotations

from decimal import Decimal

from tests.shop import SMALL_SHOP, make_rows, write_shop
from tillhouse.quality import members, totals, wide_table
from tillhouse.quality.star import gold_relationship_audit

DETAIL_COLUMNS = "sales_order_detail_id sales_order_id product_id order_qty unit_price unit_price_discount line_total"


def test_order_reconciliation_tolerates_exactly_one_cent(spark, tmp_path):
    headers = make_rows(
        "sales_order_id sub_total",
        (1, "10.01"),
        (2, "9.99"),
        (3, "10.0101"),
        (4, 3),
        (5, None),
        (6, 8),
        (7, 17),
    )
    lines = [(order_id, order_id, 10) for order_id in (1, 2, 3, 4, 5, 7, 99)] + [
        (100, 1, None)
    ]
    shop = write_shop(
        tmp_path,
        order_header=headers,
        order_detail=make_rows(
            "sales_order_detail_id sales_order_id line_total", *lines
        ),
    )
    assert set(
        totals.reconcile_order_totals(spark, shop).drop("sub_total").collect()
    ) == {
        (1, 2, 10, Decimal("0.01"), "match"),
        (2, 1, 10, Decimal("-0.01"), "match"),
        (3, 1, 10, Decimal("0.0101"), "mismatch"),
        (4, 1, 10, -7, "mismatch"),
        (5, 1, 10, None, "unknown"),
        (6, 0, None, None, "no_lines"),
        (7, 1, 10, 7, "mismatch"),
    }
    assert totals.reconcile_totals_summary(spark, shop).collect() == [
        (7, 1, 5, 3, 7, 4, Decimal("0.0101"))
    ]


def test_line_total_audit_checks_against_quantity_price_and_discount(spark, tmp_path):
    prices = [
        (2, 10, "0.1", 18),
        (2, 10, None, "20.01"),
        (2, 10, 0, "20.02"),
        (-3, 5, 0, None),
        (None, 5, 0, 7),
    ]
    shop = write_shop(
        tmp_path,
        order_detail=make_rows(
            DETAIL_COLUMNS, *((n, 1, 1, *line) for n, line in enumerate(prices))
        ),
    )
    assert set(totals.line_total_audit(spark, shop).collect()) == {
        ("match", 2, Decimal("38.01"), 38),
        ("mismatch", 1, Decimal("20.02"), 20),
        ("no_total", 1, None, -15),
        ("no_price", 1, 7, None),
    }


def test_duplicate_lines_require_same_order_and_identical_values(spark, tmp_path):
    lines = [
        (7, 1, None, 2),
        (5, 1, None, 2),
        (9, 1, None, 2),
        (10, 2, None, 2),
        (11, 1, None, 3),
        (12, 1, 4, 2),
    ]
    shop = write_shop(
        tmp_path,
        order_detail=make_rows(
            DETAIL_COLUMNS, *((*line, 10, None, 20) for line in lines)
        ),
    )
    assert totals.duplicate_order_lines(spark, shop).collect() == [
        (5, 1, None, 2, 10, None, 20, 3, 40)
    ]


def test_spelling_variants_map_to_spelling_with_highest_line_count(spark, tmp_path):
    headers = make_rows(
        "sales_order_id ship_method",
        (1, "truck "),
        (2, "TRUCK"),
        (3, "Truck"),
        (8, "TRUCKS"),
    )
    shop = write_shop(tmp_path, **{**SMALL_SHOP, "order_header": headers})
    assert set(wide_table.silver_spelling_variants(spark, shop).collect()) == {
        ("ship_method", "TRUCK", "truck ", 1, 50),
        ("ship_method", "Truck", "truck ", 1, 60),
    }


def test_gold_relationship_audit_reports_each_foreign_key(spark, small_shop):
    # The date dimension covers 2008 and 2009, which have 731 days.
    assert set(gold_relationship_audit(spark, small_shop).collect()) == {
        ("flag_key", "dim_flags", 5, 0, 0, 0),
        ("product_key", "dim_product", 5, 0, 0, 0),
        ("customer_key", "dim_customer", 5, 0, 0, 0),
        ("ship_address_key", "dim_address", 5, 0, 0, 0),
        ("bill_address_key", "dim_address", 5, 0, 0, 0),
        ("order_date", "dim_date", 4, 1, 0, 728),
        ("due_date", "dim_date", 4, 1, 0, 728),
        ("ship_date", "dim_date", 3, 2, 0, 729),
    }


def test_column_profile_counts_lines_and_uses_numeric_min_max(spark, small_shop):
    profile = {
        name: tuple(stats)
        for name, *stats in wide_table.silver_column_profile(
            spark, small_shop
        ).collect()
    }
    assert profile["unit_price"] == (0, 4, "5.0000", "100.0000")
    assert profile["ship_date"] == (2, 2, "2008-06-02", "2009-06-09")
    assert profile["customer_id"] == (1, 3, "10", "99")
    assert profile["color"] == (2, 1, "Red", "Red")
    assert profile["model_name"] == (5, 0, None, None)


def test_join_audit_distinguishes_null_keys_from_unmatched_keys(spark, small_shop):
    assert set(wide_table.silver_join_audit(spark, small_shop).collect()) == {
        ("header", 4, 4, 0, 1, 1, 5),
        ("customer", 3, 3, 1, 1, 1, 60),
        ("ship_address", 3, 4, 1, 0, 0, None),
        ("bill_address", 3, 4, 1, 0, 0, None),
        ("product", 3, 4, 0, 1, 1, 60),
        ("category", 1, 4, 1, 0, 0, None),
        ("model", 0, 0, 5, 0, 0, None),
    }


def test_reports_dimension_members_without_sales(spark, small_shop):
    unsold = {
        tuple(row)[:2]
        for row in members.members_without_sales(spark, small_shop).collect()
    }
    assert unsold == {("customer", 12), ("product", 3)}
