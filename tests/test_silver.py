from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.comparing import get_physical_plan, values
from tests.shop import PERIOD_CLOSE
from tillhouse.functions.dates import elapsed_days, now
from tillhouse.model.operational import build_operational_model
from tillhouse.model.rules import (
    ALTERNATE_RULES,
    PRIMARY_RULES,
    color_and_size_fill_rules,
)
from tillhouse.silver import jobs
from tillhouse.silver.wide_table import (
    CHECKS_TABLE,
    WIDE_TABLE,
    build_silver,
    build_wide_lines,
)
from tillhouse.sources.catalog import Overlay
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.scratch import create_small_dataframe

# Expected column values for the five small_shop order lines, as (primary rules, alternate rules).
EXPECTED_BY_RULE_SET = {
    "price_vs_list": (
        [Decimal("0.6250"), None, Decimal("0.3125"), None, Decimal("0.0313")],
        [0.625, None, 0.3125, None, 0.03125],
    ),
    "days_to_ship": ([1, 1, None, 7, None], [0, 0, None, 7, None]),
    "is_discounted": ([False, True, False, False, False],) * 2,
    "gender": (
        ["Male", "Male", "Female", "Unknown", "Unknown"],
        ["Male", "Male", None, None, None],
    ),
    "full_name": (
        ["Al One", "Al One", None, None, None],
        ["Al One", "Al One", "Bo ", " ", None],
    ),
    "color": (
        ["Red", "Unkown", "Red", "Unkown", "Red"],
        ["Red", None, "Red", None, "Red"],
    ),
    "product_id": ([1, 2, 1, None, 1], [1, 2, 1, 9, 1]),
    "customer_id": ([10, 10, 11, 99, None],) * 2,
}


@pytest.fixture
def exports(spark, small_shop):
    return ExportCatalog(spark, small_shop)


@pytest.mark.parametrize("column", EXPECTED_BY_RULE_SET)
def test_column_values_under_primary_and_alternate_rules(exports, column):
    results = (
        build_wide_lines(exports, PERIOD_CLOSE, rules)
        for rules in (PRIMARY_RULES, ALTERNATE_RULES)
    )
    assert (
        tuple(values(df, column, by="sales_order_detail_id") for df in results)
        == EXPECTED_BY_RULE_SET[column]
    )


def test_elapsed_days_rounds_half_to_even_across_dst_change(spark):
    start = datetime(2008, 3, 8, 14, 30)
    ends = [
        (9, 2, 30, 0, 0),
        (9, 2, 30, 0, 1),
        (10, 2, 30, 0, 0),
        (11, 2, 30, 0, 0),
        (7, 2, 30, 0, 0),
    ]
    df = create_small_dataframe(
        spark,
        [(start, datetime(2008, 3, *end)) for end in ends],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [
        row[0] for row in df.select(elapsed_days(col("a"), col("b"))).collect()
    ] == [0, 1, 2, 2, -2]


def test_color_and_size_fill_value_is_configurable(exports):
    lines_df = build_wide_lines(
        exports, PERIOD_CLOSE, {**PRIMARY_RULES, **color_and_size_fill_rules("n/a")}
    )
    assert values(lines_df, "product_size", by="sales_order_detail_id") == [
        "M",
        "n/a",
        "M",
        "n/a",
        "M",
    ]


def test_build_silver_uses_dotted_names_omits_sensitive_columns_and_writes_checks(
    spark, exports, tmp_path
):
    silver = Layer(spark, str(tmp_path))
    build_silver(exports, silver, PERIOD_CLOSE)
    columns = silver.read(WIDE_TABLE).columns
    assert len(columns) == 40 and {"Sales.OrderDate", "Product.Name"} < set(columns)
    assert not [
        name
        for name in columns
        for word in ("password", "photo", "subtotal")
        if word in name.lower()
    ]
    assert dict(silver.read(CHECKS_TABLE).collect()) == {
        **{
            "order_detail_rows": 5,
            "order_header_rows": 4,
            "shop_customer_rows": 3,
            "product_rows": 3,
        },
        **{
            "line_count": 5,
            "null_order_ids": 0,
            "null_line_ids": 0,
            "null_line_totals": 0,
        },
        **{"null_product_ids": 1, "null_customer_ids": 1, "null_order_dates": 1},
    }


def test_join_fan_out_fails_build_without_publishing(spark, exports, tmp_path):
    silver = Layer(spark, str(tmp_path))
    build_silver(exports, silver, PERIOD_CLOSE)
    exports_with_duplicates = Overlay(
        exports, product=exports.read("product").union(exports.read("product"))
    )
    with pytest.raises(ValueError, match="5 order lines became 9"):
        build_silver(exports_with_duplicates, silver, PERIOD_CLOSE)
    assert silver.read(WIDE_TABLE).count() == 5


def test_prunes_unused_tables_and_columns(exports):
    plan = get_physical_plan(
        build_operational_model(exports).lines("line_total", "category_name")
    )
    assert "ReadSchema: struct<product_id:bigint,line_total:decimal(38,6)>" in plan
    assert "product_category.parquet" in plan
    assert not [
        name
        for name in ("order_header", "product_model", "thumbnail_photo")
        if name in plan
    ]


def test_every_line_is_either_accepted_or_quarantined(spark, small_shop, tmp_path):
    quarantined_df = jobs.silver_quarantine_lines(spark, small_shop, str(tmp_path))
    assert dict(
        quarantined_df.select("sales_order_detail_id", "reasons").collect()
    ) == {
        4: "product",
        5: "customer,order_date",
    }
    accepted_df = Lake.at(spark, str(tmp_path)).silver.read("accepted_lines")
    assert values(accepted_df, "sales_order_detail_id", by="sales_order_detail_id") == [
        1,
        2,
        3,
    ]


def test_processed_date_defaults_to_current_time(spark, small_shop):
    start_time = now()
    assert (
        start_time
        <= jobs.silver_lines_alt(spark, small_shop).first().silver_processed_date
        <= now()
    )
