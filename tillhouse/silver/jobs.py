"""Silver jobs that read an export directory or a Bronze layer.

``processed_at`` sets the processing timestamp on output rows and defaults to the current time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from tillhouse.functions.dates import now
from tillhouse.model.links import join_links
from tillhouse.model.operational import HEADER, build_operational_model
from tillhouse.model.rules import ALTERNATE_RULES, Rule
from tillhouse.model.sales import ORDER_ID
from tillhouse.silver.wide_table import (
    PROCESSED_DATE_COLUMN,
    build_silver,
    with_processed_date_rule,
    build_wide_lines,
)
from tillhouse.sources.lake import Lake, open_catalog
from tillhouse.sources.scratch import materialize, own_scratch

LINE_LEVEL_COLUMNS = (
    "sales_order_id",
    "sales_order_detail_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "product_id",
    "product_name",
    "product_number",
    "color",
    "standard_cost",
    "list_price",
    "product_size",
    "category_name",
    "model_name",
    "is_discounted",
    "price_vs_list",
    PROCESSED_DATE_COLUMN,
)

ORDER_LEVEL_COLUMNS = (
    "sales_order_id",
    "sub_total",
    "tax_amt",
    "freight",
    "total_due",
    "order_date",
    "due_date",
    "ship_date",
    "order_status",
    "online_order_flag",
    "ship_method",
    "customer_id",
    "full_name",
    "gender",
    "company_name",
    "sales_person",
    "email_address",
    "ship_to_address_id",
    "ship_city",
    "ship_state_province",
    "ship_country_region",
    "bill_to_address_id",
    "bill_city",
    "bill_state_province",
    "bill_country_region",
    "days_to_ship",
    "days_to_due",
    PROCESSED_DATE_COLUMN,
)

# Maps each quarantine reason to the column that triggers it when null. Reasons are reported in this order.
QUARANTINE_REASONS = {
    "product": "product_id",
    "customer": "customer_id",
    "line_total": "line_total",
    "order_date": "order_date",
}


def silver_sales_obt(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Join the seven source tables into the cleaned wide table, then write and validate it."""
    return build_silver(
        open_catalog(spark, source_dir),
        Lake.at(spark, lake_dir).silver,
        processed_at or now(),
    )


def silver_sales_obt_alt(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Build the wide table using the alternate rules, which keep the time of day and skip null filling and rounding."""
    return build_silver(
        open_catalog(spark, source_dir),
        Lake.at(spark, lake_dir).silver,
        processed_at or now(),
        ALTERNATE_RULES,
    )


def silver_lines_alt(
    spark: SparkSession, source_dir: str, processed_at: datetime | None = None
) -> DataFrame:
    """Return order lines with product, category and model using the alternate rules, without reading order headers."""
    return build_wide_lines(
        open_catalog(spark, source_dir),
        processed_at or now(),
        ALTERNATE_RULES,
        LINE_LEVEL_COLUMNS,
    )


def silver_orders_alt(
    spark: SparkSession, source_dir: str, processed_at: datetime | None = None
) -> DataFrame:
    """Return orders with customer, addresses and header amounts using the alternate rules.

    Orders without lines are included.
    """
    catalog = open_catalog(spark, source_dir)
    rules = with_processed_date_rule(ALTERNATE_RULES, processed_at or now())
    column_rules = {name: rules.get(name, Rule(name)) for name in ORDER_LEVEL_COLUMNS}
    headers = catalog.read(HEADER.table).withColumn("known_order_id", col(ORDER_ID))
    required_cols = {
        input_col for rule in column_rules.values() for input_col in rule.inputs
    }
    orders = join_links(headers, HEADER.onward, required_cols, catalog, [ORDER_ID])
    return orders.select(
        [rule.column().alias(name) for name, rule in column_rules.items()]
    )


def silver_quarantine_lines(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid lines to ``accepted_lines``, and quarantine and return those with a null in a required column.

    The lines are joined and validated once, so each is written to exactly one of the two tables.
    """
    selected_cols = (
        "sales_order_detail_id",
        "sales_order_id",
        "line_product_id",
        "line_total",
        "customer_id",
        "order_date",
    )
    lines = build_operational_model(open_catalog(spark, source_dir)).lines(
        *selected_cols, "product_id"
    )
    reasons = concat_ws(
        ",",
        *(
            when(col(name).isNull(), reason)
            for reason, name in QUARANTINE_REASONS.items()
        ),
    )
    checked_lines = lines.select(
        *selected_cols, reasons.alias("reasons")
    ).withColumnRenamed("line_product_id", "product_id")
    silver = Lake.at(spark, lake_dir).silver
    is_valid = col("reasons") == ""
    with own_scratch(spark):
        checked_lines = materialize(checked_lines)
        silver.table("accepted_lines").replace(
            checked_lines.where(is_valid).drop("reasons")
        )
        return silver.table("quarantined_lines").replace(
            checked_lines.where(~is_valid).drop("customer_id", "order_date")
        )
