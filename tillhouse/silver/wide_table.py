"""Build, validate and write the Silver wide table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.model.operational import CUSTOMER, SOURCE_TABLES, build_operational_model
from tillhouse.model.rules import PRIMARY_RULES, Rule, Rules
from tillhouse.operators.profile import row_counts
from tillhouse.operators.settings import allow_subset_copartitioning
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.lake import MetricsCheck, Layer
from tillhouse.sources.metrics import WriteMetrics
from tillhouse.sources.scratch import own_scratch, create_small_dataframe

log = logging.getLogger(__name__)

WIDE_TABLE = "silver_obt"
CHECKS_TABLE = "silver_checks"
PROCESSED_DATE_COLUMN = "silver_processed_date"
# Metadata keys in the table's ``marks``: the Bronze table positions its rows reflect, and the refresh number.
BRONZE_MARK, REFRESH_MARK = "bronze", "refresh_no"

# Maps the wide table's plain column names, in schema order, to the stored names that downstream readers use.
STORED_NAMES = {
    "sales_order_id": "Sales.SalesOrderID",
    "sales_order_detail_id": "Sales.SalesOrderDetailID",
    "order_date": "Sales.OrderDate",
    "due_date": "Sales.DueDate",
    "ship_date": "Sales.ShipDate",
    "order_qty": "Sales.OrderQty",
    "unit_price": "Sales.UnitPrice",
    "unit_price_discount": "Sales.UnitPriceDiscount",
    "line_total": "Sales.LineTotal",
    "days_to_ship": "days_to_ship",
    "days_to_due": "days_to_due",
    "is_discounted": "is_discounted",
    "order_status": "Sales.Status",
    "online_order_flag": "Sales.OnlineOrderFlag",
    "ship_method": "Sales.ShipMethod",
    "product_id": "Sales.ProductID",
    "product_name": "Product.Name",
    "product_number": "Product.ProductNumber",
    "color": "Product.Color",
    "standard_cost": "Product.StandardCost",
    "list_price": "Product.ListPrice",
    "product_size": "Product.Size",
    "category_name": "ProductCategory.Name",
    "model_name": "ProductModel.Name",
    "price_vs_list": "price_vs_list",
    "customer_id": "Sales.CustomerID",
    "full_name": "Customer.FullName",
    "gender": "Customer.Gender",
    "company_name": "Customer.CompanyName",
    "sales_person": "Customer.SalesPerson",
    "email_address": "Customer.EmailAddress",
    "ship_to_address_id": "ShipToAddressID",
    "ship_city": "ShipAddress.City",
    "ship_state_province": "ShipAddress.StateProvince",
    "ship_country_region": "ShipAddress.CountryRegion",
    "bill_to_address_id": "BillToAddressID",
    "bill_city": "BillAddress.City",
    "bill_state_province": "BillAddress.StateProvince",
    "bill_country_region": "BillAddress.CountryRegion",
    PROCESSED_DATE_COLUMN: PROCESSED_DATE_COLUMN,
}

# Columns required to report a line correctly, keyed by the name of their null-count metric.
KEY_COLUMNS = {
    "null_order_ids": "sales_order_id",
    "null_line_ids": "sales_order_detail_id",
    "null_product_ids": "product_id",
    "null_customer_ids": "customer_id",
    "null_line_totals": "line_total",
    "null_order_dates": "order_date",
}

ROW_COUNT_TABLES = ("order_detail", "order_header", "shop_customer", "product")


def with_processed_date_rule(rules: Rules, processed_at: datetime) -> Rules:
    """Return ``rules`` plus a rule that sets the processing timestamp on every row."""
    return {
        **rules,
        PROCESSED_DATE_COLUMN: Rule(compute=lambda: timestamp_ntz_lit(processed_at)),
    }


def build_wide_lines(
    catalog: Catalog,
    processed_at: datetime,
    rules: Rules = PRIMARY_RULES,
    columns: Iterable[str] = tuple(STORED_NAMES),
) -> DataFrame:
    """Join every order line to its order, customer, addresses and product, using plain column names."""
    return build_operational_model(
        catalog, with_processed_date_rule(rules, processed_at)
    ).lines(*columns)


def with_stored_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(STORED_NAMES.get(name, name) for name in df.columns))


def with_plain_names(df: DataFrame) -> DataFrame:
    plain_names = {stored_name: name for name, stored_name in STORED_NAMES.items()}
    return df.toDF(*(plain_names.get(name, name) for name in df.columns))


def count_key_nulls(lines: DataFrame) -> DataFrame:
    """Return one row with the line count and the null count of each key column."""
    null_counts = (
        count_if(col(name).isNull()).alias(metric)
        for metric, name in KEY_COLUMNS.items()
    )
    return lines.agg(count("*").alias("line_count"), *null_counts)


def _count_input_rows(catalog: Catalog) -> dict[str, int]:
    if isinstance(catalog, Layer):
        return {
            f"{name}_rows": catalog.table(name).count() for name in ROW_COUNT_TABLES
        }
    return dict(
        row_counts(
            {f"{name}_rows": catalog.read(name) for name in ROW_COUNT_TABLES}
        ).collect()
    )


def _get_output_metrics(metrics: WriteMetrics) -> dict[str, int]:
    null_counts = {
        metric: metrics.nulls[STORED_NAMES[name]]
        for metric, name in KEY_COLUMNS.items()
    }
    return {"line_count": metrics.rows, **null_counts}


def expect_line_count(expected_count: int) -> MetricsCheck:
    """Return a check that logs key column null counts and rejects the write if lines were dropped or duplicated.

    A row count mismatch occurs when Bronze has duplicate keys, and would corrupt every downstream measure.
    """

    def validate_row_count(metrics: WriteMetrics) -> None:
        log.info("checks of %s: %s", WIDE_TABLE, _get_output_metrics(metrics))
        if metrics.rows != expected_count:
            raise ValueError(
                f"{expected_count} order lines became {metrics.rows} rows in Silver"
            )

    return validate_row_count


def build_silver(
    catalog: Catalog,
    silver: Layer,
    processed_at: datetime,
    rules: Rules = PRIMARY_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the wide table, log and save its data quality checks, and return it with plain column names.

    The checks cover row counts for the main inputs and the output, and null counts for the output's key columns.
    Output metrics are collected during the write, so the joins run once and nothing is read back. Large tables are
    clustered by customer, so each name or address is shuffled and stored roughly once rather than once per order.
    """

    def validate_write(metrics: WriteMetrics) -> None:
        input_counts = _count_input_rows(catalog)
        log.info("inputs of %s: %s", WIDE_TABLE, input_counts)
        check_rows = list((_get_output_metrics(metrics) | input_counts).items())
        report = create_small_dataframe(
            silver.spark, check_rows, "check_name string, value bigint"
        )
        silver.table(CHECKS_TABLE).replace(report.coalesce(1))
        expect_line_count(input_counts["order_detail_rows"])(metrics)

    supports_incremental_refresh = isinstance(catalog, Layer) and rules is PRIMARY_RULES
    marks = (
        {BRONZE_MARK: catalog.positions(SOURCE_TABLES)}
        if supports_incremental_refresh
        else {}
    )
    with own_scratch(silver.spark), allow_subset_copartitioning(silver.spark):
        lines = build_operational_model(
            catalog, with_processed_date_rule(rules, processed_at)
        ).lines(*STORED_NAMES, gather_by=CUSTOMER.key)
        return with_plain_names(
            silver.table(WIDE_TABLE).replace(
                with_stored_names(lines), run_id, validate_write, marks=marks
            )
        )
