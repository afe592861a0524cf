"""Gold jobs that read an export directory or a Bronze layer. ``at`` is the processing timestamp and defaults to now."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import now
from tillhouse.gold.build import build_gold, build_gold_without_silver, star_totals
from tillhouse.gold.tables import (
    FACT_COLUMNS,
    SALES_DATES,
    build_calendar_table,
    build_dimension_table,
)
from tillhouse.model import open_sales
from tillhouse.model.sales import SalesModel
from tillhouse.model.star import (
    ADDRESSES,
    CALENDAR_TABLE,
    CUSTOMERS,
    FACT_TABLE,
    FLAGS,
    PRODUCTS,
    Dimension,
    build_star_model,
)
from tillhouse.silver.wide_table import build_silver
from tillhouse.sources.lake import Lake, open_catalog
from tillhouse.sources.scratch import own_scratch


def _replace_dimension(
    dimension: Dimension, spark: SparkSession, source_dir: str, lake_dir: str | None
) -> DataFrame:
    table = Lake.at(spark, lake_dir).gold.table(dimension.table)
    with own_scratch(spark):
        return table.replace(
            build_dimension_table(dimension, open_sales(spark, source_dir))
        )


def gold_dim_customer(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from sales. Sales without a customer share one unknown member row."""
    return _replace_dimension(CUSTOMERS, spark, source_dir, lake_dir)


def gold_dim_product(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension from sales, including category and model. Unknown products share one row."""
    return _replace_dimension(PRODUCTS, spark, source_dir, lake_dir)


def gold_dim_flags(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the junk dimension from the combinations of status, discount, channel and ship method in sales."""
    return _replace_dimension(FLAGS, spark, source_dir, lake_dir)


def gold_dim_address(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the address dimension from the shipping and billing address pairs in sales."""
    return _replace_dimension(ADDRESSES, spark, source_dir, lake_dir)


def gold_dim_date(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild the date dimension. By default it covers the full years spanned by the order, due and ship dates."""
    dates_df = open_sales(spark, source_dir).members(*SALES_DATES)
    return (
        Lake.at(spark, lake_dir)
        .gold.table(CALENDAR_TABLE)
        .replace(build_calendar_table(dates_df, first_day, last_day))
    )


def star_from_source(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    at: datetime | None = None,
) -> SalesModel:
    """Rebuild the fact, dimension and calendar tables without persisting Silver, and return the star schema model."""
    gold = Lake.at(spark, lake_dir).gold
    build_gold_without_silver(open_catalog(spark, source_dir), gold, at or now())
    return build_star_model(gold)


def open_or_build_star(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> SalesModel:
    """Open the star schema in ``data_dir``, else ``lake_dir``. If neither has one, build it from the operational tables."""
    sales = open_sales(spark, data_dir)
    if sales.line_table == FACT_TABLE:
        return sales
    gold = Lake.at(spark, lake_dir).gold
    return (
        build_star_model(gold)
        if gold.table(FACT_TABLE).exists()
        else star_from_source(spark, data_dir, lake_dir)
    )


def gold_fact_sales(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Rebuild the dimensions and the fact table, and return the fact rows with natural keys from the dimensions."""
    natural_keys = ("customer_id", "product_id", *ADDRESSES.natural_key)
    fact_df = star_from_source(spark, source_dir, lake_dir, at).lines(
        *FACT_COLUMNS, *natural_keys
    )
    return fact_df.withColumnsRenamed(
        {name: ADDRESSES.columns[name] for name in ADDRESSES.natural_key}
    )


def gold_star_build(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Write Silver, rebuild all seven Gold tables from it, and report the size of each."""
    lake, at = Lake.at(spark, lake_dir), at or now()
    return star_totals(
        build_gold(
            build_silver(open_catalog(spark, source_dir), lake.silver, at),
            lake.gold,
            at,
        )
    )
