"""Overview reports: KPI cards and measures by category, region, flags and sales person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    grouping_id,
    lit,
    row_number,
    when,
)

from tillhouse.functions.amounts import AMOUNT_TYPE, ratio
from tillhouse.gold.jobs import open_or_build_star
from tillhouse.model import open_sales
from tillhouse.model.measures import build_aggregates, get_measure_inputs, summarize
from tillhouse.model.sales import ORDER_ID, Filters, SalesModel, not_null_filters
from tillhouse.model.star import ADDRESSES, FLAGS

REPORT_YEAR = 2008

REVENUE_CARD = (
    "discount_amount",
    "orders_count",
    "list_revenue",
    "discount_rate",
    "active_customers",
    "revenue",
)
AVERAGES_CARD = (
    "avg_order_value",
    "avg_selling_price",
    "avg_days_to_pay",
    "avg_days_to_ship",
    "base_customers",
)
LINE_MEASURES = (
    "revenue",
    "list_revenue",
    "discount_amount",
    "discount_rate",
    "avg_selling_price",
    "orders_count",
    "avg_order_value",
    "active_customers",
    "avg_days_to_pay",
    "avg_days_to_ship",
)

# Numeric fact table columns, mapped to the data type of their sum.
SUMMED_FACT_COLUMNS = {
    "order_qty": "bigint",
    "unit_price": "decimal(38,4)",
    "unit_price_discount": "decimal(38,4)",
    "line_total": AMOUNT_TYPE,
    "days_to_ship": "bigint",
    "days_to_due": "bigint",
    "price_vs_list": "decimal(38,4)",
}


def kpi_card_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over all sales: revenue, what list prices would have brought, the discount, orders and customers."""
    return summarize(open_sales(spark, data_dir), REVENUE_CARD)


def kpi_card_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over all sales: order value, selling price, days to pay and to ship, and the customer base."""
    return summarize(open_sales(spark, data_dir), AVERAGES_CARD)


def measures_by_category_country(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate all line-based measures by product category and ship country from the star schema.

    Builds the star schema if neither directory contains one, and registers its tables as views for ``spark.sql``.
    """
    sales = open_or_build_star(spark, data_dir, lake_dir)
    sales.tables.create_views()
    return summarize(sales, LINE_MEASURES, ["category_name", "ship_country_region"])


def _get_top_ship_country(star: SalesModel) -> str | None:
    addresses = star.tables.read(ADDRESSES.table).dropna(subset="ship_country_region")
    address_counts = addresses.groupBy("ship_country_region").agg(
        count_distinct("ship_address_id").alias("addresses")
    )
    top_row = address_counts.orderBy(desc("addresses"), "ship_country_region").first()
    return top_row and top_row.ship_country_region


def star_one_country_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Aggregate one ship country's sales by state and category from the star schema.

    A Bloom filter on the country's address keys drops most other lines at scan time, before the shuffle.
    ``country`` defaults to the one with the most ship-to addresses, with ties broken by name. Builds the star
    schema if neither directory contains one.
    """
    sales = open_or_build_star(spark, data_dir, lake_dir)
    country_filter = col("ship_country_region") == lit(
        _get_top_ship_country(sales) if country is None else country
    )
    measures = ["line_count", "revenue", "orders_count", "active_customers"]
    group_cols = ["ship_country_region", "ship_state_province", "category_name"]
    return summarize(
        sales, measures, group_cols, {"ship_country_region": country_filter}
    )


def measures_by_billing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by billing country, billing state and ship country."""
    measures = [
        "line_count",
        "revenue",
        "orders_count",
        "active_customers",
        "avg_order_value",
    ]
    group_cols = ["bill_country_region", "bill_state_province", "ship_country_region"]
    return summarize(open_sales(spark, data_dir), measures, group_cols)


def measures_by_sales_person(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate sales in ``year`` by sales person, with the share of their full customer base active that year."""
    measures = ["revenue", "orders_count", "active_customers", "base_customers"]
    year_filter = {"order_year": col("order_year") == year}
    report = summarize(
        open_sales(spark, data_dir), measures, ["sales_person"], year_filter
    )
    return report.withColumn(
        "active_share", ratio("active_customers", "base_customers")
    )


def summer_promotion_filters() -> Filters:
    """Return the filters that define the summer promotion.

    They match discounted lines ordered by female customers on weekdays from April to September, with a list price
    of at least 10 and a non-null ship country.
    """
    return {
        "order_is_weekend": ~col("order_is_weekend"),
        "order_month": col("order_month").between(4, 9),
        "gender": col("gender") == "Female",
        "is_discounted": col("is_discounted"),
        "list_price": col("list_price") >= 10,
        **not_null_filters("ship_country_region"),
    }


def measures_filtered_slice(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (
        "revenue",
        "list_revenue",
        "discount_rate",
        "orders_count",
        "active_customers",
    ),
    by: Sequence[str] = ("color", "product_size"),
    where: Filters | None = None,
) -> DataFrame:
    """Aggregate measures with the given grouping and filters; defaults to the summer promotion by color and size."""
    return summarize(
        open_sales(spark, data_dir),
        measures,
        by,
        summer_promotion_filters() if where is None else where,
    )


def measures_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by ship country, state and city, with exact distinct counts per level (``depth`` 0 is the total)."""
    region_cols = ["country_region", "state_province", "city"]
    measures = ["revenue", "orders_count", "active_customers", "avg_order_value"]
    orders = get_measure_inputs(
        open_sales(spark, data_dir), measures, [f"ship_{name}" for name in region_cols]
    )
    orders = orders.withColumnsRenamed({f"ship_{name}": name for name in region_cols})
    depth = (len(region_cols) - bit_count(grouping_id())).alias("depth")
    return (
        orders.rollup(*region_cols)
        .agg(depth, *build_aggregates(measures))
        .select("depth", *region_cols, *measures)
    )


def measures_flags_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over the four flags; ``grouped_by`` is a bit string with a 1 for each grouped flag.

    Orders are pre-aggregated by all four flags, so the cube only sums a few rows. Order counts are additive except
    across ``is_discounted``, because an order can have both discounted and undiscounted lines. To avoid double
    counting, subtotals over that flag use ``first_held``, which counts each order in its first group only.
    """
    flags = list(FLAGS.natural_key)
    orders = open_sales(spark, data_dir).order_totals(
        *flags, totals=["line_count", "revenue", "quantity"]
    )
    orders = orders.withColumn(
        "cell_no",
        row_number().over(Window.partitionBy(ORDER_ID).orderBy("is_discounted")),
    )
    flag_totals = orders.groupBy(*flags).agg(
        *build_aggregates(["line_count", "revenue", "quantity", "orders_count"]),
        count_if(col("cell_no") == 1).alias("first_held"),
    )
    grouped_by = concat(*((1 - grouping(flag)).cast("string") for flag in flags))
    orders_count = when(
        grouping("is_discounted") == 0, F.sum("orders_count")
    ).otherwise(F.sum("first_held"))
    measures = ["line_count", "revenue", "avg_selling_price"]
    cube = flag_totals.cube(*flags).agg(
        grouped_by.alias("grouped_by"),
        *build_aggregates(measures),
        orders_count.alias("orders_count"),
    )
    avg_order_value = ratio("revenue", "orders_count").alias("avg_order_value")
    return cube.select("grouped_by", *flags, *measures, "orders_count", avg_order_value)


def fact_default_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the numeric fact columns and count lines by order year, quarter and day of week."""
    group_cols = ["order_year", "order_quarter", "order_day_name"]
    lines = open_sales(spark, data_dir).lines(*group_cols, *SUMMED_FACT_COLUMNS)
    sum_exprs = (
        F.sum(name).cast(data_type).alias(f"sum_{name}")
        for name, data_type in SUMMED_FACT_COLUMNS.items()
    )
    totals = lines.groupBy(*group_cols).agg(
        *sum_exprs, count("*").alias("bill_address_key_count")
    )
    return totals.withColumnRenamed("order_day_name", "day_name")
