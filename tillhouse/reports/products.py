"""Product reports: sales rankings, discounts, gross margin and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    row_number,
    when,
)

from tillhouse.functions.amounts import AMOUNT_TYPE, ratio
from tillhouse.model import open_sales
from tillhouse.model.measures import summarize
from tillhouse.model.sales import ORDER_ID
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import rank_descending
from tillhouse.operators.settings import small_tasks
from tillhouse.sources.lake import open_catalog
from tillhouse.sources.scratch import materialize

PRODUCT_MEASURES = (
    "quantity",
    "revenue",
    "list_revenue",
    "discount_amount",
    "discount_rate",
    "avg_selling_price",
    "orders_count",
    "active_customers",
)


def measures_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures per product sold and rank by discount amount; unknown products are grouped into one row."""
    sales = open_sales(spark, data_dir)
    name_cols = ("product_name", "category_name", "model_name")
    products = materialize(summarize(sales, PRODUCT_MEASURES, ["product_id"]))
    ranks = rank_descending(products, "discount_amount", "discount_rank")
    ranked = lookup(
        products, ranks, "discount_amount", spread_by=["product_id"], null_safe=True
    )
    return sales.describe(ranked, "product_id", *name_cols).select(
        "product_id", *name_cols, *PRODUCT_MEASURES, "discount_rank"
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by revenue per category and year, breaking ties by lowest product id.

    Spark also applies the rank limit before the shuffle, so no single task receives all rows of a large category.
    """
    sales = open_sales(spark, data_dir)
    lines = sales.lines("product_id", "order_year", "line_total", "order_qty")
    lines = lines.dropna(subset=["product_id", "order_year", "line_total"])
    totals = lines.groupBy("product_id", "order_year").agg(
        F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("quantity")
    )
    rank_window = Window.partitionBy("category_name", "order_year").orderBy(
        desc("revenue"), "product_id"
    )
    products = sales.describe(totals, "product_id", "category_name", "product_name")
    ranked = products.withColumn("revenue_rank", row_number().over(rank_window)).where(
        col("revenue_rank") <= top
    )
    return ranked.select(
        "category_name",
        "order_year",
        "revenue_rank",
        "product_id",
        "product_name",
        "revenue",
        "quantity",
    )


def gross_margin_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin at current standard cost by category and model, on lines with non-null revenue and cost."""
    group_cols = ["category_name", "model_name"]
    lines = open_sales(spark, data_dir).lines(
        *group_cols, "order_qty", "line_total", "standard_cost"
    )
    line_revenue = col("line_total")
    line_cost = col("order_qty") * col("standard_cost")
    is_costed = line_revenue.isNotNull() & line_cost.isNotNull()
    revenue = F.sum(when(is_costed, line_revenue))
    total_cost = F.sum(when(is_costed, line_cost)).cast(AMOUNT_TYPE)
    return lines.groupBy(*group_cols).agg(
        count_if(is_costed).alias("costed_lines"),
        count_if(~is_costed).alias("uncosted_lines"),
        revenue.alias("revenue"),
        total_cost.alias("total_cost"),
        (revenue - total_cost).alias("margin"),
        count_if((col("order_qty") > 0) & (line_revenue < line_cost)).alias(
            "loss_lines"
        ),
        ratio(revenue - total_cost, revenue).alias("margin_rate"),
    )


def discount_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the discount amount into the stated line discount and the gap to the current list price.

    ``price_band`` is the selling price as a percentage of the list price, rounded down to a multiple of ten.
    """
    amount_cols = ["order_qty", "unit_price", "line_total", "list_price"]
    lines = open_sales(spark, data_dir).lines(
        *amount_cols, "price_vs_list", "is_discounted"
    )
    lines = lines.dropna(subset=amount_cols).where(col("list_price") > 0)
    gross_revenue, list_revenue = (
        F.sum(col("order_qty") * col(name)).cast(AMOUNT_TYPE)
        for name in ("unit_price", "list_price")
    )
    revenue = F.sum("line_total")
    price_band = (
        (floor(col("price_vs_list") * 10) * 10).cast("bigint").alias("price_band")
    )
    return lines.groupBy(price_band, "is_discounted").agg(
        count("*").alias("line_count"),
        revenue.alias("revenue"),
        (gross_revenue - revenue).alias("stated_discount"),
        (list_revenue - gross_revenue).alias("list_gap"),
        (list_revenue - revenue).alias("discount_amount"),
    )


def product_pairs_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    Uses the product id on the order line even if it has no matching product, so this reads exports or Bronze.
    """
    lines = (
        open_catalog(spark, data_dir)
        .read("order_detail")
        .select(ORDER_ID, "product_id")
    )
    with small_tasks(spark):
        basket_items = materialize(lines.dropna().distinct().toDF("basket", "item"))
        total_orders = basket_items.agg(count_distinct("basket")).first()[0]
        pairs = materialize(find_frequent_pairs(basket_items, min_orders))
    pairs = pairs.toDF(
        "product_a", "product_b", "together_orders", "orders_a", "orders_b"
    )
    pair_count = col("together_orders").cast("double")
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn("lift", ratio(pair_count * total_orders, lift_denominator))
