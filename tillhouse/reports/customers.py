"""Customer reports: sales measures, revenue concentration, cohort retention and salesperson attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    months_between,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions.amounts import ratio
from tillhouse.gold.customers import read_customer_batches
from tillhouse.model import open_sales
from tillhouse.model.measures import build_aggregates, summarize
from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import ORDER_ID, not_null_filters
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_running_totals
from tillhouse.operators.settings import small_tasks
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.scratch import materialize

CUSTOMER_MEASURES = (
    "revenue",
    "discount_amount",
    "orders_count",
    "avg_order_value",
    "avg_days_to_pay",
    "avg_days_to_ship",
    "first_order_date",
    "last_order_date",
)


def measures_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, discount, orders and lead times per customer. Sales with no customer are grouped under a null id."""
    sales = open_sales(spark, data_dir)
    attributes = ("company_name", "sales_person")
    customers = summarize(sales, CUSTOMER_MEASURES, ["customer_id"])
    return sales.describe(customers, "customer_id", *attributes).select(
        "customer_id", *attributes, *CUSTOMER_MEASURES
    )


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with positive revenue, highest first, with cumulative revenue and its share of the total."""
    revenues = summarize(
        open_sales(spark, data_dir),
        ["revenue"],
        ["customer_id"],
        not_null_filters("customer_id"),
    )
    customers = materialize(revenues.where(col("revenue") > 0))
    running_totals = {"revenue_rank": lit(1), "cumulative_revenue": col("revenue")}
    ranked = add_running_totals(
        customers, [desc("revenue"), "customer_id"], running_totals
    )
    return ranked.withColumn(
        "cumulative_share",
        ratio("cumulative_revenue", customers.agg(F.sum("revenue")).scalar()),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers, retention and revenue by cohort (first purchase month) and months since that purchase."""
    group_cols = ["customer_id", "order_month_start"]
    monthly_sales = summarize(
        open_sales(spark, data_dir),
        ["revenue"],
        group_cols,
        not_null_filters(*group_cols),
    )
    monthly_sales = monthly_sales.withColumn(
        "cohort_month",
        F.min("order_month_start").over(Window.partitionBy("customer_id")),
    )
    months_since = (
        months_between("order_month_start", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    cohort_stats = monthly_sales.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # Every customer in a cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_stats = cohort_stats.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = ratio("active_customers", "cohort_size").alias("retention")
    return cohort_stats.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )


def revenue_by_sales_person_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales, with all extracts applied, by the customer's salesperson at order time and their current one.

    Rows where the two differ are sales that an SCD Type 1 dimension misattributes. A customer has at most one
    version per extract, so the history is collected into a small array to avoid a range join. Reads exports.
    """
    exports = ExportCatalog(spark, source_dir)
    with small_tasks(spark):
        orders = materialize(
            build_operational_model(exports.after_all_extracts()).order_totals(
                "customer_id", "order_time"
            )
        )

    is_initial_load = col("batch_no").isNull()
    customer_batches = read_customer_batches(exports, "sales_person").where(
        is_initial_load | col("modified_date").isNotNull()
    )
    valid_from = when(~is_initial_load, col("modified_date")).alias("valid_from")
    versions = sort_array(
        collect_list(struct(valid_from, "batch_no", "sales_person"))
    ).alias("versions")
    history = customer_batches.groupBy("customer_id").agg(versions)
    orders = lookup(orders, history, "customer_id", spread_by=[ORDER_ID])

    ordered_at = col("order_time")
    versions_as_of_order = F.filter(
        "versions",
        lambda version: coalesce(version["valid_from"], ordered_at) <= ordered_at,
    )
    credited, current = (
        try_element_at(candidates, lit(-1))["sales_person"]
        for candidates in (versions_as_of_order, col("versions"))
    )
    orders = orders.withColumns(
        {"credited_sales_person": credited, "current_sales_person": current}
    )
    aggregates = build_aggregates(["line_count", "orders_count", "revenue"])
    return orders.groupBy("credited_sales_person", "current_sales_person").agg(
        *aggregates
    )
