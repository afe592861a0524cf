"""Fulfilment reports: shipping lead times and the open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from tillhouse.functions.amounts import AMOUNT_TYPE, ratio
from tillhouse.functions.dates import day_of
from tillhouse.model.measures import line_weighted_mean
from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import ORDER_ID, not_null_filters
from tillhouse.operators.ordering import add_running_totals
from tillhouse.operators.periods import build_date_spine
from tillhouse.sources.lake import open_catalog

REJECTED, CANCELLED = 4, 6


def lead_times_by_ship_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping lead times by ship method and year.

    Reports the mean days to ship per line, and the mean, median and late share per order. The exact median is
    computed from a small histogram of order counts by days to ship. Lines without a header are excluded; the star
    schema cannot identify them, so this reads exports or Bronze.
    """
    sales = build_operational_model(open_catalog(spark, data_dir))
    group_cols = ["ship_method", "order_year"]
    orders = sales.order_totals(
        *group_cols,
        "days_to_ship",
        "ship_date",
        "due_date",
        where=not_null_filters("known_order_id"),
    )
    is_late = col("ship_date") > col("due_date")
    histogram = orders.groupBy(*group_cols, "days_to_ship").agg(
        count("*").alias("orders"),
        F.sum("line_count").alias("line_count"),
        count(is_late).alias("with_deadline"),
        count_if(is_late).alias("late"),
    )
    timed_orders = F.sum(when(col("days_to_ship").isNull(), 0).otherwise(col("orders")))
    return histogram.groupBy(*group_cols).agg(
        F.sum("orders").alias("orders_count"),
        timed_orders.alias("timed_orders"),
        line_weighted_mean("days_to_ship").alias("avg_days_per_line"),
        ratio(F.sum(col("days_to_ship") * col("orders")), timed_orders).alias(
            "avg_days_per_order"
        ),
        percentile("days_to_ship", 0.5, col("orders")).alias("median_days"),
        ratio(F.sum("late"), F.sum("with_deadline")).alias("late_share"),
    )


def open_order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, value and overdue count of unshipped orders at the end of each day.

    Each order changes the backlog on at most three dates, so the backlog is computed as a running total of daily
    net deltas. Orders without lines are included, so this reads exports or Bronze.
    """
    catalog = open_catalog(spark, data_dir)
    is_rejected_or_cancelled = coalesce(
        col("order_status").isin(REJECTED, CANCELLED), lit(False)
    )
    headers = catalog.read("order_header").where(
        col("order_date").isNotNull() & ~is_rejected_or_cancelled
    )
    orders = headers.join(
        build_operational_model(catalog).order_totals(totals=["revenue"]),
        ORDER_ID,
        "left",
    )

    order_day = day_of(col("order_date"))
    ship_day = day_of(col("ship_date"))
    overdue_from = when(
        col("due_date").isNotNull(),
        greatest(order_day, date_add(day_of(col("due_date")), 1)),
    )

    def open_flag(day: Column) -> Column:
        return coalesce(ship_day > day, day.isNotNull()).cast("int")

    def build_delta(day: Column, open_delta: Column, overdue_delta: Column) -> Column:
        return struct(
            day.alias("calendar_date"),
            open_delta.alias("opened"),
            overdue_delta.alias("overdue"),
        )

    deltas = array(
        build_delta(order_day, open_flag(order_day), lit(0)),
        build_delta(overdue_from, lit(0), open_flag(overdue_from)),
        build_delta(ship_day, -open_flag(order_day), -open_flag(overdue_from)),
    )
    daily_deltas = (
        orders.select("revenue", inline(deltas))
        .groupBy("calendar_date")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(col("opened") * col("revenue")).cast(AMOUNT_TYPE).alias("value"),
            F.sum("overdue").alias("overdue"),
        )
    )
    daily = build_date_spine(headers.select(order_day.alias("day")), "day").join(
        daily_deltas, "calendar_date", "left"
    )
    totals = {
        "open_orders": col("opened"),
        "open_value": col("value"),
        "overdue_orders": col("overdue"),
    }
    return add_running_totals(daily, ["calendar_date"], totals).select(
        "calendar_date", *totals
    )
