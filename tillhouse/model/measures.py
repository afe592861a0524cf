"""Sales measure definitions and their aggregation by arbitrary attributes and filters.

Line totals are the only source of revenue. Sums ignore nulls and are null when there are no values. Ratios are
computed from each group's totals, never averaged, and are null when the denominator is zero or null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, when

from tillhouse.functions.amounts import difference, ratio
from tillhouse.model.sales import LINE_TOTALS, Filters, SalesModel
from tillhouse.model.star import CUSTOMERS
from tillhouse.operators.joins import join_null_safe


@dataclass(frozen=True)
class Measure:
    """An aggregate over ``SalesModel.order_totals``, with the totals and attributes that it depends on."""

    aggregate: Callable[[], Column]
    reads: tuple[str, ...]


MEASURES: dict[str, Measure] = {}


def measure(*input_cols: str) -> Callable[[Callable[[], Column]], Callable[[], Column]]:
    """Register the decorated function as a measure under its own name."""

    def register(aggregate: Callable[[], Column]) -> Callable[[], Column]:
        MEASURES[aggregate.__name__] = Measure(aggregate, input_cols)
        return aggregate

    return register


@measure("line_count")
def line_count() -> Column:
    return F.sum("line_count")


@measure("quantity")
def quantity() -> Column:
    return F.sum("quantity")


@measure("revenue")
def revenue() -> Column:
    return F.sum("revenue")


@measure("list_revenue")
def list_revenue() -> Column:
    """Return the value of the quantities sold at current list prices."""
    return F.sum("list_revenue")


@measure("revenue", "list_revenue")
def discount_amount() -> Column:
    """Return list revenue minus actual revenue, negative where prices have fallen. Stated discounts are not used."""
    return difference(list_revenue(), revenue())


@measure("revenue", "list_revenue")
def discount_rate() -> Column:
    return ratio(discount_amount(), list_revenue())


@measure("revenue", "quantity")
def avg_selling_price() -> Column:
    return ratio(revenue(), quantity())


@measure()
def orders_count() -> Column:
    """Count distinct orders. A row count is enough because each group has one row per order."""
    return nullif(count("*"), lit(0))


@measure("revenue")
def avg_order_value() -> Column:
    return ratio(revenue(), orders_count())


@measure("customer_id")
def active_customers() -> Column:
    """Count distinct customers with sales in the group, treating null customer ids as one additional customer."""
    return count_distinct("customer_id") + F.max(
        col("customer_id").isNull().cast("int")
    )


@measure("customer_id")
def base_customers() -> Column:
    """Count distinct customers with any purchase. Only groupings and filters on customer attributes apply."""
    return nullif(count_distinct("customer_id"), lit(0))


def line_weighted_mean(column: str) -> Column:
    """Return the mean of an order-level attribute, weighted by each order's line count."""
    weight = when(col(column).isNotNull(), col("line_count"))
    return ratio(F.sum(col(column) * weight), F.sum(weight))


@measure("line_count", "days_to_due")
def avg_days_to_pay() -> Column:
    return line_weighted_mean("days_to_due")


@measure("line_count", "days_to_ship")
def avg_days_to_ship() -> Column:
    return line_weighted_mean("days_to_ship")


@measure("order_date")
def first_order_date() -> Column:
    return F.min("order_date")


@measure("order_date")
def last_order_date() -> Column:
    return F.max("order_date")


def build_aggregates(measures: Sequence[str]) -> list[Column]:
    return [MEASURES[name].aggregate().alias(name) for name in measures]


def get_measure_inputs(
    sales: SalesModel,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Return the order totals needed to compute ``measures`` grouped by ``by``."""
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"unknown measures {unknown}; choose from {sorted(MEASURES)}")
    columns = list(
        dict.fromkeys(name for measure in measures for name in MEASURES[measure].reads)
    )
    totals = [name for name in columns if name in LINE_TOTALS] or ["line_count"]
    return sales.order_totals(
        *by,
        *(name for name in columns if name not in LINE_TOTALS),
        totals=totals,
        where=where,
    )


def summarize(
    sales: SalesModel,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Aggregate to one row per non-empty group, or exactly one row without ``by``. Null is a valid group key."""
    return summarize_inputs(
        get_measure_inputs(sales, measures, by, where), sales, measures, by, where or {}
    )


def summarize_inputs(
    inputs_df: DataFrame,
    sales: SalesModel,
    measures: Sequence[str],
    by: Sequence[str],
    where: Filters,
) -> DataFrame:
    """Like ``summarize``, but aggregate a ``get_measure_inputs`` result that is already filtered by ``where``."""
    result_df = inputs_df.groupBy(*by).agg(*build_aggregates(measures))
    if "base_customers" in measures and not {*by, *where} <= CUSTOMERS.columns.keys():
        result_df = _with_total_customer_base(
            result_df.drop("base_customers"), sales, by, where
        )
    return result_df.select(*by, *measures)


def _with_total_customer_base(
    df: DataFrame, sales: SalesModel, by: Sequence[str], where: Filters
) -> DataFrame:
    by = [name for name in by if name in CUSTOMERS.columns]
    filter_cols = [name for name in where if name in CUSTOMERS.columns]
    customers_df = sales.buyers(*by, *filter_cols)
    for name in filter_cols:
        customers_df = customers_df.where(where[name])
    base_df = customers_df.groupBy(*by).agg(base_customers().alias("base_customers"))
    return (
        join_null_safe(df, base_df, by)
        if by
        else df.withColumn("base_customers", base_df.scalar())
    )
