"""Year-over-year revenue variance, decomposed into price, volume and product assortment effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from tillhouse.functions.amounts import AMOUNT_TYPE
from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import SalesModel
from tillhouse.sources.lake import open_catalog
from tillhouse.sources.scratch import materialize

QUARTER = "quarter_start"


def _align_with_previous_year(sales: SalesModel) -> DataFrame:
    """Return current (``now``) and previous-year (``earlier``) totals per quarter and product id.

    Either struct is null if the product has no lines in that period.
    """
    lines = sales.lines(
        "line_product_id", "order_date", "order_qty", "line_total"
    ).dropna(subset="order_date")
    totals = struct(
        coalesce(F.sum("line_total"), lit(0)).alias("revenue"),
        coalesce(F.sum("order_qty"), lit(0)).alias("quantity"),
    )
    quarterly = lines.groupBy(trunc("order_date", "quarter"), "line_product_id").agg(
        totals
    )
    quarterly = materialize(quarterly.toDF(QUARTER, "product_id", "now"))
    previous_year = quarterly.withColumn(
        QUARTER, add_months(QUARTER, 12)
    ).withColumnRenamed("now", "earlier")
    previous_year = previous_year.where(
        col(QUARTER) <= quarterly.agg(F.max(QUARTER)).scalar()
    )
    combined = quarterly.unionByName(previous_year, allowMissingColumns=True)
    return combined.groupBy(QUARTER, "product_id").agg(
        *(F.max(name).alias(name) for name in ("now", "earlier"))
    )


def price_volume_split(sales: SalesModel, by: str = "category_name") -> DataFrame:
    """Decompose the year-over-year revenue change by quarter and product attribute. Amounts are never null.

    ``gained`` is revenue from products sold only in the current period, and ``lost`` from those sold only a year
    earlier. For products sold in both, ``volume_effect`` is the quantity change at the previous year's average price
    and ``price_effect`` is the remainder, so ``previous_year_revenue + price_effect + volume_effect + gained - lost``
    always equals ``revenue``. Lines are aggregated by product and quarter before the product lookup.
    """

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(F.sum(amount), lit(0)).cast(AMOUNT_TYPE)

    current, previous = col("now"), col("earlier")
    quantity_delta = (current["quantity"] - previous["quantity"]).cast("decimal(19,0)")
    volume_effect = coalesce(
        try_divide(quantity_delta * previous["revenue"], previous["quantity"]).cast(
            AMOUNT_TYPE
        ),
        lit(0),
    )
    return (
        sales.describe(_align_with_previous_year(sales), "product_id", by)
        .groupBy(QUARTER, by)
        .agg(
            sum_or_zero(previous["revenue"]).alias("previous_year_revenue"),
            sum_or_zero(current["revenue"] - previous["revenue"] - volume_effect).alias(
                "price_effect"
            ),
            sum_or_zero(volume_effect).alias("volume_effect"),
            sum_or_zero(when(previous.isNull(), current["revenue"])).alias("gained"),
            sum_or_zero(when(current.isNull(), previous["revenue"])).alias("lost"),
            sum_or_zero(current["revenue"]).alias("revenue"),
        )
    )


def revenue_price_volume_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each category's year-over-year revenue change to price, volume, and products gained or lost."""
    return price_volume_split(build_operational_model(open_catalog(spark, source_dir)))
