"""Forecast monthly revenue per category from its level, year-over-year growth and seasonality.

Categories with few order lines have noisy histories, so their growth and seasonality are shrunk towards the shop-wide
estimates: the more lines a category has, the more weight its own estimates get. Everything is computed from monthly
totals, and missing months do not need to be filled in.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_entries,
    map_from_arrays,
    months_between,
    percentile,
    sequence,
    when,
)

from tillhouse.functions.amounts import AMOUNT_TYPE, ratio
from tillhouse.learning import TRAINING_CUTOFF
from tillhouse.model import open_sales
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

# Order lines per month at which the category and shop-wide estimates get equal weight.
SHRINKAGE_PRIOR_LINES = 2_000
# Plausible range for the yearly growth factor; newly launched categories can far exceed it.
GROWTH_BOUNDS = (0.5, 2.0)
# A month with shop-wide revenue below this fraction of a typical month counts as a partial trading month.
MIN_FULL_MONTH_RATIO = 0.25


def _estimate_yoy_growth(
    monthly: DataFrame, group_cols: Sequence[str], bounds: tuple[float, float]
) -> DataFrame:
    """Return the clamped median year-over-year ``growth`` of months with sales.

    Each pair of months is weighted by the smaller of its two line counts.
    """
    monthly = monthly.where(col("value") > 0)
    prior_year = monthly.select(
        *group_cols, col("age") - 12, "value", "line_count"
    ).toDF(*group_cols, "age", "before", "lines_before")
    pairs = join_null_safe(monthly, prior_year, [*group_cols, "age"], "inner").groupBy(
        *group_cols
    )
    median = percentile(
        col("value") / col("before"), 0.5, least("line_count", "lines_before")
    )
    clamped_growth = (
        when(median < bounds[0], bounds[0])
        .when(median > bounds[1], bounds[1])
        .otherwise(median)
    )
    return pairs.agg(clamped_growth.alias("growth"))


def _monthly_exposure_caps(shop_totals: DataFrame, growth: float) -> Column:
    """Return (age, exposure cap) entries for months with sales. A typical month at the cutoff has an exposure of 1."""
    revenue_by_age = dict(
        shop_totals.where(col("value") > 0).select("age", "value").collect()
    )
    log_levels = [
        math.log(revenue) + math.log(growth) * age / 12
        for age, revenue in revenue_by_age.items()
    ]
    full_month_threshold = MIN_FULL_MONTH_RATIO * math.exp(
        statistics.median(log_levels or [0])
    )
    ages = lit(list(revenue_by_age))
    caps = lit([revenue / full_month_threshold for revenue in revenue_by_age.values()])
    return map_entries(
        map_from_arrays(ages.cast("array<int>"), caps.cast("array<double>"))
    )


def forecast_months(
    monthly: DataFrame,
    cut_off: date,
    horizon: int,
    growth_bounds: tuple[float, float] = GROWTH_BOUNDS,
) -> DataFrame:
    """Return ``forecast_revenue`` per category for ``horizon`` months from ``cut_off``, the first day of a month.

    ``monthly`` must have ``category_name``, ``month_start``, ``revenue`` and ``line_count``. The model is fitted on the
    full history before the cutoff and ignores later months. Yearly growth is clamped to ``growth_bounds``.
    """
    history = monthly.where(col("month_start") < cut_off).withColumn(
        "age", months_between(lit(cut_off), "month_start").cast("int")
    )
    history = history.withColumn(
        "value", greatest(col("revenue").cast("double"), lit(0.0))
    )
    shop_totals = history.groupBy("age").agg(
        *(F.sum(name).alias(name) for name in ("value", "line_count"))
    )
    observed_growth = (
        _estimate_yoy_growth(shop_totals, [], growth_bounds).first().growth
    )
    shop_growth = observed_growth or 1.0
    exposure_caps = _monthly_exposure_caps(shop_totals, shop_growth)

    category_weight = avg("line_count") / (avg("line_count") + SHRINKAGE_PRIOR_LINES)
    categories = history.groupBy("category_name").agg(category_weight.alias("trust"))
    categories = join_null_safe(
        categories,
        _estimate_yoy_growth(history, ["category_name"], growth_bounds),
        ["category_name"],
    )
    growth_adjustment = coalesce(col("trust") * (col("growth") - shop_growth), lit(0.0))
    categories = categories.withColumn("growth", shop_growth + growth_adjustment)

    # The level at the cutoff is total revenue divided by exposure: the revenue a level of 1 would have produced over
    # the trading months. An isolated old order therefore adds its revenue but only a partial month of exposure, and
    # the empty months after it add none.
    def estimate_level(age_filter: Callable[[Column], Column]) -> Column:
        def add_exposure(acc: Column, month: Column) -> Column:
            return acc + least(F.pow("growth", -month["key"] / 12), month["value"])

        exposure = aggregate(
            F.filter(exposure_caps, lambda month: age_filter(month["key"])),
            lit(0.0),
            add_exposure,
        )
        return ratio(
            F.sum(when(age_filter(col("age")), col("value")).otherwise(0.0)), exposure
        )

    history = join_null_safe(history, categories, ["category_name"])
    history = history.withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
    level = coalesce(estimate_level(lambda age: age > 0), lit(0.0))
    # If the shop has over a year of history but no sales in this calendar month, assume it is closed that month.
    seasonal_level_exprs = estimate_level(lambda age: (age + col("ahead")) % 12 == 0), (
        lit(0.0) if observed_growth else level
    )
    fitted = history.groupBy("category_name", "trust", "growth", "ahead").agg(
        level.alias("level"), coalesce(*seasonal_level_exprs).alias("in_season")
    )
    month_window = Window.partitionBy("ahead")
    shop_seasonality = coalesce(
        ratio(F.sum("in_season").over(month_window), F.sum("level").over(month_window)),
        lit(1.0),
    )
    blended_level = (
        col("trust") * col("in_season")
        + (1 - col("trust")) * col("level") * shop_seasonality
    )
    return fitted.select(
        "category_name",
        add_months(lit(cut_off), "ahead").alias("month_start"),
        (blended_level * F.pow("growth", col("ahead") / 12)).alias("forecast_revenue"),
    )


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = TRAINING_CUTOFF,
    horizon: int = 6,
    growth_bounds: tuple[float, float] = GROWTH_BOUNDS,
) -> DataFrame:
    """Return forecast, actual and baseline revenue per category and month.

    The baseline is the mean revenue of the twelve months before ``cut_off``.
    """
    lines = open_sales(spark, data_dir).lines(
        "category_name", "order_month_start", "line_total"
    )
    monthly = lines.dropna(subset="order_month_start").groupBy(
        "category_name", col("order_month_start").alias("month_start")
    )
    monthly = materialize(
        monthly.agg(
            F.sum("line_total").alias("revenue"), count("*").alias("line_count")
        )
    )
    last_year = monthly.where(
        months_between(lit(cut_off), "month_start").between(1, 12)
    )
    baseline = last_year.groupBy("category_name").agg(
        ratio(F.sum("revenue"), lit(12)).alias("baseline")
    )

    forecasts = forecast_months(monthly, cut_off, horizon, growth_bounds)
    with_actuals = join_null_safe(forecasts, monthly, ["category_name", "month_start"])
    return join_null_safe(with_actuals, baseline, ["category_name"]).select(
        "category_name",
        "month_start",
        coalesce("revenue", lit(0)).cast(AMOUNT_TYPE).alias("actual_revenue"),
        coalesce("baseline", lit(0.0)).alias("baseline_revenue"),
        "forecast_revenue",
    )
