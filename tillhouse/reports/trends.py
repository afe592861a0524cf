"""Revenue trend reports: by date role, year over year, year to date and over rolling windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.amounts import ratio
from tillhouse.functions.dates import quarter_label
from tillhouse.gold.tables import build_calendar_range
from tillhouse.model import open_sales
from tillhouse.model.measures import (
    build_aggregates,
    get_measure_inputs,
    summarize,
    summarize_inputs,
)
from tillhouse.model.sales import Filters, SalesModel, not_null_filters
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.periods import (
    PERIOD,
    Grain,
    build_date_spine,
    build_year_spine,
    compute_time_measures_for_range,
    compute_time_measures_for_years,
    truncate_to_grain,
    year_to_date,
)
from tillhouse.reports.overview import REPORT_YEAR
from tillhouse.sources.scratch import materialize

# Calendar date range used by the first version of the report.
FIXED_CALENDAR_RANGE = (date(2008, 6, 1), date(2008, 7, 1))

TIME_MEASURES = ("previous_year_revenue", "yoy_growth", "revenue_ytd")
# Date range of the latest campaign, which starts and ends mid-month.
CAMPAIGN_DATE_RANGE = (date(2007, 5, 15), date(2008, 6, 15))

# Output column prefix for each date role.
ROLE_NAMES = {"order": "ordered", "ship": "shipped", "due": "due"}


def revenue_by_period(
    sales: SalesModel, by: Sequence[str], grain: Grain, where: Filters | None = None
) -> DataFrame:
    """Aggregate revenue by group and period, excluding null order dates.

    The result is materialized because the time measures read it more than once.
    """
    orders = sales.order_totals(
        *by,
        "order_date",
        totals=["revenue"],
        where={**not_null_filters("order_date"), **(where or {})},
    )
    period = truncate_to_grain(col("order_date"), grain).alias(PERIOD)
    return materialize(orders.groupBy(*by, period).agg(*build_aggregates(["revenue"])))


def compute_time_measures(
    sales: SalesModel, by: Sequence[str], grain: Grain, where: Filters | None = None
) -> DataFrame:
    """Compute revenue, previous-year revenue, YoY growth and YTD per group for all periods of the years with sales."""
    totals = revenue_by_period(sales, by, grain, where)
    return compute_time_measures_for_years(
        totals, build_year_spine(totals, by), by, grain
    )


def summarize_by_period(
    sales: SalesModel,
    measures: Sequence[str],
    by: Sequence[str],
    grain: Grain | Sequence[Grain],
    where: Filters | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Compute base and time measures for each group with dated sales and each period in the date range.

    ``start_date`` and ``end_date`` bound the range and default to spanning the full years with sales. Time measures
    can read data outside the range but always respect ``where``. Multiple grains share a single scan of the lines,
    and the result then includes a ``grain`` column.
    """
    where, base_measures = where or {}, [
        name for name in measures if name not in ("revenue", *TIME_MEASURES)
    ]
    orders = get_measure_inputs(
        sales, ["revenue", *base_measures], [*by, "order_date"], where
    )
    orders = materialize(orders.dropna(subset="order_date"))
    daily = materialize(
        orders.groupBy(*by, col("order_date").alias(PERIOD)).agg(
            *build_aggregates(["revenue"])
        )
    )
    if not (start_date and end_date):
        date_bounds = daily.agg(F.min(PERIOD), F.max(PERIOD)).first()
        min_date, max_date = (
            day or start_date or end_date or date.today() for day in date_bounds
        )
        start_date, end_date = start_date or date(
            min_date.year, 1, 1
        ), end_date or date(max_date.year, 12, 31)

    def summarize_at_grain(period_grain: Grain) -> DataFrame:
        summary = compute_time_measures_for_range(
            daily, by, period_grain, start_date, end_date
        )
        if base_measures:
            inputs = orders.where(col("order_date").between(start_date, end_date))
            inputs = inputs.withColumn(
                PERIOD, truncate_to_grain(col("order_date"), period_grain)
            )
            summary = join_null_safe(
                summary,
                summarize_inputs(inputs, sales, base_measures, [*by, PERIOD], where),
                [*by, PERIOD],
            )
        return summary.select(PERIOD, *by, *measures)

    if isinstance(grain, str):
        return summarize_at_grain(grain)
    return reduce(
        DataFrame.union,
        (summarize_at_grain(g).select(lit(g).alias("grain"), "*") for g in grain),
    )


def time_measures_any_grain(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (
        "revenue",
        "orders_count",
        "previous_year_revenue",
        "revenue_ytd",
        "yoy_growth",
    ),
    by: Sequence[str] = ("category_name", "ship_country_region"),
    where: Filters | None = None,
    grains: Sequence[Grain] = ("year", "quarter", "month"),
    date_range: tuple[date, date] = CAMPAIGN_DATE_RANGE,
) -> DataFrame:
    """Compute base and time measures at multiple grains; defaults to online sales during the latest campaign."""
    where = {"online_order_flag": col("online_order_flag")} if where is None else where
    return summarize_by_period(
        open_sales(spark, data_dir), measures, by, grains, where, *date_range
    )


def revenue_yoy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per category year over year, including months without sales."""
    monthly = compute_time_measures(
        open_sales(spark, data_dir), ["category_name"], "month"
    )
    month_start = col(PERIOD).alias("month_start")
    return monthly.select(
        "category_name", month_start, "revenue", "previous_year_revenue", "yoy_growth"
    )


def revenue_ytd_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and YTD revenue per sales person, carrying the YTD total forward on days without sales."""
    daily = compute_time_measures(open_sales(spark, data_dir), ["sales_person"], "day")
    return daily.select(
        "sales_person", col(PERIOD).alias("calendar_date"), "revenue", "revenue_ytd"
    )


def revenue_yoy_daily(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare revenue per ship country on each day of ``year`` with the same day of the previous year."""
    group_cols = ["ship_country_region"]
    date_filter = {
        "order_date": col("order_date").between(
            date(year - 1, 1, 1), date(year, 12, 31)
        )
    }
    totals = revenue_by_period(
        open_sales(spark, data_dir), group_cols, "day", date_filter
    )
    daily = compute_time_measures_for_years(
        totals,
        totals.select(*group_cols, lit(year).alias("year")).distinct(),
        group_cols,
        "day",
    )
    return daily.select(
        *group_cols,
        col(PERIOD).alias("calendar_date"),
        "revenue",
        "previous_year_revenue",
        "yoy_growth",
    )


def customer_quarterly_time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all time measures per customer for every quarter of each year in which they made a purchase."""
    group_cols = ["customer_id"]
    totals = revenue_by_period(
        open_sales(spark, data_dir),
        group_cols,
        "quarter",
        not_null_filters("customer_id"),
    )
    quarterly = compute_time_measures_for_years(
        totals,
        totals.select(*group_cols, F.year(PERIOD).alias("year")).distinct(),
        group_cols,
        "quarter",
    )
    return quarterly.select(
        *group_cols,
        F.year(PERIOD).alias("order_year"),
        quarter_label(col(PERIOD)).alias("order_quarter"),
        "revenue",
        "revenue_ytd",
        "previous_year_revenue",
        year_to_date("previous_year_revenue", group_cols).alias("previous_year_ytd"),
        "yoy_growth",
    )


def revenue_matrix_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue by quarter for each category and year, with the row total and its share of annual revenue."""
    lines = (
        open_sales(spark, data_dir)
        .lines("category_name", "order_date", "line_total")
        .dropna(subset="order_date")
    )
    quarter = F.quarter("order_date")
    quarter_sums = (
        F.sum(when(quarter == n, col("line_total"))).alias(f"q{n}_revenue")
        for n in range(1, 5)
    )
    matrix = lines.groupBy(
        "category_name", F.year("order_date").alias("order_year")
    ).agg(*quarter_sums, F.sum("line_total").alias("year_revenue"))
    year_total = F.sum("year_revenue").over(Window.partitionBy("order_year"))
    return matrix.withColumn("year_share", ratio("year_revenue", year_total))


def revenue_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and order counts by order, ship and due date; null dates group under a null month."""
    month_cols = {name: f"{role}_month_start" for role, name in ROLE_NAMES.items()}
    totals = summarize(
        open_sales(spark, data_dir),
        ["revenue", "orders_count"],
        list(month_cols.values()),
    )
    unpivoted = totals.withColumnsRenamed(
        {month_col: name for name, month_col in month_cols.items()}
    ).unpivot(["revenue", "orders_count"], list(month_cols), "role", "month_start")
    return unpivoted.groupBy("month_start").agg(
        *(
            F.sum(when(col("role") == name, col(measure))).alias(f"{name}_{suffix}")
            for measure, suffix in (("revenue", "revenue"), ("orders_count", "orders"))
            for name in month_cols
        )
    )


def revenue_by_fixed_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIXED_CALENDAR_RANGE[0],
    end_date: date = FIXED_CALENDAR_RANGE[1],
) -> DataFrame:
    """Aggregate daily sales over a fixed calendar range. Unmatched sales are grouped into one row with a null date."""
    measures = ["line_count", "revenue", "orders_count"]
    daily = summarize(open_sales(spark, data_dir), measures, ["order_date"])
    calendar = build_calendar_range(spark, start_date, end_date)
    joined = daily.join(calendar, col("order_date") == col("calendar_date"), "left")
    sum_exprs = (F.sum(name).alias(name) for name in measures)
    return joined.groupBy("calendar_date", "day_name", "is_weekend").agg(*sum_exprs)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Compute revenue, order count and exact distinct customers over the ``window_days`` days ending on each date.

    A customer is active from a purchase date until it leaves the window or they purchase again. A customer's spans
    never overlap, so they can be pre-aggregated by start date and length before being exploded into daily rows.
    """
    purchases = summarize(
        open_sales(spark, data_dir),
        ["revenue", "orders_count"],
        ["customer_id", "order_date"],
        not_null_filters("order_date"),
    )
    next_purchase = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    purchases = purchases.withColumn(
        "span", least(datediff(next_purchase, "order_date"), lit(window_days))
    )
    span_totals = materialize(
        purchases.groupBy("order_date", "span").agg(
            F.sum("revenue").alias("revenue"),
            F.sum("orders_count").alias("orders"),
            count("*").alias("customers"),
        )
    )
    exploded = span_totals.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    rolling_totals = exploded.groupBy(
        date_add("order_date", "age").alias("calendar_date")
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders_count"),
        F.sum(when(col("age") < col("span"), col("customers"))).alias(
            "active_customers"
        ),
    )
    daily = build_date_spine(span_totals, "order_date").join(
        rolling_totals, "calendar_date", "left"
    )
    return daily.fillna(0, ["orders_count", "active_customers"])
