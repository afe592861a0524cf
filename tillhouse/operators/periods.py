"""Gap-free calendar periods, with year-over-year and year-to-date measures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    date_add,
    date_format,
    explode,
    lit,
    make_date,
    sequence,
    transform,
    trunc,
    when,
)

from tillhouse.functions.amounts import growth
from tillhouse.functions.dates import date_sequence
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.sizes import shuffle_partitions

Grain = Literal["day", "month", "quarter", "year"]

PERIOD = "period_start"
MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def truncate_to_grain(day: Column, grain: Grain) -> Column:
    return day if grain == "day" else trunc(day, grain)


def periods_of_year(year: Column, grain: Grain) -> Column:
    """Return an array with the start date of each period in the year."""
    if grain == "day":
        return date_sequence(
            make_date(year, lit(1), lit(1)), make_date(year, lit(12), lit(31))
        )
    return array(
        *(
            make_date(year, lit(month), lit(1))
            for month in range(1, 13, MONTHS_PER_GRAIN[grain])
        )
    )


def build_date_spine(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row per ``calendar_date`` from the earliest to the latest value of ``date_column``."""
    date_range = df.agg(
        date_sequence(F.min(date_column), F.max(date_column)).alias("days")
    )
    return date_range.select(explode("days").alias("calendar_date"))


def build_year_spine(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group of ``totals`` and ``year``, from the earliest to the latest period across all groups."""
    years = totals.agg(
        sequence(F.year(F.min(PERIOD)), F.year(F.max(PERIOD))).alias("years")
    )
    if not by:
        return years.select(explode("years").alias("year"))
    return (
        totals.select(*by)
        .distinct()
        .withColumn("year", years.scalar())
        .withColumn("year", explode("year"))
    )


def year_to_date(value_column: str, by: Sequence[str]) -> Column:
    """Sum from 1 January through the row's period. Each window partition is one group's year, at most 366 rows."""
    window = Window.partitionBy(*by, F.year(PERIOD)).orderBy(PERIOD)
    return F.sum(value_column).over(window.rowsBetween(Window.unboundedPreceding, 0))


def compute_time_measures_for_years(
    totals: DataFrame, years: DataFrame, by: Sequence[str], grain: Grain
) -> DataFrame:
    """Compute revenue, prior-year revenue, YoY growth and YTD revenue for every period of the given years.

    ``totals`` has ``by``, ``period_start`` and ``revenue`` for the periods with sales, and ``years`` has ``by`` and
    each ``year`` to report. The prior year is joined by date rather than row offset, so gaps cannot shift it, and it
    is read from ``totals`` whether or not it is reported. Both 28 and 29 February are compared with 28 February.
    """
    if grain == "day":
        # Spark sizes tasks by their input, so these few rows would otherwise be exploded into days in a single task.
        years = years.repartition(shuffle_partitions(years), *by, "year")
    periods = years.select(
        *by, explode(periods_of_year(col("year"), grain)).alias(PERIOD)
    )
    df = join_null_safe(periods, totals, [*by, PERIOD]).withColumn(
        "year_before", add_months(PERIOD, -12)
    )
    prior_year = totals.withColumnsRenamed(
        {PERIOD: "year_before", "revenue": "previous_year_revenue"}
    )
    df = join_null_safe(df, prior_year, [*by, "year_before"]).drop("year_before")
    return df.withColumns(
        {
            "yoy_growth": growth(col("revenue"), col("previous_year_revenue")),
            "revenue_ytd": year_to_date("revenue", by),
        }
    )


def compute_time_measures_for_range(
    daily: DataFrame, by: Sequence[str], grain: Grain, start_date: date, end_date: date
) -> DataFrame:
    """Compute revenue, prior-year revenue, YoY growth and YTD revenue per group and period overlapping the range.

    ``daily`` has ``by``, ``period_start`` and ``revenue`` for all days with sales. Each period is clipped to the range
    and compared with the same days of the prior year. YTD revenue starts on 1 January regardless of the range.
    """
    day, revenue = col(PERIOD), col("revenue")

    def attribute_revenue(
        days: Column, name: str, since: date = start_date
    ) -> DataFrame:
        periods = transform(
            F.filter(days, lambda d: d.between(since, end_date)),
            lambda d: truncate_to_grain(d, grain),
        )
        return daily.select(
            *by, explode(array_distinct(periods)).alias(PERIOD), revenue.alias(name)
        )

    # 28 February maps to both 28 and 29 February of a following leap year; 29 February maps only at coarser grains.
    next_year_date = add_months(day, 12)
    is_leap_day = date_format(day, "MM-dd") == "02-29"
    leap_day = when(
        date_format(date_add(next_year_date, 1), "MM-dd") == "02-29",
        date_add(next_year_date, 1),
    )
    comparison_dates = array(
        when(~is_leap_day | lit(grain != "day"), next_year_date), leap_day
    )

    groups = (
        daily.select(*by).distinct() if by else daily.sparkSession.range(1).select()
    )
    years = groups.withColumn(
        "year", explode(sequence(lit(start_date.year), lit(end_date.year)))
    )
    dfs = [
        years.select(*by, explode(periods_of_year(col("year"), grain)).alias(PERIOD)),
        attribute_revenue(array(day), "revenue"),
        attribute_revenue(comparison_dates, "previous_year_revenue"),
        attribute_revenue(array(day), "revenue_ytd", since=date(start_date.year, 1, 1)),
    ]
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    df = df.groupBy(*by, PERIOD).agg(
        *(F.sum(name).alias(name) for name in df.columns[len(by) + 1 :])
    )
    df = df.withColumns(
        {
            "yoy_growth": growth(revenue, col("previous_year_revenue")),
            "revenue_ytd": year_to_date("revenue_ytd", by),
        }
    )
    return df.where(day.between(truncate_to_grain(lit(start_date), grain), end_date))
