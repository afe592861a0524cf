from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.shop import make_rows, write_shop
from tillhouse.gold.jobs import star_from_source
from tillhouse.model import open_sales
from tillhouse.model.measures import summarize
from tillhouse.reports.overview import measures_by_category_country
from tillhouse.reports.trends import compute_time_measures

SMALL_SHOP_TOTALS = {
    "revenue": 405,
    "list_revenue": 640,
    "discount_amount": 235,
    "avg_selling_price": 50.625,
    "discount_rate": 0.3671875,
    "orders_count": 4,
    "avg_order_value": 101.25,
    "active_customers": 4,
    "base_customers": 3,
    "avg_days_to_pay": 12,
    "avg_days_to_ship": 3,
}


@pytest.fixture(scope="module", params=[open_sales, star_from_source])
def sales(request, spark, small_shop):
    return request.param(spark, small_shop)


def test_all_measures_match_small_shop_totals(sales):
    assert (
        summarize(sales, list(SMALL_SHOP_TOTALS)).first().asDict() == SMALL_SHOP_TOTALS
    )


def test_only_base_customers_is_non_null_when_filter_matches_no_rows(sales):
    row = summarize(
        sales, list(SMALL_SHOP_TOTALS), where={"order_year": col("order_year") == 1999}
    ).first()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {"base_customers": 3}


def test_base_customers_is_filtered_only_by_customer_attributes(sales):
    filters = {
        "sales_person": col("sales_person") == "north",
        "list_price": col("list_price") == 0,
    }
    assert summarize(
        sales, ["active_customers", "base_customers"], ["color"], filters
    ).collect() == [("Unkown", 1, 2)]


def test_counts_distinct_orders_per_group(sales):
    filters = {"order_qty": col("order_qty") < 3}
    assert dict(
        summarize(sales, ["orders_count"], ["category_name"], filters).collect()
    ) == {"Bikes": 3}
    assert dict(summarize(sales, ["orders_count"], ["is_discounted"]).collect()) == {
        False: 4,
        True: 1,
    }


def test_groups_by_role_playing_address_and_date_dimensions(sales):
    def get_revenue_by(attribute):
        return dict(summarize(sales, ["revenue"], [attribute]).collect())

    assert get_revenue_by("ship_country_region") == {"Here": 400, None: 5}
    assert get_revenue_by("bill_country_region") == {"Here": 350, "There": 50, None: 5}
    assert get_revenue_by("ship_year") == {2008: 290, 2009: 60, None: 55}
    assert get_revenue_by("due_day_name") == {
        "Friday": 290,
        "Thursday": 50,
        "Tuesday": 60,
        None: 5,
    }


def test_error_names_unknown_measure_or_attribute(sales):
    with pytest.raises(ValueError, match="profit"):
        summarize(sales, ["profit"])
    with pytest.raises(ValueError, match="password_hash"):
        summarize(sales, ["revenue"], ["password_hash"])


def test_star_schema_is_queryable_with_sql(spark, small_shop):
    measures_by_category_country(spark, small_shop)
    query = "SELECT gender, sum(line_total) FROM fact_sales JOIN dim_customer USING (customer_key) GROUP BY gender"
    assert dict(spark.sql(query).collect()) == {
        "Male": 290,
        "Female": 50,
        "Unknown": 65,
    }


def test_time_measures_across_a_leap_day_and_an_empty_year(spark, tmp_path):
    order_dates = ["2005-03-01", "2007-02-28", "2008-02-29", "2008-03-01", "2009-02-28"]
    shop = write_shop(
        tmp_path,
        order_header=[
            {"sales_order_id": n, "order_date": day}
            for n, day in enumerate(order_dates)
        ],
        order_detail=make_rows(
            "sales_order_detail_id sales_order_id line_total",
            *((n, n, 10**n) for n in range(5)),
        ),
    )
    measures_by_day = {
        day: tuple(measures)
        for day, *measures in compute_time_measures(
            open_sales(spark, shop), [], "day"
        ).collect()
    }
    assert len(measures_by_day) == 5 * 365 + 1
    assert measures_by_day[date(2006, 3, 1)] == (None, 1, -1, None)
    assert measures_by_day[date(2007, 3, 1)] == (None, None, None, 10)
    assert measures_by_day[date(2008, 2, 28)] == (None, 10, -1, None)
    assert measures_by_day[date(2008, 2, 29)] == (100, 10, 9, 100)
    assert measures_by_day[date(2008, 12, 31)] == (None, None, None, 1100)
    assert measures_by_day[date(2009, 2, 28)] == (10_000, None, None, 10_000)
