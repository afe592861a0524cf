"""Check that the models beat naive baselines on holdout orders, without data leakage."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.comparing import assert_tables_equal, run_sql
from tests.shop import generate_edge_case_tables, make_rows, write_shop
from tillhouse.learning import recommendations
from tillhouse.learning.forecast import forecast_category_revenue, forecast_months
from tillhouse.learning.segments import RFM_FEATURES, customer_segments
from tillhouse.learning.shipping import predict_days_to_ship
from tillhouse.sources.scratch import create_small_dataframe

ORDER_LINES_FROM_CLAUSE = "FROM order_detail JOIN order_header USING (sales_order_id)"


@pytest.fixture(scope="module")
def medium_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case dataset with altered outcomes for the holdout orders (2008 onward)."""
    tables = generate_edge_case_tables(seed=1)
    holdout_orders = [
        order
        for order in tables["order_header"]
        if (order["order_date"] or datetime.min).year >= 2008
    ]
    for order in holdout_orders:
        order.update(ship_date=datetime(2020, 1, 1), order_status=3, modified_date=None)
    holdout_ids = {order["sales_order_id"] for order in holdout_orders}
    for line in tables["order_detail"]:
        if line["sales_order_id"] in holdout_ids:
            line.update(line_total=12345, product_id=0)
    return write_shop(tmp_path_factory.mktemp("future"), **tables)


def test_forecast_beats_prior_year_mean(spark, data_root):
    forecast_pdf = forecast_category_revenue(spark, str(data_root / "sf0.1")).toPandas()
    actual = forecast_pdf.actual_revenue.astype(float)
    assert (forecast_pdf.forecast_revenue - actual).abs().sum() <= 0.8 * (
        forecast_pdf.baseline_revenue - actual
    ).abs().sum()


def test_forecast_extrapolates_seasonality_and_trend(spark, tmp_path):
    def compute_revenue(year, month):
        return round((300 if month == 5 else 100) * 1.5 ** (year - 2005), 4)

    months = [(year, month) for year in (2005, 2006, 2007) for month in range(1, 13)]
    lines = [(n, n, compute_revenue(*month)) for n, month in enumerate(months)]
    shop = write_shop(
        tmp_path,
        order_header=[
            {"sales_order_id": n, "order_date": datetime(*month, 9)}
            for n, month in enumerate(months)
        ],
        order_detail=make_rows(
            "sales_order_detail_id sales_order_id line_total", *lines
        ),
    )
    forecast_pdf = (
        forecast_category_revenue(spark, shop).orderBy("month_start").toPandas()
    )
    assert list(forecast_pdf.forecast_revenue) == pytest.approx(
        [compute_revenue(2008, month) for month in range(1, 7)]
    )


def test_forecast_uses_oldest_of_eight_years(spark):
    def run_forecast(first_year_revenue: int, **options) -> float:
        months = [
            date(year, month, 1) for year in range(2000, 2008) for month in range(1, 13)
        ]
        rows = [
            ("Bikes", month, first_year_revenue if month.year == 2000 else 100, 1)
            for month in months
        ]
        monthly_df = create_small_dataframe(
            spark,
            rows,
            "category_name string, month_start date, revenue int, line_count int",
        )
        return (
            forecast_months(monthly_df, date(2008, 1, 1), 1, **options)
            .first()
            .forecast_revenue
        )

    assert run_forecast(100) == pytest.approx(100) and run_forecast(
        20
    ) != pytest.approx(100, rel=0.05)
    assert run_forecast(900, growth_bounds=(1.0, 1.0)) == pytest.approx(200)


def test_growing_forecast_is_robust_to_date_outlier(spark):
    months = [
        date(year, month, 1) for year in range(2000, 2008) for month in range(1, 13)
    ]
    rows = [("Bikes", month, 2 ** (month.year - 2000), 1) for month in months] + [
        ("Bikes", date(1900, 1, 1), 1, 1)
    ]
    monthly_df = create_small_dataframe(
        spark,
        rows,
        "category_name string, month_start date, revenue int, line_count int",
    )
    assert forecast_months(
        monthly_df, date(2008, 1, 1), 1
    ).first().forecast_revenue == pytest.approx(256, rel=0.02)


@pytest.mark.parametrize(
    "stray", [date(1900, 1, 1), date(2003, 1, 1), date(2004, 1, 1), date(2004, 12, 1)]
)
@pytest.mark.parametrize("growth", [0.8, 1.0])
def test_flat_or_declining_forecast_is_robust_to_date_outlier(spark, stray, growth):
    months = [
        date(year, month, 1) for year in (2005, 2006, 2007) for month in range(1, 13)
    ]
    rows = [
        ("Bikes", month, 100 * growth ** (month.year - 2008), 1) for month in months
    ] + [("Bikes", stray, 1.0, 1)]
    monthly_df = create_small_dataframe(
        spark,
        rows,
        "category_name string, month_start date, revenue double, line_count int",
    )
    assert forecast_months(
        monthly_df, date(2008, 1, 1), 1
    ).first().forecast_revenue == pytest.approx(100, rel=0.02)


def test_month_without_history_forecasts_average_for_new_shop_and_zero_for_established_shop(
    spark,
):
    def forecast_january(*years: int) -> float:
        rows = [
            ("Ices", date(year, month, 1), 100, 1)
            for year in years
            for month in (6, 7, 8)
        ]
        monthly_df = create_small_dataframe(
            spark,
            rows,
            "category_name string, month_start date, revenue int, line_count int",
        )
        return forecast_months(monthly_df, date(2008, 1, 1), 1).first().forecast_revenue

    assert (forecast_january(2007), forecast_january(2006, 2007)) == (
        pytest.approx(100),
        0,
    )


def test_forecast_actuals_and_baselines_match_reference_sql(spark, awkward_shop):
    forecast_df = forecast_category_revenue(spark, awkward_shop)
    expected_sql = f"""
        SELECT
            category_name, make_date(2008, month, 1) AS month_start,
            coalesce(sum(line_total) FILTER (date_trunc('month', order_date) = make_date(2008, month, 1)), 0)
                AS actual_revenue,
            coalesce(sum(line_total) FILTER (year(order_date) = 2007), 0)::DOUBLE / 12 AS baseline_revenue
        {ORDER_LINES_FROM_CLAUSE} LEFT JOIN product USING (product_id) LEFT JOIN product_category USING (product_category_id),
            range(1, 7) t (month)
        GROUP BY category_name, month
        HAVING min(order_date) < '2008-01-01'
    """
    assert_tables_equal(
        forecast_df.drop("forecast_revenue"), run_sql(expected_sql, awkward_shop)
    )
    assert all(
        0 <= row.forecast_revenue < float("inf") for row in forecast_df.collect()
    )


def test_days_to_ship_model_beats_training_mean(spark, medium_shop):
    avg_days_expr = "avg(date_diff('day', order_date::DATE, ship_date::DATE))"
    training_mean = run_sql(
        f"SELECT {avg_days_expr} FROM order_header WHERE order_date < '2008-01-01'",
        medium_shop,
    )[0][0].as_py()
    shipped_pdf = (
        predict_days_to_ship(spark, medium_shop).toPandas().dropna(subset="actual_days")
    )
    actual = shipped_pdf.actual_days
    assert (shipped_pdf.predicted_days - actual).abs().mean() <= 0.75 * (
        training_mean - actual
    ).abs().mean()


def test_days_to_ship_model_learns_normalized_method_and_country_effects(
    spark, tmp_path
):
    def make_order(
        order_id: int,
        order_date: datetime,
        method: str | None,
        address_id: int | None,
        days_to_ship: int | None = None,
    ) -> dict:
        ship_date = (
            None if days_to_ship is None else order_date + timedelta(days=days_to_ship)
        )
        header = {
            "sales_order_id": order_id,
            "order_date": order_date,
            "ship_date": ship_date,
        }
        return {**header, "ship_method": method, "ship_to_address_id": address_id}

    training_cases = list(
        itertools.product(
            {"AIR": 1, "air ": 1, "RAIL": 11, None: 5}.items(), {1: 0, 2: 3}.items()
        )
    )
    training_monday = datetime(2007, 6, 4)
    holdout_monday = datetime(2008, 6, 2)
    headers = [
        make_order(n, training_monday, method, address_id, method_days + country_days)
        for n, ((method, method_days), (address_id, country_days)) in enumerate(
            training_cases
        )
    ]
    headers += [
        make_order(20, training_monday, "AIR", 1),
        make_order(21, None, "AIR", 1),
    ]
    headers += [
        make_order(30 + n, holdout_monday, *features)
        for n, features in enumerate([(" Air", 2), ("rail", 1), ("SEA", 9)])
    ]
    addresses = make_rows("address_id country_region", (1, "Near"), (2, "Far"))
    shop = write_shop(tmp_path, order_header=headers, street_address=addresses)
    predictions = dict(predict_days_to_ship(spark, shop).drop("actual_days").collect())
    assert (predictions[30], predictions[31]) == pytest.approx((4, 11), abs=0.1)
    assert 1 <= predictions[32] <= 14 and len(predictions) == 3


def test_every_holdout_order_gets_a_prediction(spark, awkward_shop):
    predictions_df = predict_days_to_ship(spark, awkward_shop)
    days_expr = (
        "date_diff('day', order_date::DATE, ship_date::DATE)::INTEGER AS actual_days"
    )
    holdout_sql = f"SELECT sales_order_id, {days_expr} FROM order_header WHERE order_date >= '2008-01-01'"
    assert_tables_equal(
        predictions_df.drop("predicted_days"), run_sql(holdout_sql, awkward_shop)
    )
    assert np.isfinite(predictions_df.toPandas().predicted_days).all()


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], 0), ([(1, "2007-05-01", "2007-05-04")], 3)]
)
def test_days_to_ship_model_handles_zero_or_one_training_order(
    spark, tmp_path, earlier, expected
):
    headers = make_rows(
        "sales_order_id order_date ship_date", *earlier, (2, "2008-01-01", None)
    )
    assert predict_days_to_ship(
        spark, write_shop(tmp_path, order_header=headers)
    ).collect() == [(2, None, expected)]


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (forecast_category_revenue, "actual_revenue"),
        (predict_days_to_ship, "actual_days"),
        (recommendations.product_recommendations, "none"),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_shop, other_future, job, outcome
):
    assert_tables_equal(
        job(spark, other_future).drop(outcome), job(spark, awkward_shop).drop(outcome)
    )


def test_segments_are_compact_and_ordered_by_revenue(spark, medium_shop):
    customers_pdf = customer_segments(spark, medium_shop).toPandas()
    features = np.log1p(customers_pdf[list(RFM_FEATURES)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = customers_pdf.segment.to_numpy() - 1
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.revenue.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_segmentation_recovers_five_distinct_clusters(spark, tmp_path):
    rfm_profiles = [(0, 9, 9000), (300, 9, 900), (0, 3, 40), (300, 1, 10), (0, 1, -5)]
    orders = [
        (
            100 * cluster + member,
            datetime(2008, 6, 1) - timedelta(days=recency_days),
            amount + member / 100,
        )
        for cluster, (recency_days, order_count, amount) in enumerate(rfm_profiles)
        for member in range(6)
        for _ in range(order_count)
    ]
    orders += [(None, datetime(2008, 1, 1), 7), (1, None, 10**9)]
    headers = make_rows(
        "sales_order_id customer_id order_date",
        *((n, *order[:2]) for n, order in enumerate(orders)),
    )
    amounts = ((n, n, order[2]) for n, order in enumerate(orders))
    lines = make_rows("sales_order_detail_id sales_order_id line_total", *amounts)
    customers = customer_segments(
        spark, write_shop(tmp_path, order_header=headers, order_detail=lines)
    ).collect()
    assert {(row.customer_id // 100, row.segment) for row in customers} == {
        (cluster, cluster + 1) for cluster in range(5)
    }


@pytest.mark.parametrize("shop", ["awkward_shop", "small_shop", "empty_shop"])
def test_rfm_features_are_exact_even_with_few_or_no_customers(spark, request, shop):
    shop = request.getfixturevalue(shop)
    customers_df = customer_segments(spark, shop)
    expected_sql = f"""
        SELECT
            customer_id, (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INTEGER AS recency_days,
            count(DISTINCT sales_order_id) AS orders_count, coalesce(sum(line_total), 0) AS revenue
        {ORDER_LINES_FROM_CLAUSE} WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
    """
    assert_tables_equal(customers_df.drop("segment"), run_sql(expected_sql, shop))
    assert {row.segment for row in customers_df.collect()} <= {1, 2, 3, 4, 5}


def get_purchases_by_customer(shop: str, date_condition: str) -> dict[int, set[int]]:
    predicate = f"order_date {date_condition} AND customer_id IS NOT NULL AND product_id IS NOT NULL"
    purchases = defaultdict(set)
    for row in run_sql(
        f"SELECT customer_id, product_id {ORDER_LINES_FROM_CLAUSE} WHERE {predicate}",
        shop,
    ).to_pylist():
        purchases[row["customer_id"]].add(row["product_id"])
    return purchases


def rank_candidates_by_popularity(
    purchases: dict[int, set[int]],
) -> dict[int, list[int]]:
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    candidates = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )[10:]
    return {
        customer: [candidate for candidate in candidates if candidate not in products]
        for customer, products in purchases.items()
    }


def collect_recommendations(spark, shop: str) -> dict[int, list[int]]:
    """Return recommendations by customer, asserting each list is ranked from 1 and as long as its candidates allow."""
    recommended = defaultdict(list)
    candidates = rank_candidates_by_popularity(
        get_purchases_by_customer(shop, "< '2008-01-01'")
    )
    for customer, rank, product in sorted(
        recommendations.product_recommendations(spark, shop).collect()
    ):
        recommended[customer].append(product)
        assert (
            rank == len(set(recommended[customer])) and product in candidates[customer]
        )
    assert all(
        len(recommended[customer]) == min(5, len(products))
        for customer, products in candidates.items()
    )
    return recommended


def test_recommendations_beat_popularity_baseline(spark, medium_shop):
    holdout_purchases = get_purchases_by_customer(medium_shop, ">= '2008-01-01'")

    def count_hits(recommended):
        return sum(
            len(holdout_purchases[customer] & set(products[:5]))
            for customer, products in recommended.items()
        )

    baseline = rank_candidates_by_popularity(
        get_purchases_by_customer(medium_shop, "< '2008-01-01'")
    )
    assert count_hits(collect_recommendations(spark, medium_shop)) >= 1.5 * count_hits(
        baseline
    )


def test_unpurchased_product_from_customer_cluster_ranks_first(spark, tmp_path):
    """Every customer buys the ten best sellers. In each of three clusters, member n buys all its products except the nth."""
    baskets = {
        cluster
        + member: [
            *range(10),
            None,
            *(cluster + n for n in range(6) if n != member),
            cluster + (member + 1) % 6,
        ]
        for cluster in (100, 200, 300)
        for member in range(6)
    }
    purchases = [
        (customer, item) for customer, items in baskets.items() for item in items
    ]
    headers = [
        {"sales_order_id": id_, "customer_id": id_, "order_date": "2007-12-31 23:59"}
        for id_ in baskets
    ]
    lines = make_rows(
        "sales_order_detail_id sales_order_id product_id",
        *((n, *pair) for n, pair in enumerate(purchases)),
    )
    recommended = collect_recommendations(
        spark, write_shop(tmp_path, order_header=headers, order_detail=lines)
    )
    assert {customer: products[0] for customer, products in recommended.items()} == {
        id_: id_ for id_ in baskets
    }


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_recommendations_fill_top_k_from_available_candidates(
    shuffling_spark, request, monkeypatch, shop
):
    monkeypatch.setattr(recommendations, "POSITIONS_PER_TASK", 3)
    collect_recommendations(shuffling_spark, request.getfixturevalue(shop))
