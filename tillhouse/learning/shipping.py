"""Predict days to ship from features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, weekday

from tillhouse.functions.dates import calendar_days, day_of
from tillhouse.functions.text import folded
from tillhouse.learning import TRAINING_CUTOFF
from tillhouse.model.links import join_links
from tillhouse.model.operational import HEADER, SHIP_ADDRESS
from tillhouse.model.sales import ORDER_ID
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.lake import open_catalog
from tillhouse.sources.scratch import materialize

FEATURES = ("method", "country", "channel", "weekday")
NUM_HASHED_FEATURES = 2**14
RIDGE_PENALTY = 0.001


def build_order_features(catalog: Catalog) -> DataFrame:
    """Return each order's ``order_day``, its ``FEATURES`` as normalised strings, and its ``actual_days`` to ship."""
    orders = join_links(
        catalog.read(HEADER.table),
        [SHIP_ADDRESS],
        ["ship_country_region"],
        catalog,
        [ORDER_ID],
    )
    order_day = day_of(col("order_date"))
    return orders.select(
        ORDER_ID,
        order_day.alias("order_day"),
        folded(col("ship_method")).alias("method"),
        folded(col("ship_country_region")).alias("country"),
        col("online_order_flag").cast("string").alias("channel"),
        weekday(order_day).cast("string").alias("weekday"),
        calendar_days(col("order_date"), col("ship_date")).alias("actual_days"),
    ).fillna("", FEATURES)


def predict_days_to_ship(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to ship for orders from ``cut_off`` on, using ridge regression fitted on earlier shipped orders.

    The model is additive in method, destination, channel and weekday. Orders with identical features are aggregated
    into one weighted row, which gives the same least-squares fit from a training set that does not grow with the
    order count. Features are hashed, so unseen values contribute nothing. Reads from exports or the Bronze layer.
    """
    orders = build_order_features(open_catalog(spark, data_dir))
    training_orders = orders.where(
        (col("order_day") < cut_off) & col("actual_days").isNotNull()
    )
    training_groups = materialize(
        training_orders.groupBy(*FEATURES).agg(
            avg("actual_days").alias("mean_days"), count("*").alias("orders")
        )
    )
    scoring_orders = orders.where(col("order_day") >= cut_off)
    if training_groups.isEmpty():
        return scoring_orders.select(
            ORDER_ID, "actual_days", lit(0.0).alias("predicted_days")
        )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LinearRegression(
        labelCol="mean_days",
        weightCol="orders",
        predictionCol="predicted_days",
        regParam=RIDGE_PENALTY,
        solver="l-bfgs",
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(training_groups))
    return model.transform(hasher.transform(scoring_orders)).select(
        ORDER_ID, "actual_days", "predicted_days"
    )
