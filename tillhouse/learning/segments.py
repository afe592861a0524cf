"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    log1p,
)

from tillhouse.functions.amounts import AMOUNT_TYPE
from tillhouse.model import open_sales
from tillhouse.model.measures import summarize
from tillhouse.model.sales import SalesModel, not_null_filters
from tillhouse.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "orders_count", "revenue")


def compute_rfm_features(sales: SalesModel) -> DataFrame:
    """Return each customer's order count, revenue and recency in days relative to the shop's latest order."""
    measures = ["last_order_date", "orders_count", "revenue"]
    customers = materialize(
        summarize(
            sales,
            measures,
            ["customer_id"],
            not_null_filters("customer_id", "order_date"),
        )
    )
    reference_date = customers.agg(F.max("last_order_date")).first()[0]
    return customers.select(
        "customer_id",
        datediff(lit(reference_date).cast("date"), "last_order_date").alias(
            "recency_days"
        ),
        "orders_count",
        coalesce("revenue", lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by k-means on standardised log RFM features, numbering segments from 1 by descending spend."""
    customers = compute_rfm_features(open_sales(spark, data_dir))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(1))
    log_features = {
        f"log_{name}": log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in RFM_FEATURES
    }
    features_df = customers.withColumns(log_features)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="logs"),
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
            KMeans(k=segments, maxIter=50, tol=0.01, seed=1, predictionCol="cluster"),
        ]
    ).fit(features_df)
    centroid_revenues = [
        centroid[RFM_FEATURES.index("revenue")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(centroid_revenues)), key=lambda cluster: -centroid_revenues[cluster]
    )
    segment = array_position(lit(ranked_clusters), col("cluster")).cast("int")
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
