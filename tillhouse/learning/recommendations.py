"""Recommend products that a customer is likely to buy next.

Products with shared buyers are clustered by label propagation on the customer-product graph. A product's score is the
customer's number of order lines in its cluster, multiplied by the product's share of that cluster's buyers. Every
step is linear in the number of purchases: there are no pairwise comparisons of products or customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tillhouse.learning import TRAINING_CUTOFF
from tillhouse.model.operational import build_operational_model
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.sources.lake import open_catalog
from tillhouse.sources.scratch import materialize

CUSTOMER, PRODUCT = "customer_id", "product_id"
NUM_BEST_SELLERS = 10
LABEL_PROPAGATION_ITERATIONS = 2
POSITIONS_PER_TASK = 10_000


def _select_majority_cluster(
    votes: DataFrame, key_col: str, weight: Column
) -> DataFrame:
    weights = votes.groupBy(key_col, "shelf").agg(weight.alias("weight"))
    return materialize(
        weights.groupBy(key_col).agg(
            F.max(struct("weight", "shelf"))["shelf"].alias("shelf")
        )
    )


def cluster_products(
    purchases: DataFrame, passes: int = LABEL_PROPAGATION_ITERATIONS
) -> DataFrame:
    """Assign each product a cluster label (``shelf``) by label propagation, starting from singleton clusters.

    In each pass, customers take the label they buy most from, then products take the most common label among their
    buyers. Each buyer gets one vote regardless of volume, so bulk buyers cannot dominate. More ``passes`` produce
    fewer, larger clusters. Convergence is not guaranteed, so the number of passes is fixed up front.
    """
    product_clusters = None
    for _ in range(passes):
        if product_clusters is None:
            labeled_purchases = purchases.withColumn("shelf", col(PRODUCT))
        else:
            labeled_purchases = lookup(
                purchases, product_clusters, PRODUCT, spread_by=[CUSTOMER]
            )
        customer_clusters = _select_majority_cluster(
            labeled_purchases, CUSTOMER, F.sum("lines")
        )
        product_clusters = _select_majority_cluster(
            lookup(purchases, customer_clusters, CUSTOMER, spread_by=[PRODUCT]),
            PRODUCT,
            F.count("*"),
        )
    return product_clusters


def recommend(
    purchases: DataFrame, count: int, passes: int = LABEL_PROPAGATION_ITERATIONS
) -> DataFrame:
    """Return each customer's top ``count`` products, excluding their past purchases and the shop's best sellers.

    ``purchases`` holds the order line count (``lines``) per customer and product. The null cluster contains all
    eligible products and backfills short lists. If a customer has bought n products from a cluster, their best new
    ones are within its top n + ``count``, so scoring only those gives the same result as scoring every product.
    """
    buyer_counts = materialize(
        purchases.groupBy(PRODUCT).agg(F.count("*").alias("buyers"))
    )
    best_sellers = [
        row[PRODUCT]
        for row in buyer_counts.orderBy(desc("buyers"), PRODUCT).take(NUM_BEST_SELLERS)
    ]
    product_clusters = cluster_products(
        purchases.where(~col(PRODUCT).isin(best_sellers)), passes
    )
    cluster_and_fallback = explode(array("shelf", lit(None)))

    ranked_products = product_clusters.join(buyer_counts, PRODUCT).withColumn(
        "shelf", cluster_and_fallback
    )
    ranked_products = materialize(
        add_row_numbers(ranked_products, ["shelf", desc("buyers"), PRODUCT], "position")
    )
    cluster_stats = ranked_products.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("buyers").alias("shelf_buyers"),
    )

    labeled_purchases = lookup(
        purchases, product_clusters, PRODUCT, spread_by=[CUSTOMER]
    ).withColumn("stocked", col("shelf").isNotNull())
    affinities = (
        labeled_purchases.withColumn("shelf", cluster_and_fallback)
        .groupBy(CUSTOMER, "shelf")
        .agg(
            F.sum(when(col("shelf").isNull(), 0).otherwise(col("lines"))).alias(
                "liking"
            ),
            count_if("stocked").alias("owned"),
        )
    )
    affinities = lookup(
        materialize(affinities),
        cluster_stats,
        "shelf",
        spread_by=[CUSTOMER],
        null_safe=True,
        how="inner",
    )
    max_position = least(col("first") + col("owned") + count - 1, col("last"))
    chunks = affinities.withColumn(
        "start", explode(sequence("first", max_position, lit(POSITIONS_PER_TASK)))
    )
    chunk_positions = sequence(
        "start", least(col("start") + POSITIONS_PER_TASK - 1, max_position)
    )
    candidate_positions = chunks.repartition(CUSTOMER, "start").withColumn(
        "position", explode(chunk_positions)
    )

    candidates = lookup(
        candidate_positions,
        ranked_products.drop("shelf"),
        "position",
        spread_by=[CUSTOMER],
    )
    score = col("liking") * (col("buyers") / col("shelf_buyers"))
    candidates = candidates.groupBy(CUSTOMER, PRODUCT).agg(
        F.max(score).alias("score"), F.max("buyers").alias("buyers")
    )
    rank_window = Window.partitionBy(CUSTOMER).orderBy(
        desc("score"), desc("buyers"), PRODUCT
    )
    ranked = candidates.join(purchases, [CUSTOMER, PRODUCT], "left_anti").select(
        CUSTOMER, row_number().over(rank_window).alias("recommendation_rank"), PRODUCT
    )
    return ranked.where(col("recommendation_rank") <= count)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = TRAINING_CUTOFF,
    count: int = 5,
    passes: int = LABEL_PROPAGATION_ITERATIONS,
) -> DataFrame:
    """Recommend products to customers who bought before ``cut_off``, using only those purchases.

    Reads from exports or the Bronze layer.
    """
    lines = build_operational_model(open_catalog(spark, data_dir)).lines(
        CUSTOMER, "line_product_id", "order_date"
    )
    training_lines = (
        lines.toDF(CUSTOMER, PRODUCT, "order_date")
        .dropna()
        .where(col("order_date") < cut_off)
    )
    return recommend(
        materialize(
            training_lines.groupBy(CUSTOMER, PRODUCT).agg(F.count("*").alias("lines"))
        ),
        count,
        passes,
    )
