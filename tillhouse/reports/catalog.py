"""Reports on product catalog data that is not in the star schema: the category hierarchy and descriptions.

These reports read exports or Bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    reverse,
    when,
)

from tillhouse.functions.text import folded
from tillhouse.model.links import join_links
from tillhouse.model.operational import MODEL, build_operational_model
from tillhouse.model.sales import ORDER_ID
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.hierarchy import resolve_ancestry
from tillhouse.operators.joins import lookup
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.lake import open_catalog

CATEGORY_ID = "product_category_id"


def category_ancestry(catalog: Catalog) -> DataFrame:
    return resolve_ancestry(
        catalog.read("product_category"),
        CATEGORY_ID,
        "parent_product_category_id",
        "category_name",
    )


def product_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's root category, depth and category path from the root.

    ``outcome`` is 'rooted', 'broken' (missing parent), 'loop' or 'none'. The last two have null hierarchy columns.
    """
    catalog = open_catalog(spark, data_dir)
    path_from_root = when(col("outcome") != "loop", reverse("path"))
    paths = category_ancestry(catalog).select(
        CATEGORY_ID,
        "outcome",
        path_from_root[0]["id"].alias("top_category_id"),
        path_from_root[0]["label"].alias("top_category_name"),
        array_size(path_from_root).alias("depth"),
        array_join(path_from_root["label"], " > ", "").alias("category_path"),
    )
    products = catalog.read("product").select("product_id", CATEGORY_ID)
    return (
        lookup(products, paths, CATEGORY_ID, spread_by=["product_id"])
        .drop(CATEGORY_ID)
        .fillna("none", ["outcome"])
    )


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's direct revenue, plus revenue and distinct orders rolled up over its subtree."""
    catalog = open_catalog(spark, data_dir)
    paths = (
        category_ancestry(catalog)
        .select(CATEGORY_ID, "path.id")
        .toDF("known_category_id", "up")
    )
    ancestors = paths.select(explode("up").alias(CATEGORY_ID))
    subtree_sizes = ancestors.groupBy(CATEGORY_ID).agg(count("*").alias("subtree_size"))

    orders = build_operational_model(catalog).order_totals(
        "known_category_id", totals=["revenue"]
    )
    orders = lookup(
        orders, paths, "known_category_id", spread_by=[ORDER_ID], how="inner"
    )
    is_direct_category = col(CATEGORY_ID) == col("known_category_id")
    totals = (
        orders.withColumn(CATEGORY_ID, explode("up"))
        .groupBy(CATEGORY_ID)
        .agg(
            F.sum(when(is_direct_category, col("revenue"))).alias("own_revenue"),
            F.sum("revenue").alias("subtree_revenue"),
            count_distinct(ORDER_ID).alias("subtree_orders"),
        )
    )
    categories = catalog.read("product_category").select(CATEGORY_ID, "category_name")
    return (
        categories.join(subtree_sizes, CATEGORY_ID)
        .join(totals, CATEGORY_ID, "left")
        .fillna(0, ["subtree_orders"])
    )


def product_catalog_by_culture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest model description per language, or one row with a null description if it has none."""
    catalog = open_catalog(spark, data_dir)
    descriptions = catalog.read("model_description").withColumn(
        "culture_code", folded(col("culture"))
    )
    latest_descriptions = get_latest_per_key(
        descriptions,
        ["product_model_id", "culture_code"],
        ["modified_date", "product_description_id", "culture"],
    ).select(
        "product_model_id", "culture_code", "product_description_id", "description_text"
    )
    products = catalog.read("product").select(
        "product_id", "product_name", "product_model_id"
    )
    products_with_model = join_links(
        products, [MODEL], ["model_name"], catalog, ["product_id"]
    )
    return lookup(
        products_with_model,
        latest_descriptions,
        "product_model_id",
        spread_by=["product_id"],
        keys_from=products,
    ).select(
        "product_id",
        "culture_code",
        "product_name",
        "model_name",
        "product_description_id",
        "description_text",
    )
