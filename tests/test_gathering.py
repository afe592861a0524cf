"""Tests for building a large Silver table with order lines co-partitioned by customer."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, nullif, when

from tests.comparing import assert_tables_equal
from tests.shop import PERIOD_CLOSE
from tillhouse.model import links
from tillhouse.operators.gathering import PART, SALT, directory_of, copartition_for_join
from tillhouse.operators.settings import REQUIRE_ALL_CLUSTER_KEYS
from tillhouse.silver.wide_table import build_silver, build_wide_lines
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Layer


def create_session(spark: SparkSession, broadcast_threshold: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(broadcast_threshold))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_each_customer_is_written_to_one_file_unless_skewed(spark, data_root, tmp_path):
    session = create_session(spark, 50_000)
    shop = data_root / "sf0.01"
    silver_df = build_silver(
        ExportCatalog(session, shop), Layer(session, str(tmp_path)), PERIOD_CLOSE
    )
    assert_tables_equal(
        silver_df, build_wide_lines(ExportCatalog(spark, shop), PERIOD_CLOSE)
    )
    file_counts_df = (
        silver_df.select("customer_id", input_file_name())
        .distinct()
        .groupBy("customer_id")
        .count()
    )
    assert len(silver_df.inputFiles()) == 4
    assert file_counts_df.where("count > 1").count() <= 5 < file_counts_df.count() / 100
    assert session.conf.get(REQUIRE_ALL_CLUSTER_KEYS) == "true"


def test_copartitioning_preserves_edge_case_values(
    spark, awkward_shop, tmp_path, monkeypatch
):
    def spy_directory_of(*args) -> DataFrame | None:
        directories.append(directory_of(*args))
        return directories[-1]

    directories = []
    session = create_session(spark, 4_800)
    monkeypatch.setattr(links, "directory_of", spy_directory_of)
    silver_df = build_silver(
        ExportCatalog(session, awkward_shop),
        Layer(session, str(tmp_path)),
        PERIOD_CLOSE,
    )
    assert directories and directories[0] is not None
    assert_tables_equal(
        silver_df, build_wide_lines(ExportCatalog(spark, awkward_shop), PERIOD_CLOSE)
    )


def test_copartitioned_join_salts_hot_keys_and_handles_duplicate_missing_and_null_keys(
    spark,
):
    id_col = col("id")
    order_id = when(id_col % 2 == 0, 7).when(id_col % 101 != 0, id_col % 2_400 - 200)
    lines = spark.range(20_000).select("id", order_id.cast("int").alias("order_id"))
    customer_id = when(id_col % 2 == 0, id_col % 50)
    orders = spark.range(2_100).select(
        nullif(id_col % 1_999 - 100, lit(3)).alias("order_id"), customer_id.alias("by")
    )
    left_df, right_df = copartition_for_join(
        lines, orders, "order_id", directory_of(orders, "order_id", "by"), ["id"], lines
    )
    joined_df = left_df.join(right_df, ["order_id", PART, SALT], "left").drop(
        PART, SALT
    )
    assert_tables_equal(joined_df, lines.join(orders, "order_id", "left"))
    assert left_df.groupBy(PART).count().agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize("order_id", ["id * 1000003", "CAST(id AS STRING)"])
def test_directory_is_none_for_sparse_or_non_numeric_ids(packing_spark, order_id):
    assert (
        directory_of(
            packing_spark.range(100).selectExpr(f"{order_id} AS order_id", "id"),
            "order_id",
            "id",
        )
        is None
    )
