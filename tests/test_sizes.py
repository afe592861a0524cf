"""Tests for broadcast decisions, partition sizes and file sizes as tables grow."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, sha2

from tillhouse.operators.changes import with_ids, with_keys, without_keys
from tillhouse.operators.sizes import estimated_bytes
from tillhouse.reports import customers, products, restatement
from tillhouse.silver.wide_table import build_wide_lines
from tillhouse.sources import layout
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Layer
from tillhouse.sources.scratch import materialize

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def session(spark) -> SparkSession:
    return spark.newSession()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("choose", "count"),
    [
        (lambda df, changes_df: with_ids(df, changes_df, "id"), 50_000),
        (lambda df, changes_df: with_keys(df, changes_df, ["id"]), 50_000),
        (lambda df, changes_df: without_keys(df, changes_df, ["id"]), 150_000),
    ],
)
def test_large_key_set_from_wide_table_is_not_broadcast(
    session, tmp_path, choose, count
):
    padding = (lit("same").alias(f"text_{i}") for i in range(30))
    session.range(0, 100_000, 2, 1).select("id", *padding).write.parquet(
        f"{tmp_path}/changes"
    )
    changes_df = session.read.parquet(f"{tmp_path}/changes")
    session.conf.set(
        BROADCAST_THRESHOLD_KEY, str(2 * estimated_bytes(changes_df.select("id")))
    )
    filtered_df = choose(session.range(200_000), changes_df)
    assert "Broadcast" not in get_executed_plan(filtered_df)
    assert filtered_df.count() == count


@pytest.mark.parametrize(
    "arrangement",
    [layout.Layout(range_by=("id",)), layout.Layout(bucket_by="id", buckets=4)],
)
def test_sort_partition_count_scales_with_table_size(session, arrangement):
    def count_partitions(num_rows: int) -> int:
        return (
            arrangement.arranged(session.range(num_rows))
            ._jdf.queryExecution()
            .analyzed()
            .child()
            .numPartitions()
        )

    assert count_partitions(10**8) >= 40
    assert count_partitions(10**9) >= 9 * count_partitions(10**8)


def capture_advisory_partition_sizes(module, monkeypatch) -> list[str]:
    """Patch the module's `materialize` to append the advisory partition size to the returned list on each call."""
    sizes = []

    def record_and_materialize(df: DataFrame) -> DataFrame:
        sizes.append(df.sparkSession.conf.get(ADVISORY_PARTITION_SIZE_KEY))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return sizes


@pytest.mark.parametrize(("asked", "used"), [("64m", 8 * 1024**2), ("1m", 1024**2)])
def test_product_pairs_caps_partition_size_and_restores_session_config(
    session, sample_shop, monkeypatch, asked, used
):
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, asked)
    sizes = capture_advisory_partition_sizes(products, monkeypatch)
    pairs_df = products.product_pairs_bought_together(session, sample_shop)
    assert sizes == [str(used)] * 2
    assert "Aggregate" not in get_executed_plan(pairs_df)
    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY) == asked


def test_orders_are_aggregated_in_small_partitions_before_attribution(
    session, sample_shop, monkeypatch
):
    original = session.conf.get(ADVISORY_PARTITION_SIZE_KEY)
    sizes = capture_advisory_partition_sizes(customers, monkeypatch)
    customers.revenue_by_sales_person_as_of(session, sample_shop)
    assert sizes == [str(8 * 1024**2)]
    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY) == original


def test_stored_table_is_smaller_than_default_parquet_output(session, tmp_path):
    df = session.range(50_000, numPartitions=1).select(
        "id", md5(col("id").cast("string")).alias("code")
    )
    df.write.parquet(f"{tmp_path}/plain")
    stored_df = Layer(session, f"{tmp_path}/layer").table("codes").replace(df)
    assert estimated_bytes(stored_df) < 0.7 * estimated_bytes(
        session.read.parquet(f"{tmp_path}/plain")
    )


@pytest.mark.parametrize("share_of_products", [0.25, 1])
def test_products_that_fit_in_memory_are_broadcast_joined_after_line_shuffle(
    spark, session, data_root, share_of_products
):
    def build_lines(spark_session: SparkSession) -> DataFrame:
        return build_wide_lines(
            ExportCatalog(spark_session, data_root / "sf0.01"), datetime(2008, 8, 1)
        )

    product_bytes = estimated_bytes(
        ExportCatalog(session, data_root / "sf0.01").read("product")
    )
    session.conf.set(
        BROADCAST_THRESHOLD_KEY, str(int(share_of_products * product_bytes))
    )
    joins = [
        node
        for node in get_executed_plan(build_lines(session)).splitlines()
        if "Join" in node
    ]
    product_join, order_join = (
        next(node for node in joins if f"Join [{key}#" in node)
        for key in ("product_id", "sales_order_id")
    )
    assert "BroadcastHashJoin" in product_join and "SortMergeJoin" in order_join
    assert joins.index(product_join) < joins.index(order_join)
    assert Counter(build_lines(session).collect()) == Counter(
        build_lines(spark).collect()
    )


def test_restatement_materializes_line_changes_before_joins(
    shuffling_spark, sample_shop
):
    files = restatement.revenue_restatement(shuffling_spark, sample_shop).inputFiles()
    assert [file for file in files if "order_header_changes" in file]
    assert not [
        file
        for file in files
        if "order_detail_changes" in file or "order_detail_keys" in file
    ]


def test_compaction_target_file_size_is_capped():
    assert (
        layout.file_bytes(400 * 1024**2)
        == layout.file_bytes(400 * 1024**3)
        == 16 * 1024**2
    )


def test_both_address_joins_run_before_customer_join(shuffling_spark, sample_shop):
    plan = get_executed_plan(
        build_wide_lines(
            ExportCatalog(shuffling_spark, sample_shop), datetime(2008, 8, 1)
        )
    )
    join_keys = ("customer_id", "bill_to_address_id", "ship_to_address_id")
    last_to_first_offsets = [plan.index(f"Join [{key}#") for key in join_keys]
    assert last_to_first_offsets == sorted(last_to_first_offsets)


def test_high_cardinality_long_strings_repeated_far_apart_are_stored_once(
    session, tmp_path
):
    name_col = sha2((col("id") / 4).cast("int").cast("string"), 256).alias("name")
    df = session.range(100_000, numPartitions=1).select(name_col)
    layer = Layer(session, str(tmp_path))
    baseline_df = layer.table("once").replace(df)
    repeated_df = layer.table("recurring").replace(
        df.union(df).union(df).union(df).coalesce(1)
    )
    assert estimated_bytes(repeated_df) < 2 * estimated_bytes(baseline_df)
