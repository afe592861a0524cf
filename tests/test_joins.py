from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, spark_partition_id, when

from tests.comparing import assert_tables_equal, get_physical_plan
from tillhouse.operators.changes import get_latest_per_key, without_keys
from tillhouse.operators.joins import compute_hot_key_salts, lookup
from tillhouse.sources.scratch import create_small_dataframe

NUM_ROWS = 30_000


@pytest.fixture
def lines(shuffling_spark):
    """Return skewed rows: a third have key 7, a third have a null key, and the rest have distinct keys."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return shuffling_spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def table(shuffling_spark):
    """Return a lookup table covering half the keys in `lines`, with a narrower key type and one null key."""
    keys_df = shuffling_spark.range(NUM_ROWS // 2).select(
        nullif("id", lit(0)).cast("int").alias("key"), "id"
    )
    return keys_df.withColumnRenamed("id", "found")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(lines, table, how, null_safe):
    salted_df = lookup(
        lines, table, "key", spread_by=["id"], null_safe=null_safe, how=how
    )
    right_df = table.withColumnRenamed("key", "other_key")
    join_condition = (
        col("key").eqNullSafe(col("other_key"))
        if null_safe
        else col("key") == col("other_key")
    )
    expected_df = lines.join(right_df, join_condition, how).drop("other_key")
    assert "_salt" in get_physical_plan(salted_df)
    assert_tables_equal(salted_df.select(expected_df.columns), expected_df)


def test_only_hot_keys_are_salted(lines):
    assert len(compute_hot_key_salts(lines, ["key"])) == 2
    assert compute_hot_key_salts(lines, ["id"]) == {}
    assert compute_hot_key_salts(lines.limit(0), ["key"]) == {}


def test_hot_keys_are_distributed_across_partitions(lines, table):
    joined_df = lookup(lines, table, "key", spread_by=["id"]).withColumn(
        "task", spark_partition_id()
    )
    for is_hot_key in (col("key") == 7, col("key").isNull()):
        max_partition_rows = (
            joined_df.groupBy("task")
            .agg(count_if(is_hot_key).alias("rows"))
            .agg(F.max("rows"))
            .first()[0]
        )
        assert max_partition_rows < 0.6 * NUM_ROWS / 3


def test_small_table_is_broadcast_without_salting(spark):
    df = spark.range(NUM_ROWS).withColumn("key", col("id") % 2)
    plan = get_physical_plan(
        lookup(df, spark.range(9).toDF("key"), "key", spread_by=["id"])
    )
    assert "Broadcast" in plan and "_salt" not in plan


@pytest.mark.parametrize("removed", [[], [5], [None], [None, 2, 9], [-1]])
def test_key_removal_matches_with_and_without_shuffle(spark, shuffling_spark, removed):
    keys = [None, 1, 2, 5, 5, 8]
    for session in (spark, shuffling_spark):
        df, removed_df = (
            create_small_dataframe(session, [(key,) for key in side], "`a.key` int")
            for side in (keys, removed)
        )
        remaining_keys = [
            row[0] for row in without_keys(df, removed_df, ["a.key"]).collect()
        ]
        assert sorted(remaining_keys, key=str) == sorted(
            (key for key in keys if key not in removed), key=str
        )


def test_latest_per_key_keeps_entire_row_and_breaks_ties_on_other_columns(spark):
    records = [
        (1, None, "z"),
        (1, 1, "y"),
        (1, 2, None),
        (2, 3, "a"),
        (2, 3, "b"),
        (None, None, "c"),
    ]
    df = create_small_dataframe(spark, records, "key int, stamp int, value string")
    assert set(get_latest_per_key(df, ["key"], ["stamp"]).collect()) == {
        (1, 2, None),
        (2, 3, "b"),
        (None, None, "c"),
    }
