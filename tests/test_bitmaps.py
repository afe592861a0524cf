"""Tests that ID bitmap filters select the same rows as a join without shuffling the filtered table."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import (
    assert_tables_equal,
    get_physical_plan,
    measure_max_shuffle_rows,
)
from tillhouse.operators.bitmaps import build_bitmap
from tillhouse.operators.changes import (
    flag_matching_ids,
    apply_all_changes,
    with_ids,
    with_keys,
    without_keys,
)
from tillhouse.sources.scratch import create_small_dataframe

BOUNDARY_VALUES = [
    -(2**63),
    -4097,
    -4096,
    -65,
    -64,
    -1,
    0,
    63,
    64,
    4095,
    4096,
    2**63 - 1,
]


@pytest.mark.parametrize(
    "edges", [BOUNDARY_VALUES[::2], [None, *BOUNDARY_VALUES[1::2], 0, 0]]
)
def test_bitmap_filter_matches_join_result(packing_spark, edges):
    def make_ids_df(extra_ids: list, step: int):
        return create_small_dataframe(
            packing_spark,
            [(id_,) for id_ in (*extra_ids, *range(100, 4000, step))],
            "id bigint",
        )

    df = make_ids_df([None, None, *BOUNDARY_VALUES, 64], 2)
    keys_df = make_ids_df(edges, 3)
    for filter_fn, key in (
        (with_ids, "id"),
        (with_keys, ["id"]),
        (without_keys, ["id"]),
    ):
        filtered_df = filter_fn(df, keys_df, key, packed=True)
        assert "_words" in get_physical_plan(filtered_df)
        assert_tables_equal(filtered_df, filter_fn(df, keys_df, key))
    expected_df = df.join(
        keys_df.distinct().withColumn("found", lit(True)), "id", "left"
    )
    assert_tables_equal(
        flag_matching_ids(df, keys_df, "id", "found", ["id"]), expected_df
    )


def test_bitmap_is_not_built_for_sparse_or_string_ids(packing_spark):
    ids_df = packing_spark.range(1_000)
    assert build_bitmap(ids_df, "id", headroom=4).count() == 1
    assert (
        build_bitmap(ids_df.withColumn("id", col("id") * 10**6), "id", headroom=4)
        is None
    )
    assert (
        build_bitmap(
            ids_df.withColumn("id", col("id").cast("string")), "id", headroom=4
        )
        is None
    )


def test_changes_too_large_to_broadcast_are_applied_without_shuffling_target(
    packing_spark,
):
    target_df = packing_spark.range(20_000).withColumn("value", lit("old"))
    changes_df = packing_spark.range(0, 20_000, 10).withColumns(
        {"value": lit("new"), "batch_no": lit(1)}
    )
    result_df = apply_all_changes(target_df, changes_df)
    assert measure_max_shuffle_rows(result_df) <= 2_000
    assert dict(result_df.groupBy("value").count().collect()) == {
        "old": 18_000,
        "new": 2_000,
    }
