from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparing import get_physical_plan, measure_max_shuffle_rows
from tillhouse.operators.parallel import parallel_map
from tillhouse.sources import lake
from tillhouse.sources.catalog import Metastore
from tillhouse.sources.files import Location
from tillhouse.sources.lake import Layer
from tillhouse.sources.scratch import (
    materialize,
    new_scratch_folder,
    own_scratch,
    get_scratch_root,
    create_small_dataframe,
)

JANUARY, FEBRUARY, MARCH = (date(2008, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    """Return a table with IDs 1 to 3, configured so that its small size does not trigger compaction."""
    monkeypatch.setattr(lake, "COMPACT_AT_SHARE", 100)
    table = Layer(spark, str(tmp_path)).table("numbers")
    table.replace(numbers(spark, (1, 10), (2, 20), (3, 30)))
    return table


def numbers(spark, *records):
    return create_small_dataframe(spark, records, "id bigint, value int")


def get_parquet_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_upsert_updates_and_inserts_without_rewriting_existing_files(
    spark, table, tmp_path
):
    original_mtimes = get_parquet_mtimes(tmp_path)
    table.upsert(numbers(spark, (2, 21), (4, 40), (None, 0)), ["id"])
    table.upsert(numbers(spark, (2, None), (None, 1)), ["id"])
    reloaded_df = Layer(spark, str(tmp_path)).read("numbers")
    assert sorted(reloaded_df.collect(), key=str) == [
        (1, 10),
        (2, None),
        (3, 30),
        (4, 40),
        (None, 1),
    ]
    assert original_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_upserts_are_compacted_into_snapshot_at_count_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(lake, "COMPACT_AT_COUNT", 2)
    table.upsert(numbers(spark, (1, 11)), ["id"])
    assert "Join" in get_physical_plan(table.read()) and table.superseded() == []
    table.upsert(numbers(spark, (5, 50)), ["id"])
    assert (
        "Join" not in get_physical_plan(table.read()) and len(table.superseded()) == 3
    )
    assert dict(table.read().collect()) == {1: 11, 2: 20, 3: 30, 5: 50}


def test_greatest_value_ignores_replaced_rows(spark, table):
    assert table.greatest("value") == 30
    table.upsert(numbers(spark, (3, 5)), ["id"])
    assert table.greatest("value") == 20
    table.upsert(numbers(spark, (4, 99)), ["id"])
    table.upsert(numbers(spark), ["id"])
    assert table.greatest("value") == 99
    table.upsert(numbers(spark, (1, None), (2, None), (3, None), (4, None)), ["id"])
    assert table.greatest("value") is None


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100, numPartitions=4).select(
        "id",
        when(col("id") < 90, 0).otherwise(raise_error("lost the disk")).alias("value"),
    )
    with pytest.raises(Exception, match="lost the disk"):
        table.upsert(failing_df, ["id"])
    assert dict(table.read().collect()) == {1: 10, 2: 20, 3: 30}
    table.upsert(numbers(spark, (3, 31)), ["id"])
    assert dict(table.read().collect()) == {1: 10, 2: 20, 3: 31}


def test_read_ignores_uncommitted_files(spark, table):
    table.versions.write(numbers(spark, (9, 90)))
    assert table.read().count() == 3


def test_upsert_rejects_mismatched_schema_or_key(spark, table):
    with pytest.raises(ValueError, match="conform"):
        table.upsert(
            create_small_dataframe(spark, [(1, "ten")], "id bigint, value string"),
            ["id"],
        )
    table.upsert(numbers(spark, (1, 11)), ["id"])
    with pytest.raises(ValueError, match="compact"):
        table.upsert(numbers(spark, (1, 11)), ["value"])


def test_missing_table_raises_on_read_and_is_created_on_upsert(spark, tmp_path):
    table = Layer(spark, str(tmp_path)).table("new")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(numbers(spark, (1, 10)), ["id"])
    assert table.read().collect() == [(1, 10)]


def test_metastore_reads_tables_by_name(spark):
    numbers(spark, (1, 10)).createOrReplaceGlobalTempView("numbers")
    assert Metastore(spark, "global_temp").read("numbers").collect() == [(1, 10)]


def test_scratch_scope_uses_shared_root_and_cleans_up_only_its_own_folders(spark):
    def write_scratch_folder(_=None) -> str:
        folder = new_scratch_folder(spark, "test")
        spark.range(1).write.parquet(folder)
        return folder

    existing_df = materialize(spark.range(3))
    with own_scratch(spark), ThreadPoolExecutor(1) as unrelated_pool:
        scoped_folders = [
            write_scratch_folder(),
            *parallel_map(spark, write_scratch_folder, range(2)),
        ]
        unrelated_folder = unrelated_pool.submit(write_scratch_folder).result()
    assert all(
        folder.startswith(get_scratch_root(spark))
        and not Location(spark, folder).exists()
        for folder in scoped_folders
    )
    assert Location(spark, unrelated_folder).exists() and existing_df.count() == 3


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_merge_on_read_avoids_snapshot_shuffle_when_upserts_are_too_large_to_broadcast(
    packing_spark, tmp_path
):
    def make_df(step: int, text: str):
        return packing_spark.range(0, 20_000, step).select(
            "id", lit(text).alias("text"), F.hash("id").alias("noise")
        )

    table = Layer(packing_spark, str(tmp_path)).table("large")
    table.replace(make_df(1, "old"))
    table.upsert(
        make_df(10, "new"), ["id"], removed=packing_spark.range(1, 20_000, 100)
    )
    assert len(table.parts()) == 2 and measure_max_shuffle_rows(table.read()) <= 2_200
    assert dict(table.read().groupBy("text").count().collect()) == {
        "old": 17_800,
        "new": 2_000,
    }
    assert table.count() == 19_800
