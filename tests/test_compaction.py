"""Tests that compaction rewrites only small files or files with changed rows, and preserves table contents."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, sha1

from tests.comparing import assert_tables_equal, get_physical_plan
from tillhouse.sources import compaction, lake
from tillhouse.sources.lake import Layer, StoredTable
from tillhouse.sources.layout import MIN_FILES, Layout
from tillhouse.sources.scratch import create_small_dataframe
from tillhouse.sources.versions import Versions

NUM_ROWS = 20_000
ID_RANGE_LAYOUT = Layout(range_by=("id",))


def notes(spark, start: int, end: int):
    return spark.range(start, end).select(
        "id", sha1(col("id").cast("string")).alias("value")
    )


def changes(spark, values: dict):
    return create_small_dataframe(
        spark, list(values.items()), "id bigint, value string"
    ).coalesce(1)


def reopen_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.location)


def total_parquet_bytes(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    """Create a table in a directory whose name requires URL encoding."""
    table = Layer(spark, str(tmp_path / "the lake")).table("notes")
    table.replace(notes(spark, 0, NUM_ROWS), layout=ID_RANGE_LAYOUT)
    return table


def test_repeated_small_upserts_do_not_rewrite_files_of_older_keys(
    spark, table, tmp_path
):
    initial_files = set(table.read().inputFiles())
    initial_bytes = total_parquet_bytes(tmp_path)
    rng = random.Random(0)
    expected = dict(table.read().collect())
    for batch_no in range(40):
        batch = {
            key: f"load {batch_no}"
            for key in (
                NUM_ROWS + batch_no,
                *rng.sample(range(NUM_ROWS - 500, NUM_ROWS), 3),
            )
        }
        table.upsert(changes(spark, batch), ["id"])
        expected |= batch
    files = set(reopen_table(table).read().inputFiles())
    assert (
        dict(reopen_table(table).read().collect()) == expected
        and table.count() == NUM_ROWS + 40
    )
    assert len(initial_files) == MIN_FILES and len(initial_files - files) == 1
    assert (
        len(files) <= MIN_FILES + 2 + 40 % lake.COMPACT_AT_COUNT
        and total_parquet_bytes(tmp_path) < 1.4 * initial_bytes
    )


def test_repeated_appends_are_compacted_without_rewriting_base_files(spark, table):
    initial_files = set(table.read().inputFiles())
    for batch_no in range(40):
        table.append(
            notes(spark, NUM_ROWS + 5 * batch_no, NUM_ROWS + 5 * batch_no + 5).coalesce(
                1
            ),
            progress=batch_no,
        )
    table.compact()
    files = set(reopen_table(table).read().inputFiles())
    assert initial_files < files and len(files) == MIN_FILES + 1
    assert (table.count(), table.progress()) == (NUM_ROWS + 200, 39)
    assert_tables_equal(reopen_table(table).read(), notes(spark, 0, NUM_ROWS + 200))


def test_interrupted_compaction_loses_no_data(spark, table, monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    table.upsert(
        changes(spark, {7: "new"}),
        ["id"],
        removed=changes(spark, {8: None}),
        marks={"source": "a"},
    )
    position = table.position()
    expected = table.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "publish", raise_interrupted)
        table.compact()
    assert_tables_equal(reopen_table(table).read(), expected)
    reopen_table(table).compact()
    assert_tables_equal(table.read(), expected)
    assert "Join" not in get_physical_plan(table.read())
    assert (table.position(), table.marks(), table.count()) == (
        position,
        {"source": "a"},
        NUM_ROWS - 1,
    )


def test_only_rewritten_files_are_superseded_once_unreferenced(spark, table):
    initial_position = table.position()
    table.upsert(changes(spark, {7: "new"}), ["id"])
    table.compact()
    assert table.superseded(in_use=[initial_position]) == []
    assert_tables_equal(table.read(initial_position), notes(spark, 0, NUM_ROWS))
    rewritten_file, upsert_dir = map(Path, table.superseded())
    assert rewritten_file.is_file() and upsert_dir.name == "00000002"
    reopen_table(table).versions.remove_own(table.superseded())
    assert rewritten_file.exists()
    table.versions.remove_own(table.superseded())
    assert table.superseded() == [] and reopen_table(table).read().count() == NUM_ROWS


def test_partition_key_update_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_towns_df(*records):
        return create_small_dataframe(spark, records, "id bigint, town string")

    monkeypatch.setattr(lake, "COMPACT_AT_SHARE", 100)
    table = Layer(spark, str(tmp_path)).table("placed")
    table.replace(
        make_towns_df((1, "a b"), (2, "50%"), (3, None), (4, "x/[y]")),
        layout=Layout(partition_by=("town",)),
    )
    for updated_row, num_unchanged_files in (((2, "a b"), 3), ((3, "new"), 1)):
        table.upsert(make_towns_df(updated_row), ["id"])
        assert (
            sum(file.startswith("00000001/") for file in table.compact().kept)
            == num_unchanged_files
        )
    assert sorted(reopen_table(table).read().collect()) == [
        (1, "a b"),
        (2, "a b"),
        (3, "new"),
        (4, "x/[y]"),
    ]


def test_highly_compressible_data_is_sorted_in_small_tasks(
    packing_spark, tmp_path, monkeypatch
):
    def make_constant_df(step: int, value: str):
        return packing_spark.range(0, NUM_ROWS, step).withColumn("value", lit(value))

    monkeypatch.setattr(compaction, "MOST_SORTED_BYTES", 100_000, raising=False)
    table = Layer(packing_spark, str(tmp_path)).table("alike")
    table.replace(make_constant_df(1, "old"), layout=ID_RANGE_LAYOUT)
    table.upsert(make_constant_df(20, "new").coalesce(1), ["id"])
    table.compact()
    rows_per_file_df = table.read().groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2_000
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 19_000,
        "new": 1_000,
    }
