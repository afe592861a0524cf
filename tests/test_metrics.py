"""Counts and watermarks are collected at write time, without rescanning the written data."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.comparing import corrupt_files
from tests.shop import PERIOD_CLOSE
from tillhouse.bronze.ledger import read_load_ledger
from tillhouse.bronze.loads import full_load, incremental_load
from tillhouse.plans.manifest import LoadType, TableLoad
from tillhouse.silver.wide_table import CHECKS_TABLE, WIDE_TABLE, build_silver
from tillhouse.sources import lake
from tillhouse.sources.catalog import Overlay
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Layer
from tillhouse.sources.metrics import WriteMetrics
from tillhouse.sources.scratch import materialize_if_nonempty, create_small_dataframe
from tillhouse.sources.versions import MANIFEST_FILE, Versions

NOTES_LOAD = TableLoad("notes", "notes", ("id",), LoadType.INCREMENTAL)


def june_timestamp(day: int) -> datetime:
    return datetime(2008, 6, day)


def notes(spark, *records):
    return Overlay(
        notes=create_small_dataframe(
            spark, records, "id bigint, value string, modified_date timestamp_ntz"
        )
    )


@pytest.fixture(autouse=True)
def no_compaction(monkeypatch):
    monkeypatch.setattr(lake, "COMPACT_AT_SHARE", 100)


def test_write_records_row_count_null_counts_and_max_values(spark, tmp_path):
    # This timestamp falls in a daylight saving time gap in the session time zone.
    dst_gap_time = datetime(2008, 3, 9, 2, 30, 0, 1)
    early_date = date(1900, 1, 1)
    records = [
        (-(2**62), None, dst_gap_time, early_date, None),
        (-5, "a", datetime(1900, 1, 1), None, None),
    ]
    table = Layer(spark, str(tmp_path)).table("mixed")
    table.replace(
        create_small_dataframe(
            spark,
            records,
            "`a.id` bigint, text string, at timestamp_ntz, day date, nothing int",
        )
    )
    metrics = next(table.history()).metrics
    assert (metrics.rows, metrics.nulls) == (
        2,
        {"a.id": 0, "text": 1, "at": 0, "day": 1, "nothing": 2},
    )
    corrupt_files(tmp_path.rglob("*.parquet"))
    assert [table.greatest(name) for name in ("a.id", "at", "day", "nothing")] == [
        -5,
        dst_gap_time,
        early_date,
        None,
    ]


def test_deletes_are_counted_separately_and_ids_are_not_reused(spark, tmp_path):
    table = Layer(spark, str(tmp_path)).table("numbers")
    table.replace(spark.range(5))
    table.upsert(spark.range(1), ["id"], removed=spark.range(3, 9))
    assert next(table.history()).metrics == WriteMetrics(
        rows=1, removed=6, nulls={"id": 0}, greatest={"id": 0}
    )
    assert (table.count(), table.greatest("id"), table.next_number("id")) == (3, 2, 5)


def test_loads_do_not_scan_existing_data_after_compaction_and_interruption(
    spark, tmp_path, monkeypatch
):
    def corrupt_and_load(batch_no: int, *records) -> tuple:
        corrupt_files(tmp_path.rglob("*.parquet"))
        watermark, _, row_count = incremental_load(
            notes(spark, *records), Layer(spark, str(tmp_path)), NOTES_LOAD, batch_no
        )
        return watermark, row_count

    def interrupt_publish(*_, **__):
        raise InterruptedError

    bronze = Layer(spark, str(tmp_path))
    full_load(
        notes(spark, (1, "a", june_timestamp(1)), (2, None, None)), bronze, NOTES_LOAD
    )
    incremental_load(notes(spark, (1, "b", june_timestamp(2))), bronze, NOTES_LOAD, 1)
    bronze.table(NOTES_LOAD.sink).compact()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "publish", interrupt_publish)
        corrupt_and_load(2, (3, "c", june_timestamp(9)))
    assert corrupt_and_load(
        2,
        (3, None, june_timestamp(4)),
        (4, None, june_timestamp(3)),
        (5, "late", june_timestamp(2)),
    ) == (june_timestamp(2), 2)
    assert corrupt_and_load(3, (3, "again", june_timestamp(4))) == (
        june_timestamp(4),
        0,
    )
    assert read_load_ledger(bronze, [NOTES_LOAD]).drop(
        "table_name", "rows_removed", "column_count"
    ).collect() == [
        (2, june_timestamp(2), 2, 2, june_timestamp(4)),
        (1, june_timestamp(1), 1, 0, june_timestamp(2)),
        (None, None, 2, 2, june_timestamp(1)),
    ]


def test_silver_checks_do_not_rescan_written_data(
    spark, small_shop, tmp_path, monkeypatch
):
    def write_and_corrupt(versions, *args):
        staged_version = original_write(versions, *args)
        corrupt_files((tmp_path / WIDE_TABLE).rglob("*.parquet"))
        return staged_version

    original_write = Versions.write
    silver = Layer(spark, str(tmp_path))
    monkeypatch.setattr(Versions, "write", write_and_corrupt)
    build_silver(ExportCatalog(spark, small_shop), silver, PERIOD_CLOSE)
    checks = dict(silver.read(CHECKS_TABLE).collect())
    assert (
        checks["line_count"],
        checks["null_product_ids"],
        checks["null_line_ids"],
    ) == (5, 1, 0)


def test_max_value_is_correct_for_unprofiled_column(spark, tmp_path):
    table = Layer(spark, str(tmp_path)).table("numbers")
    table.replace(spark.range(9), profiled=False)
    table.upsert(spark.range(2), ["id"])
    for _ in ("pending", "folded in"):
        assert (table.count(), table.greatest("id"), table.next_number("id")) == (
            9,
            8,
            9,
        )
        table.compact()


def test_table_without_stored_metrics_falls_back_to_scan(spark, tmp_path):
    df = notes(spark, (1, "a", june_timestamp(5))).read("notes")
    version_dir = tmp_path / "notes" / "00000001"
    df.write.parquet(str(version_dir))
    (version_dir / MANIFEST_FILE).write_text(
        json.dumps(
            {"schema": df.schema.jsonValue(), "keys": None, "tag": None, "bytes": 999}
        )
    )
    bronze = Layer(spark, str(tmp_path))
    assert incremental_load(
        notes(spark, (2, "b", june_timestamp(5)), (3, "c", june_timestamp(6))),
        bronze,
        NOTES_LOAD,
    ).watermark == june_timestamp(5)
    assert bronze.table("notes").count() == bronze.read("notes").count() == 2


def test_materialization_detects_empty_results(spark):
    assert materialize_if_nonempty(spark.range(3).where(lit(False))) is None
    assert (
        materialize_if_nonempty(spark.range(3).join(spark.range(5, 9), "id").distinct())
        is None
    )
    assert materialize_if_nonempty(spark.range(3)).count() == 3
