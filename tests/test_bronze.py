from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.comparing import assert_tables_equal, get_physical_plan
from tests.shop import make_rows, write_shop
from tillhouse.bronze.loads import (
    DEFAULT_WATERMARK,
    full_load,
    incremental_load,
    initial_load,
    load_tables,
    upsert_batch,
)
from tillhouse.operators.conform import conform
from tillhouse.plans.manifest import LoadType, TableLoad, manifest_from_json
from tillhouse.quality.loads import detect_source_drift, audit_watermark_misses
from tillhouse.sources.catalog import Overlay
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Layer, StoredTable
from tillhouse.sources.scratch import create_small_dataframe

NOTES_LOAD = TableLoad("notes", "raw_notes", ("id",), LoadType.INCREMENTAL)


def june_timestamp(day: int) -> datetime:
    return datetime(2008, 6, day)


def notes(spark, *records):
    return Overlay(
        notes=create_small_dataframe(
            spark, records, "id bigint, value string, modified_date timestamp_ntz"
        )
    )


def read_stored_values(bronze: Layer) -> dict:
    return dict(bronze.read(NOTES_LOAD.sink).select("id", "value").collect())


@pytest.fixture
def bronze(spark, tmp_path):
    bronze = Layer(spark, str(tmp_path / "bronze"))
    full_load(
        notes(
            spark,
            (1, "a", june_timestamp(1)),
            (2, "b", june_timestamp(5)),
            (3, "c", june_timestamp(3)),
        ),
        bronze,
        NOTES_LOAD,
    )
    return bronze


@pytest.fixture
def source(spark):
    """Differs from ``bronze`` by an update, a watermark tie, a delete, an insert, a late row and a null timestamp."""
    return notes(
        spark,
        (1, "a2", june_timestamp(6)),
        (2, "b2", june_timestamp(5)),
        (4, "d", june_timestamp(7)),
        (5, "e", june_timestamp(2)),
        (6, "f", None),
    )


def test_incremental_load_ingests_rows_strictly_after_watermark_once(bronze, source):
    assert load_tables(source, bronze, [NOTES_LOAD]) == [
        ("notes", "incremental", june_timestamp(5), 1, 1, 4)
    ]
    assert load_tables(source, bronze, [NOTES_LOAD]) == [
        ("notes", "incremental", june_timestamp(7), 0, 0, 4)
    ]
    assert read_stored_values(bronze) == {1: "a2", 2: "b", 3: "c", 4: "d"}


def test_drift_detection_reports_changes_missed_by_watermark(bronze, source):
    incremental_load(source, bronze, NOTES_LOAD)
    assert sorted(
        detect_source_drift(
            bronze.read(NOTES_LOAD.sink), source.read("notes"), NOTES_LOAD.keys
        ).collect()
    ) == [
        (2, "stale", june_timestamp(5), june_timestamp(5)),
        (3, "deleted", june_timestamp(3), None),
        (5, "missing", None, june_timestamp(2)),
        (6, "missing", None, None),
    ]


def test_watermark_audit_counts_missed_changes_by_reason(spark, tmp_path):
    records = (
        (1, june_timestamp(6)),
        (1, june_timestamp(6)),
        (2, june_timestamp(5)),
        (3, june_timestamp(2)),
        (4, june_timestamp(4)),
        (5, None),
    )
    changes = make_rows(
        "customer_id modified_date batch_no",
        *((*row, 1) for row in records),
        (6, june_timestamp(6), 2),
    )
    shop = write_shop(
        tmp_path,
        shop_customer=[{"customer_id": 1, "modified_date": june_timestamp(5)}],
        customer_changes=changes,
    )
    assert sorted(audit_watermark_misses(spark, shop).drop("table_name").collect()) == [
        (1, june_timestamp(5), 6, 1, 1, 2, 1, 1, june_timestamp(2)),
        (2, june_timestamp(6), 1, 0, 1, 0, 0, 0, None),
    ]


def test_missing_target_table_is_loaded_from_default_watermark(spark, tmp_path, source):
    bronze = Layer(spark, str(tmp_path))
    assert load_tables(source, bronze, [NOTES_LOAD]) == [
        ("notes", "incremental", DEFAULT_WATERMARK, 4, 0, 4)
    ]
    assert set(read_stored_values(bronze)) == {1, 2, 4, 5}


def test_incremental_load_keeps_latest_record_per_key(spark, bronze):
    incremental_load(
        notes(
            spark,
            (1, "z", june_timestamp(6)),
            (1, None, june_timestamp(8)),
            (1, None, june_timestamp(8)),
        ),
        bronze,
        NOTES_LOAD,
    )
    assert read_stored_values(bronze) == {1: None, 2: "b", 3: "c"}


def test_full_load_applies_deletes_and_schema_changes(bronze, source):
    new_schema_df = source.read("notes").drop("value").withColumn("photo", lit(b"\x00"))
    full_load(Overlay(notes=new_schema_df), bronze, NOTES_LOAD)
    assert_tables_equal(bronze.read(NOTES_LOAD.sink), new_schema_df)


def test_watermark_filter_is_pushed_down_to_source(
    spark, bronze, source, tmp_path, monkeypatch
):
    source.read("notes").write.parquet(str(tmp_path / "notes.parquet"))
    monkeypatch.setattr(
        StoredTable, "upsert", lambda _table, changes, _keys, **_: changes
    )
    loaded_df = incremental_load(
        ExportCatalog(spark, str(tmp_path)), bronze, NOTES_LOAD
    ).loaded
    assert "GreaterThan(modified_date,2008-06-05T00:00)" in get_physical_plan(loaded_df)


def test_table_load_failure_fails_the_run(spark, small_shop, tmp_path):
    manifest = [TableLoad("product", "product"), TableLoad("no_such_table", "other")]
    for load_fn in (initial_load, load_tables):
        with pytest.raises(AnalysisException):
            load_fn(
                ExportCatalog(spark, small_shop), Layer(spark, str(tmp_path)), manifest
            )


def test_upsert_batch_matches_on_composite_key(spark, tmp_path):
    def make_addresses_df(*records):
        return create_small_dataframe(
            spark,
            records,
            "customer int, address int, kind string, modified_date timestamp_ntz",
        )

    table = Layer(spark, str(tmp_path)).table("addresses")
    table.replace(
        make_addresses_df(
            (1, 1, "home", june_timestamp(9)), (1, 2, "office", june_timestamp(1))
        )
    )
    batch_df = make_addresses_df(
        (1, 1, "old", None), (1, 1, "new", june_timestamp(2)), (2, 1, "new", None)
    )
    assert sorted(upsert_batch(table, batch_df, ["customer", "address"]).collect()) == [
        (1, 1, "new", june_timestamp(2), "updated"),
        (1, 2, "office", june_timestamp(1), "kept"),
        (2, 1, "new", None, "inserted"),
    ]


def test_conform_rejects_boolean_to_numeric_cast(spark):
    with pytest.raises(ValueError, match="boolean"):
        conform(
            create_small_dataframe(spark, [(True,)], "flag boolean"),
            StructType.fromDDL("flag int"),
        )


def test_manifest_is_parsed_from_json():
    text = '[{"source": "notes", "sink": "raw_notes", "keys": ["id"], "load_type": "incremental"}, {"source": "a"}]'
    assert manifest_from_json(text) == [NOTES_LOAD, TableLoad("a", "a")]


@pytest.mark.parametrize(
    "text",
    [
        '[{"source": "a", "load_type": "incremental"}]',
        '[{"source": "a", "load_type": "sometimes"}]',
        '[{"source": "a", "layout": {"bucket_by": "id"}}]',
        '[{"source": "a"}, {"source": "b", "sink": "a"}]',
    ],
)
def test_invalid_manifest_is_rejected(text):
    with pytest.raises(ValueError):
        manifest_from_json(text)
