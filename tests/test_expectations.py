"""A load that violates its manifest expectations leaves the table and its watermark unchanged."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparing import corrupt_files
from tillhouse.bronze.loads import full_load, high_watermark, incremental_load
from tillhouse.plans.expectations import Expectations, LoadRejectedError
from tillhouse.plans.manifest import manifest_from_json
from tillhouse.sources.catalog import Overlay
from tillhouse.sources.lake import Layer
from tillhouse.sources.metrics import WriteMetrics
from tillhouse.sources.scratch import create_small_dataframe

JUNE = datetime(2008, 6, 1)
JULY = datetime(2008, 7, 1)
(NOTES,) = manifest_from_json(
    """[{"source": "notes", "keys": ["id"], "load_type": "incremental",
         "expect": {"max_null_share": {"ID": 0, "value": 0.5}, "max_shrink": 0.25, "max_hours_ahead": 24}}]"""
)


def notes(spark, *records):
    return Overlay(
        notes=create_small_dataframe(
            spark, records, "id bigint, value string, modified_date timestamp_ntz"
        )
    )


@pytest.mark.parametrize(
    ("expect", "broken"),
    [
        ({}, []),
        (
            {
                "max_null_share": {"value": 0.29},
                "max_shrink": 0.5,
                "max_hours_ahead": 2,
            },
            [],
        ),
        ({"max_null_share": {"value": 0.28, "missing": 0.99}}, ["max_null_share"] * 2),
        ({"max_shrink": 0, "max_hours_ahead": 0}, ["max_shrink", "max_hours_ahead"]),
    ],
)
def test_expectation_fails_only_when_threshold_is_exceeded(expect, broken):
    metrics = WriteMetrics(
        rows=100, removed=0, nulls={"Value": 29}, greatest={"Stamp": 3 * 3_600 * 10**6}
    )
    breaches = Expectations(**expect).breaches(
        metrics, "stamp", datetime(1970, 1, 1, 1), rows_replaced=200
    )
    assert [rule for rule, _ in breaches] == broken


def test_empty_load_replacing_no_rows_meets_expectations():
    assert not list(
        NOTES.expect.breaches(WriteMetrics(0, 0, {}, {}), NOTES.stamp, JUNE)
    )


def test_rejects_percentage_where_fraction_is_expected():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Expectations(max_shrink=25)


def test_truncated_export_does_not_overwrite_table(spark, tmp_path):
    bronze = Layer(spark, str(tmp_path))
    records = [(note_id, "a", JUNE) for note_id in range(4)]
    full_load(notes(spark, *records), bronze, NOTES)
    with pytest.raises(LoadRejectedError, match="2 rows would replace 4"):
        full_load(notes(spark, *records[:2]), bronze, NOTES)
    assert Layer(spark, str(tmp_path)).read("notes").count() == 4
    assert full_load(notes(spark, *records[:3]), bronze, NOTES).count() == 3


def test_future_timestamp_does_not_advance_watermark(spark, tmp_path):
    bronze = Layer(spark, str(tmp_path))
    incremental_load(notes(spark, (1, "a", JUNE)), bronze, NOTES)
    with pytest.raises(LoadRejectedError, match="into the future"):
        incremental_load(
            notes(spark, (2, "b", JULY), (3, "c", datetime(9008, 7, 1))), bronze, NOTES
        )
    assert (
        incremental_load(
            notes(spark, (2, "b", JULY), (3, "c", JULY)), bronze, NOTES
        ).rows
        == 2
    )


def test_rejected_load_does_not_scan_existing_data(spark, tmp_path):
    bronze = Layer(spark, str(tmp_path))
    full_load(notes(spark, (1, "a", JUNE), (2, "b", JUNE)), bronze, NOTES)
    corrupt_files(tmp_path.rglob("*.parquet"))
    for load in (full_load, incremental_load):
        with pytest.raises(LoadRejectedError, match="ID is null in 1 of 1 rows"):
            load(notes(spark, (None, "c", JULY)), bronze, NOTES)
    assert high_watermark(bronze.table("notes")) == JUNE
