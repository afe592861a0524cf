"""Bronze load history, built from metrics observed at write time without scanning table data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.bronze.loads import DEFAULT_WATERMARK, LOAD_MARK, WATERMARK_MARK
from tillhouse.plans.manifest import Manifest, TableLoad
from tillhouse.sources.lake import Layer
from tillhouse.sources.scratch import create_small_dataframe
from tillhouse.sources.versions import Version

LEDGER_SCHEMA = (
    "table_name string, load_no int, watermark timestamp_ntz, row_count bigint, rows_removed bigint, "
    "column_count int, null_cells bigint, high_watermark timestamp_ntz"
)


def _to_ledger_row(entry: TableLoad, version: Version) -> tuple:
    metrics = version.metrics
    metadata = version.note.get("marks", {})
    watermark = (
        datetime.fromisoformat(metadata[WATERMARK_MARK])
        if WATERMARK_MARK in metadata
        else None
    )
    high_watermark = DEFAULT_WATERMARK
    if entry.stamp in metrics.greatest:
        high_watermark = version.schema[entry.stamp].dataType.fromInternal(
            metrics.greatest[entry.stamp]
        )
    counts = (
        metrics.rows,
        metrics.removed,
        len(metrics.nulls),
        sum(metrics.nulls.values()),
    )
    return entry.sink, metadata.get(LOAD_MARK), watermark, *counts, high_watermark


def _build_ledger(
    bronze: Layer, writes: Iterable[tuple[TableLoad, Version]]
) -> DataFrame:
    return create_small_dataframe(
        bronze.spark,
        [_to_ledger_row(entry, version) for entry, version in writes],
        LEDGER_SCHEMA,
    )


def read_load_ledger(bronze: Layer, manifest: Manifest) -> DataFrame:
    """Return one row per retained table version, with its starting watermark and write metrics.

    Full loads have no starting watermark. A load that finds no new data writes no version and so has no row.
    """
    return _build_ledger(
        bronze,
        (
            (entry, version)
            for entry in manifest
            for version in bronze.table(entry.sink).history()
        ),
    )


def summarize_full_loads(bronze: Layer, manifest: Manifest) -> DataFrame:
    """Return one row per table for a just-completed full load, for reconciliation against the source."""
    latest_writes_df = _build_ledger(
        bronze,
        ((entry, next(bronze.table(entry.sink).history())) for entry in manifest),
    )
    return latest_writes_df.drop("load_no", "watermark", "rows_removed")
