"""Full and incremental loads from source tables into the Bronze layer."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import timestamp_ntz_lit, now
from tillhouse.functions.names import column
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.conform import conform, evolved
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.parallel import parallel_map
from tillhouse.plans.expectations import LoadRejectedError
from tillhouse.plans.manifest import WATERMARK_COLUMN, LoadType, Manifest, TableLoad
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.database import Database
from tillhouse.sources.lake import MetricsCheck, Layer, StoredTable
from tillhouse.sources.metrics import WriteMetrics
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Watermark used when a table is missing, is empty or has only null timestamps.
DEFAULT_WATERMARK = datetime(1900, 1, 1)
# Commit metadata keys for an incremental load: its optional load number and its starting watermark.
LOAD_MARK, WATERMARK_MARK = "load_no", "watermark"


class Increment(NamedTuple):
    watermark: datetime
    loaded: DataFrame
    rows: int


class LoadReport(NamedTuple):
    table_name: str
    load_type: str
    watermark: datetime | None
    rows_inserted: int
    rows_updated: int
    rows_after: int


def watermark_or_default(max_timestamp: Column) -> Column:
    return coalesce(max_timestamp, timestamp_ntz_lit(DEFAULT_WATERMARK))


def _make_load_check(entry: TableLoad, rows_replaced: int = 0) -> MetricsCheck:
    def check(metrics: WriteMetrics) -> None:
        if violations := list(
            entry.expect.breaches(metrics, entry.stamp, now(), rows_replaced)
        ):
            raise LoadRejectedError(entry.sink, violations)

    return check


def full_load(
    source: Catalog, bronze: Layer, entry: TableLoad, tag: str | None = None
) -> DataFrame:
    """Overwrite the table's data and schema. Only a full load can drop columns or change the layout."""
    table = bronze.table(entry.sink)
    rows_replaced = (
        table.count() if entry.expect.max_shrink is not None and table.exists() else 0
    )
    return table.replace(
        source.read(entry.source_name),
        tag,
        _make_load_check(entry, rows_replaced),
        layout=entry.layout,
    )


def high_watermark(
    table: StoredTable, watermark_column: str = WATERMARK_COLUMN
) -> datetime:
    return table.greatest(watermark_column) or DEFAULT_WATERMARK


def _read_after_watermark(
    source: Catalog, entry: TableLoad, watermark: datetime
) -> DataFrame:
    if isinstance(source, Database):
        return source.read_after(entry.source_name, entry.stamp, watermark)
    return source.read(entry.source_name).where(
        column(entry.stamp) > timestamp_ntz_lit(watermark)
    )


def incremental_load(
    source: Catalog, bronze: Layer, entry: TableLoad, load_no: int | None = None
) -> Increment:
    """Upsert source rows with a timestamp strictly after the Bronze table's high watermark.

    The watermark comes from write metrics committed with the data. It needs no table scan and no separate state that
    could drift, so a load is safe to rerun or restart. It is passed to the source as a literal, which allows predicate
    pushdown to Parquet and databases. Late-arriving rows, rows equal to the watermark and rows with a null timestamp
    are never picked up by this load.

    If ``entry.evolve`` enables schema evolution, a new source column is added with the first batch that contains it
    and is null in existing rows, which are not rewritten. A column dropped from the source is retained and is null in
    new rows. Numeric types are widened to match the source, also without a rewrite. Without schema evolution, new
    columns are ignored, missing columns raise an error, and wider values are truncated to the stored type.
    """
    table = bronze.table(entry.sink)
    watermark = high_watermark(table, entry.stamp)
    changes_df = _read_after_watermark(source, entry, watermark)
    # Tasks read a live source at different times, so fix an upper bound and defer later changes to the next load.
    # Otherwise a late task could advance the watermark past a change that an earlier task missed.
    upper_bound = changes_df.agg(F.max(column(entry.stamp))).first()[0]
    changes_df = changes_df.where(
        column(entry.stamp) <= timestamp_ntz_lit(upper_bound or watermark)
    )
    changes_df = get_latest_per_key(
        changes_df,
        entry.keys,
        [entry.sequence, entry.stamp] if entry.sequence else [entry.stamp],
    )
    if table.exists():
        changes_df = (evolved if entry.evolve else conform)(changes_df, table.schema())
    if table.exists() and upper_bound is None:
        increment = Increment(watermark, changes_df.limit(0), 0)
    else:
        metadata = {LOAD_MARK: load_no, WATERMARK_MARK: watermark.isoformat()}
        check = _make_load_check(entry)
        loaded_df = table.upsert(
            changes_df,
            entry.keys,
            evolve=entry.evolve,
            check=check,
            layout=entry.layout,
            marks=metadata,
        )
        increment = Increment(watermark, loaded_df, next(table.history()).metrics.rows)
    log.info(
        "loaded %d rows of %s stamped after %s",
        increment.rows,
        entry.source_name,
        watermark,
    )
    return increment


def apply_incremental_loads(
    loads: Iterable[tuple[int, Catalog]], bronze: Layer, entry: TableLoad
) -> DataFrame:
    """Apply numbered incremental loads to one table, committing each before the next, and return the table."""
    for load_no, source in loads:
        incremental_load(source, bronze, entry, load_no)
    return bronze.read(entry.sink)


def initial_load(source: Catalog, bronze: Layer, manifest: Manifest) -> list[DataFrame]:
    """Run a full load of every table in the manifest. Any table failure fails the run."""
    return parallel_map(
        bronze.spark, lambda entry: full_load(source, bronze, entry), manifest
    )


def load_missing_tables(source: Catalog, bronze: Layer, manifest: Manifest) -> None:
    """Run the initial load for tables that do not exist in Bronze yet."""
    initial_load(
        source,
        bronze,
        [entry for entry in manifest if not bronze.table(entry.sink).exists()],
    )


def load_tables(source: Catalog, bronze: Layer, manifest: Manifest) -> list[LoadReport]:
    """Load each manifest table using its load type, and report the inserted, updated and total row counts."""

    def load_table(entry: TableLoad) -> LoadReport:
        table = bronze.table(entry.sink)
        if not entry.is_incremental:
            full_load(source, bronze, entry)
            return LoadReport(
                entry.source_name,
                LoadType.FULL.value,
                None,
                table.count(),
                0,
                table.count(),
            )
        rows_before = table.count() if table.exists() else 0
        watermark, _, rows_loaded = incremental_load(source, bronze, entry)
        rows_inserted = table.count() - rows_before
        counts = rows_inserted, rows_loaded - rows_inserted, rows_before + rows_inserted
        return LoadReport(
            entry.source_name, LoadType.INCREMENTAL.value, watermark, *counts
        )

    return parallel_map(bronze.spark, load_table, manifest)


def refresh_bronze_tables(
    source: Catalog,
    extracts: Sequence[Catalog],
    bronze: Layer,
    manifest: Manifest,
    run_id: str,
) -> None:
    """Apply the extracts in order to incremental tables, and fully reload the others once per ``run_id``."""

    def load_table(entry: TableLoad) -> None:
        if entry.is_incremental:
            for extract in extracts:
                incremental_load(extract, bronze, entry)
        elif bronze.table(entry.sink).tag() != run_id:
            full_load(source, bronze, entry, run_id)

    parallel_map(bronze.spark, load_table, manifest)


def sync_deletes(
    table: StoredTable, keys: Sequence[str], source_df: DataFrame
) -> DataFrame:
    """Delete rows whose ``keys`` are no longer in the source, and return those keys. Only keys are read or written.

    ``source_df`` must be at least as recent as the table's last load, or newer rows would be treated as deleted.
    """
    key_columns = list(map(column, keys))
    deleted_keys_df = materialize(
        join_null_safe(
            table.read().select(key_columns),
            source_df.select(key_columns).distinct(),
            keys,
            "left_anti",
        )
    )
    if not deleted_keys_df.isEmpty():
        table.remove(deleted_keys_df.distinct(), keys)
    return deleted_keys_df


def upsert_batch(
    table: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: str = WATERMARK_COLUMN,
) -> DataFrame:
    """Deduplicate a batch to the latest row per key and upsert it, without a watermark filter.

    Returns the stored table with each row's ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    existing_df = table.read()
    loaded_df = table.upsert(
        get_latest_per_key(conform(batch_df, existing_df.schema), keys, [order_by]),
        keys,
    )
    result_df = table.read()
    for flag, lookup_df in (("_was_stored", existing_df), ("_was_loaded", loaded_df)):
        result_df = join_null_safe(
            result_df, lookup_df.select(*keys, lit(True).alias(flag)), keys
        )
    outcome = (
        when(col("_was_loaded").isNull(), "kept")
        .when(col("_was_stored"), "updated")
        .otherwise("inserted")
    )
    return result_df.select(*existing_df.columns, outcome.alias("outcome"))
