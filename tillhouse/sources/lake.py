"""Versioned table storage for the bronze, silver and gold layers."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from tillhouse.functions.names import column
from tillhouse.operators.changes import get_latest_per_key, with_keys, without_keys
from tillhouse.operators.conform import evolved
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.compaction import plan_compaction
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.files import Location
from tillhouse.sources.layout import Layout
from tillhouse.sources.metrics import REMOVED_COLUMN, WriteMetrics, get_integer_template
from tillhouse.sources.scratch import new_scratch_folder, create_small_dataframe
from tillhouse.sources.versions import Version, Versions, folder_of

# Compact a table once its pending upserts reach this fraction of the snapshot size, or this count.
COMPACT_AT_SHARE = 0.5
COMPACT_AT_COUNT = 16
# Zero-based index of the write that each row came from.
WRITE_INDEX_COLUMN = "_write"
# Exceeds any value of an integer column, so it is the only safe upper bound for an unprofiled column.
UNKNOWN_UPPER_BOUND = 2**63

Marks = Mapping[str, Any]
MetricsCheck = Callable[[WriteMetrics], None]


def new_run_id() -> str:
    """Generate a unique ID for tagging the tables written by one run."""
    return uuid.uuid4().hex


def _union_with_write_index(versions: Sequence[Version]) -> DataFrame:
    indexed_dfs = (
        version.rows.withColumn(WRITE_INDEX_COLUMN, lit(index))
        for index, version in enumerate(versions)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), indexed_dfs)


def get_net_changes(upserts: Sequence[Version]) -> DataFrame:
    """Return the latest row per key in ``upserts``, with its ``WRITE_INDEX_COLUMN`` and a ``REMOVED_COLUMN`` flag."""
    keys = upserts[0].note["keys"]
    changes_df = _union_with_write_index(upserts)
    changes_df = (
        get_latest_per_key(changes_df, keys, [WRITE_INDEX_COLUMN])
        if keys and len(upserts) > 1
        else changes_df
    )
    return changes_df.withColumn(
        REMOVED_COLUMN,
        (
            col(REMOVED_COLUMN).isNotNull()
            if REMOVED_COLUMN in changes_df.columns
            else lit(False)
        ),
    )


def get_table_schema(versions: Sequence[Version]) -> StructType:
    """Return the table schema as of the last of ``versions``."""
    return StructType(
        [field for field in versions[-1].schema if field.name != REMOVED_COLUMN]
    )


def _apply_upserts(rows: DataFrame, upserts: Sequence[Version]) -> DataFrame:
    """Merge ``upserts`` into ``rows``, filling added columns with nulls and casting to any widened types."""
    if (
        upserts
        and (schema := get_table_schema(upserts)).simpleString()
        != rows.schema.simpleString()
    ):
        existing_cols = {name: column(name) for name in rows.columns}
        rows = rows.select(
            [
                existing_cols.get(field.name, lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            ]
        )
    if not (
        upserts := [version for version in upserts if not version.metrics.is_empty]
    ):
        return rows
    if keys := upserts[0].note["keys"]:
        rows = without_keys(rows, _union_with_write_index(upserts), keys, packed=True)
    return rows.unionByName(
        get_net_changes(upserts)
        .where(~col(REMOVED_COLUMN))
        .drop(WRITE_INDEX_COLUMN, REMOVED_COLUMN),
        allowMissingColumns=True,
    )


def _get_upper_bound(
    versions: Sequence[Version], col_name: str
) -> tuple[int | None, bool]:
    """Return a column's recorded maximum and whether it is exact, meaning no later upsert can have replaced its row."""
    upper_bound, is_exact = None, True
    for version in versions:
        version_max = version.metrics.greatest.get(col_name)
        if col_name in version.note.get("ceilings", ()):
            upper_bound, is_exact = version.note["ceilings"][col_name]
        elif col_name not in version.metrics.nulls and col_name in version.schema.names:
            upper_bound, is_exact = UNKNOWN_UPPER_BOUND, False
        elif version_max is not None and (
            upper_bound is None or version_max >= upper_bound
        ):
            upper_bound, is_exact = version_max, True
        elif (
            upper_bound is not None
            and version.note["keys"]
            and not version.metrics.is_empty
        ):
            is_exact = False
    return upper_bound, is_exact


class StoredTable:
    """A merge-on-read table made up of a snapshot and subsequent upserts, each of which stores only its changed rows.

    Each write creates a new ``position``, which stays readable until its folders are cleaned up. A write can record a
    ``progress`` number, such as the number of the extract being loaded, and custom metadata in ``marks``, such as the
    positions of its source tables. Both are committed atomically with the data, so they always stay in sync with it.
    """

    def __init__(self, location: Location):
        self.location = location
        self.versions = Versions(location)

    def exists(self, position: str | None = None) -> bool:
        return bool(self._current(position))

    def is_whole(self, position: str | None = None) -> bool:
        """Return whether all data at ``position`` is still present. A folder may exist but be missing files."""
        return self.exists(position) and all(
            version.is_whole() for version in self.parts(position)
        )

    def schema(self) -> StructType:
        return get_table_schema(self.parts())

    def layout(self) -> Layout:
        return self.parts()[0].layout

    def position(self) -> str | None:
        """Return the position of the latest write, or None if the table does not exist."""
        return next(
            (version.position for version in self.versions.newest_first()), None
        )

    def positions(self) -> list[str]:
        """Return the positions that still have a folder in storage, newest first."""
        return list(
            dict.fromkeys(version.position for version in self.versions.newest_first())
        )

    def tag(self) -> str | None:
        """Return the current snapshot's tag, or None if it is untagged or the table does not exist."""
        versions = self._current()
        return versions[0].note["tag"] if versions else None

    def progress(self) -> int | None:
        """Return the latest ``progress`` recorded by or since the last replace; None if unset or there is no table."""
        progress_values = (
            version.note.get("progress") for version in reversed(self._current())
        )
        return next((value for value in progress_values if value is not None), None)

    def marks(self, position: str | None = None) -> dict[str, Any]:
        """Return the latest value of each mark recorded by or since the last replace; empty if there is no table."""
        version_marks = (
            version.note.get("marks", {}) for version in self._current(position)
        )
        return {name: value for marks in version_marks for name, value in marks.items()}

    def history(self) -> Iterator[Version]:
        """Iterate over the replace and upsert versions whose folders still exist, newest first."""
        return (
            version
            for version in self.versions.newest_first()
            if "kept" not in version.note
        )

    def parts(self, position: str | None = None) -> list[Version]:
        """Return the snapshot and upserts that make up the table, optionally as of an earlier ``position``."""
        if not (versions := self._current(position)):
            raise FileNotFoundError(
                f"no stored table at {self.location.path} {position or ''}".rstrip()
            )
        return versions

    def read(self, position: str | None = None) -> DataFrame:
        """Read the table, optionally as of an earlier ``position``."""
        snapshot, *upserts = self.parts(position)
        return _apply_upserts(snapshot.rows, upserts)

    def count(self) -> int:
        """Return the row count. No data is read unless upserts are pending, and then only the keys in their range."""
        snapshot, *upserts = self.parts()
        if not (upserts and (keys := upserts[0].note["keys"])):
            return snapshot.row_count + sum(version.metrics.rows for version in upserts)
        decrements_df = with_keys(
            snapshot.scan(), _union_with_write_index(upserts), keys, packed=True
        ).select(lit(-1).alias("gain"))
        increments_df = (
            get_net_changes(upserts).where(~col(REMOVED_COLUMN)).select(lit(1))
        )
        return snapshot.row_count + (
            decrements_df.union(increments_df).agg(F.sum("gain")).first()[0] or 0
        )

    def greatest(self, col_name: str) -> Any:
        """Return a column's current maximum, or None if it has no values or the table does not exist.

        For a monotonically increasing timestamp or key, the result comes from write metadata without reading data.
        The column is scanned only if the row holding the maximum may since have been updated or deleted.
        """
        if not (versions := self._current()):
            return None
        schema = get_table_schema(versions)
        if col_name in schema.names and get_integer_template(schema[col_name].dataType):
            upper_bound, is_exact = _get_upper_bound(versions, col_name)
            if is_exact:
                return schema[col_name].dataType.fromInternal(upper_bound)
        return self.read().agg(F.max(column(col_name))).first()[0]

    def next_number(self, col_name: str) -> int:
        """Return one more than an integer column's highest value since the last replace, including deleted rows."""
        upper_bound, _ = _get_upper_bound(self.parts(), col_name)
        return (
            (
                self.greatest(col_name)
                if upper_bound == UNKNOWN_UPPER_BOUND
                else upper_bound
            )
            or 0
        ) + 1

    def replace(
        self,
        rows: DataFrame,
        tag: str | None = None,
        check: MetricsCheck | None = None,
        *,
        layout: Layout = Layout(),
        profiled: bool = True,
        arranged: bool = False,
        progress: int | None = None,
        marks: Marks | None = None,
    ) -> DataFrame:
        """Overwrite the table's data, schema and layout, and return the stored rows.

        ``check`` receives the write metrics before the commit. If it raises, the table is left unchanged. Disabling
        ``profiled`` speeds up the write, but finding a column's maximum then requires a scan. Set ``arranged`` to
        skip the shuffle when ``rows`` is already suitably partitioned for the layout.
        """
        rows = rows if arranged else layout.arranged(rows)
        return self._store(
            rows, layout, check, marks, profiled, keys=None, tag=tag, progress=progress
        ).rows

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        *,
        removed: DataFrame | None = None,
        evolve: bool = False,
        check: MetricsCheck | None = None,
        layout: Layout = Layout(),
        progress: int | None = None,
        marks: Marks | None = None,
    ) -> DataFrame:
        """Update rows that match ``changes_df`` on ``keys``, insert the rest, and return the stored changes.

        ``changes_df`` must have unique keys and match the table schema. ``evolve`` enables schema evolution: missing
        columns are filled with nulls, new columns are added to the table (null in its other rows), and wider types
        are adopted by the table. The bucket column keeps its type because its hash depends on it. Any other keys
        listed in ``removed`` are deleted in the same commit. A missing table is created with ``layout``.
        """
        if not (versions := self._current()):
            return self.replace(
                changes_df, check=check, layout=layout, progress=progress, marks=marks
            )
        (snapshot, *upserts), schema = versions, get_table_schema(versions)
        if evolve:
            changes_df = evolved(
                changes_df, schema, required=keys, fixed=[snapshot.layout.bucket_by]
            )
        elif changes_df.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.location.path} stores {schema.simpleString()}; conform the changes first"
            )
        if upserts and upserts[0].note["keys"] != list(keys):
            raise ValueError(
                f"{self.location.path} has upserts by {upserts[0].note['keys']}; compact it first"
            )
        if removed is not None:
            tombstones_df = removed.select(
                *map(column, keys), lit(True).alias(REMOVED_COLUMN)
            )
            changes_df = changes_df.withColumn(REMOVED_COLUMN, lit(None)).unionByName(
                tombstones_df, allowMissingColumns=True
            )
        metadata = {
            "keys": list(keys),
            "tag": None,
            "progress": progress,
            "follows": versions[-1].position,
        }
        partition_layout = Layout(snapshot.layout.partition_by)
        upserts.append(
            self._store(
                partition_layout.arranged(changes_df),
                partition_layout,
                check,
                marks,
                **metadata,
            )
        )

        pending_bytes = sum(version.note["bytes"] for version in upserts) if keys else 0
        needs_compaction = len(
            upserts
        ) >= COMPACT_AT_COUNT or pending_bytes >= COMPACT_AT_SHARE * max(
            snapshot.note["bytes"], 1
        )
        # Merge-on-read would lose the bucketing, so compact bucketed tables immediately.
        if needs_compaction or snapshot.layout.bucket_by:
            self.compact(at_any_cost=bool(snapshot.layout.bucket_by))
        stored_df = upserts[-1].rows
        return (
            stored_df
            if removed is None
            else stored_df.where(col(REMOVED_COLUMN).isNull()).drop(REMOVED_COLUMN)
        )

    def append(self, rows: DataFrame, progress: int | None = None) -> None:
        """Add rows to an append-only table."""
        self.upsert(rows, [], progress=progress)

    def remove(self, ids: DataFrame, keys: Sequence[str]) -> None:
        """Delete rows that match ``ids`` on ``keys``, writing only tombstones. Keys in ``ids`` must be unique."""
        self.upsert(
            create_small_dataframe(self.location.spark, [], self.schema()),
            keys,
            removed=ids,
        )

    def compact(self, at_any_cost: bool = True) -> Version:
        """Merge pending upserts into a new snapshot so that reads need no join, and return the written version.

        Only small files and files containing a changed key are rewritten, range-partitioned by key. The new snapshot
        references the other files in place. A few changes can touch many files, so unless ``at_any_cost`` is set, the
        upserts are only merged with each other until enough accumulate to justify the rewrite. The table's data and
        position are unchanged, and an interruption loses only the compaction work.
        """
        snapshot, *upserts = versions = self.parts()
        if not upserts:
            return snapshot
        keys = upserts[0].note["keys"]
        layout = snapshot.layout
        col_names = get_table_schema(versions).names
        plan = plan_compaction(
            snapshot,
            _union_with_write_index(upserts),
            keys,
            sum(version.note["bytes"] for version in upserts),
        )
        if at_any_cost or plan.pays or not keys:
            rewrite_df = snapshot.scan(plan.rewritten)
            rows = _apply_upserts(rewrite_df, upserts)
            num_files = plan.files_for(sum(plan.rewritten.values()))
            retained_count = snapshot.row_count - rewrite_df.count()
            metadata = {
                "keys": None,
                "kept": plan.kept,
                "kept_rows": retained_count,
                "dropped": plan.dropped(snapshot),
            }
        else:
            removed = nullif(col(REMOVED_COLUMN), lit(False)).alias(REMOVED_COLUMN)
            rows = get_net_changes(upserts).select(*map(column, col_names), removed)
            num_files = plan.files_for(0)
            metadata = {"keys": keys, "kept": {}, "follows": snapshot.position}
            layout = Layout(layout.partition_by)
        range_layout = dataclasses.replace(
            layout, range_by=layout.range_by or tuple(keys)
        )
        draft = self.versions.write(range_layout.arranged(rows, num_files), layout)
        return self.versions.publish(
            draft,
            **metadata,
            tag=snapshot.note["tag"],
            position=upserts[-1].position,
            progress=self.progress(),
            marks=self.marks(),
            bytes=draft.folder.size() + sum(metadata["kept"].values()),
            ceilings={name: _get_upper_bound(versions, name) for name in col_names},
        )

    def superseded(self, in_use: Iterable[str] = ()) -> list[str]:
        """Return the folders and files not needed now or by any version since a position or folder in ``in_use``."""
        snapshots = [
            versions[0]
            for position in (None, *in_use)
            if (versions := self._current(position))
        ]
        if not snapshots:
            return []
        oldest = min(snapshots, key=lambda version: version.name)
        referenced_folders = set(map(folder_of, oldest.kept))
        unused = [
            name
            for name in self.versions.names()
            if name < oldest.name and name not in referenced_folders
        ]
        for version in self.versions.newest_first():
            if version.name in referenced_folders:
                unused += version.own_files().keys() - oldest.kept.keys()
        return sorted(map(oldest.path_of, unused))

    def _store(
        self,
        rows: DataFrame,
        layout: Layout,
        check: MetricsCheck | None,
        marks: Marks | None,
        profiled: bool = True,
        **metadata,
    ) -> Version:
        draft = self.versions.write(rows, layout, profiled)
        if check:
            check(draft.metrics)
        position = f"{draft.name}_{uuid.uuid4().hex[:12]}"
        return self.versions.publish(
            draft,
            **metadata,
            position=position,
            marks=marks or {},
            bytes=draft.folder.size(),
        )

    def _current(self, target: str | None = None) -> list[Version]:
        """Return the latest snapshot and its upserts in order, optionally as of a ``target`` position or folder."""
        version_chain: list[Version] = []
        for version in self.versions.newest_first():
            if target in (None, version.position, version.name):
                version_chain.insert(0, version)
                if version.note["keys"] is None:
                    return version_chain
                target = version.note.get("follows")
        return []


class Layer:
    """A folder of stored tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = Location(spark, folder)
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable:
        return self._tables.setdefault(name, StoredTable(self.location / name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def positions(self, names: Iterable[str]) -> dict[str, str | None]:
        return {name: self.table(name).position() for name in names}

    def names(self) -> list[str]:
        """Return the names of the tables with at least one committed write."""
        return [
            name
            for name in self.location.names()
            if any(self.table(name).versions.newest_first())
        ]


class Lake:
    """The three medallion layers: bronze (raw copies), silver (the wide table) and gold (the star schema)."""

    def __init__(self, bronze: Layer, silver: Layer, gold: Layer):
        self.bronze = bronze
        self.silver = silver
        self.gold = gold

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> Lake:
        """Open the lake rooted at ``folder``, defaulting to a new folder in the shared scratch space."""
        folder = folder or new_scratch_folder(spark, "lake")
        return cls(
            *(
                Layer(spark, f"{folder}/{layer}")
                for layer in ("bronze", "silver", "gold")
            )
        )


def open_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Return a catalog of the tables in ``folder``, which holds either Parquet exports or a lake layer."""
    if any(name.endswith(".parquet") for name in Location(spark, folder).names()):
        return ExportCatalog(spark, folder)
    return Layer(spark, folder)
