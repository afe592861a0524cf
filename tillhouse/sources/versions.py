"""Versioned Parquet tables, stored as numbered folders that become visible only when published.

Overwriting plain Parquet is unsafe: an interrupted write loses the table, as does a retried task that reads the
data being replaced. Each write therefore goes to a new folder and is published by writing a manifest last.
A folder without a manifest is an incomplete write and is never read. Assumes a single writer per table.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.functions.names import column, quoted, text_literal
from tillhouse.sources.files import Location
from tillhouse.sources.layout import MIN_FILES, Layout, new_temp_table_name
from tillhouse.sources.metrics import WriteMetrics, measure, observe_write

MANIFEST_FILE = "_published.json"


def folder_of(file: str) -> str:
    return file.partition("/")[0]


@dataclass(frozen=True)
class Version:
    """A single version of a ``table``: its data folder and its manifest (``note``).

    A version consists of its own files plus those carried over from earlier versions (``kept``). Files are
    identified by their URL-encoded path relative to the table root.
    """

    table: Location
    name: str
    note: dict[str, Any]

    @property
    def folder(self) -> Location:
        return self.table / self.name

    @property
    def position(self) -> str:
        """An identifier for the table state after this write. Unique across tables and sortable in write order."""
        return self.note.get("position", self.name)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.note["schema"])

    @property
    def layout(self) -> Layout:
        return Layout.from_json(self.note)

    @property
    def kept(self) -> dict[str, int]:
        return self.note.get("kept", {})

    @property
    def dropped(self) -> dict[str, list[str]]:
        """The logically deleted files in each folder this version references, where the manifest records them."""
        return {self.name: [], **self.note.get("dropped", {})}

    @cached_property
    def metrics(self) -> WriteMetrics:
        """Write metrics for the files in this version's own folder."""
        return (
            WriteMetrics(**self.note["metrics"])
            if "metrics" in self.note
            else measure(self.rows)
        )

    @property
    def row_count(self) -> int:
        return self.metrics.rows + self.note.get("kept_rows", 0)

    @cached_property
    def rows(self) -> DataFrame:
        if not self.layout.bucket_by:
            return self.scan()
        # Bucketing metadata requires a catalog table. The DataFrame retains it after the table is dropped.
        spark = self.table.spark
        table_prefix = new_temp_table_name()
        try:
            return spark.sql(self.register(table_prefix, self.schema))
        finally:
            for folder in self._files_by_folder():
                spark.sql(f"DROP TABLE IF EXISTS {table_prefix}_{folder}")

    def scan(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the given files as plain Parquet, defaulting to all files in this version."""
        paths = (
            [self.folder.path, *map(self.path_of, self.kept)]
            if files is None
            else map(self.path_of, files)
        )
        reader = self.table.spark.read.schema(self.schema)
        if not self.layout.partition_by:
            return reader.parquet(*paths)
        reader = reader.options(
            basePath=self.table.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*paths).select(*map(column, self.schema.names))

    def path_of(self, file: str) -> str:
        return f"{self.table.path}/{unquote(file)}"

    @property
    def file_of_row(self) -> str:
        """A SQL expression for the table-relative path of a row's source file."""
        return f"substring_index(_metadata.file_path, '/', {-2 - len(self.layout.partition_by)})"

    def own_files(self) -> dict[str, int]:
        """Return the size in bytes of each file in this version's folder, without opening any files."""
        reader = self.table.spark.read.format("binaryFile").options(
            recursiveFileLookup=True
        )
        file_sizes_df = reader.load(self.folder.path).select(
            expr(self.file_of_row), "length"
        )
        return dict(file_sizes_df.coalesce(MIN_FILES).collect())

    def is_whole(self) -> bool:
        """Check that all files in this version still exist, reading only file listings and Parquet footers."""
        referenced_versions = (
            Version(self.table, folder, self.note)
            for folder, files in self._files_by_folder().items()
            if files
        )
        existing_files = {
            file
            for version in referenced_versions
            if version.folder.exists()
            for file in version.own_files()
        }
        return (
            existing_files.issuperset(self.kept)
            and self.scan().count() == self.row_count + self.metrics.removed
        )

    def register(self, prefix: str, schema: StructType) -> str:
        """Register each referenced folder as external table ``<prefix>_<folder>`` and return SQL that unions them."""
        selects = []
        for folder, files in self._files_by_folder().items():
            self.layout.register(f"{prefix}_{folder}", schema, self.table / folder)
            where_clause = self._choosing(files, self.dropped.get(folder))
            selects.append(
                f"SELECT {', '.join(map(quoted, schema.names))} FROM {prefix}_{folder}{where_clause}"
            )
        return " UNION ALL ".join(selects)

    def _choosing(
        self, retained_files: list[str], dropped_files: list[str] | None
    ) -> str:
        """Build a WHERE clause from the shorter file list, so it grows with the folder's changes and not its size."""
        operator, files = (
            ("IN", retained_files)
            if dropped_files is None or len(retained_files) < len(dropped_files)
            else ("NOT IN", dropped_files)
        )
        return (
            f" WHERE {self.file_of_row} {operator} ({', '.join(map(text_literal, files))})"
            if files
            else ""
        )

    def _files_by_folder(self) -> dict[str, list[str]]:
        """Group carried-over files by folder. This version's own folder is read in full and maps to an empty list."""
        files_by_folder: dict[str, list[str]] = {self.name: []}
        for file in self.kept:
            files_by_folder.setdefault(folder_of(file), []).append(file)
        return files_by_folder


class Versions:
    """Manages the numbered version folders of a single table."""

    def __init__(self, table: Location):
        self.table = table
        self._published: dict[str, Version] = {}
        self._written: set[str] = set()

    def names(self) -> list[str]:
        return [name for name in self.table.names() if name.isdigit()]

    def newest_first(self) -> Iterator[Version]:
        for name in reversed(self.names()):
            manifest_file = self.table / name / MANIFEST_FILE
            if name not in self._published and manifest_file.exists():
                self._published[name] = Version(
                    self.table, name, json.loads(manifest_file.read_text())
                )
            if name in self._published:
                yield self._published[name]

    def write(
        self, rows: DataFrame, layout: Layout = Layout(), profiled: bool = True
    ) -> Version:
        """Write ``rows`` to the next version folder, which is not visible to readers until published."""
        name = f"{max(map(int, self.names()), default=0) + 1:08d}"
        metrics = observe_write(
            rows, partial(layout.write, folder=self.table / name), profiled
        )
        self._written.add(name)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "metrics": metrics._asdict(),
            **asdict(layout),
        }
        return Version(self.table, name, manifest)

    def publish(self, staged_version: Version, **metadata: Any) -> Version:
        manifest = {**staged_version.note, **metadata}
        (staged_version.folder / MANIFEST_FILE).publish_text(json.dumps(manifest))
        self._published[staged_version.name] = Version(
            self.table, staged_version.name, manifest
        )
        return self._published[staged_version.name]

    def remove_own(self, paths: Iterable[str]) -> None:
        """Delete the given folders and files only if this instance wrote them, leaving other runs' output intact."""
        for path in paths:
            if any(
                f"{path}/".startswith(f"{self.table.path}/{name}/")
                for name in self._written
            ):
                Location(self.table.spark, path).remove()
