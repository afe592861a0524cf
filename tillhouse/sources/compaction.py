"""Compaction planning: select the files to rewrite when merging a table's changes. Other files stay in place."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.names import column
from tillhouse.operators.changes import with_keys
from tillhouse.operators.sizes import row_bytes
from tillhouse.sources.layout import file_bytes
from tillhouse.sources.versions import Version, folder_of

# A file counts as small below this fraction of the target file size.
SMALL_FILE_RATIO = 0.25
# Compaction is not worthwhile if it would rewrite more than this many bytes per changed byte.
MAX_WRITE_AMPLIFICATION = 20
# Maximum in-memory size of one file's rows in the task that sorts them, regardless of compression ratio.
MOST_SORTED_BYTES = 128 * 1024**2


class CompactionPlan(NamedTuple):
    """Snapshot files to rewrite and to keep with their sizes, plus the change size and target file size, in bytes."""

    rewritten: dict[str, int]
    kept: dict[str, int]
    changed_bytes: int
    file_bytes: int

    @property
    def pays(self) -> bool:
        return (
            sum(self.rewritten.values()) <= MAX_WRITE_AMPLIFICATION * self.changed_bytes
        )

    def files_for(self, rewritten_bytes: int) -> int:
        return math.ceil((rewritten_bytes + self.changed_bytes) / self.file_bytes)

    def dropped(self, snapshot: Version) -> dict[str, list[str]]:
        """Map each folder that is still referenced to its files rewritten by this or an earlier compaction."""
        referenced_folders = set(map(folder_of, self.kept))
        dropped_files = {
            folder: list(files)
            for folder, files in snapshot.dropped.items()
            if folder in referenced_folders
        }
        for file in self.rewritten:
            dropped_files.get(folder_of(file), []).append(file)
        return dropped_files


def _get_compaction_group(file: str) -> tuple[str, ...]:
    """Return a file's partition folders and bucket ID suffix. Files can only be merged if these match."""
    _, *partition, file_name = file.split("/")
    return (*partition, *re.findall(r"_(\d+)\.c\d+\.", file_name))


def _find_affected_files(
    snapshot: Version, changes_df: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Return the files containing a changed key. Reads only key columns, from files within the changed key range."""
    file_keys_df = snapshot.scan().select(
        *map(column, keys), expr(snapshot.file_of_row).alias("_file")
    )
    return {
        file
        for (file,) in with_keys(file_keys_df, changes_df, keys, packed=True)
        .select("_file")
        .distinct()
        .collect()
    }


def _get_target_file_bytes(
    snapshot: Version, stored_bytes: int, changed_bytes: int
) -> int:
    """Return the target file size, capped so that one task can sort a file's rows in memory."""
    target_bytes = file_bytes(stored_bytes + changed_bytes)
    if (
        in_memory_bytes := snapshot.row_count * row_bytes(snapshot.scan())
    ) > MOST_SORTED_BYTES:
        return min(
            target_bytes, math.ceil(stored_bytes * MOST_SORTED_BYTES / in_memory_bytes)
        )
    return target_bytes


def plan_compaction(
    snapshot: Version, changes_df: DataFrame, keys: Sequence[str], changed_bytes: int
) -> CompactionPlan:
    """Plan a rewrite of files with updated or deleted rows, and of small files that can be merged with another.

    Without ``keys`` the changes are append-only. Each partition or bucket is left with at most two small files, so
    the file count scales with table size rather than with the number of writes.
    """
    file_sizes = snapshot.kept | snapshot.own_files()
    target_bytes = _get_target_file_bytes(
        snapshot, sum(file_sizes.values()), changed_bytes
    )
    affected_files = _find_affected_files(snapshot, changes_df, keys) if keys else set()
    small_files = {
        file
        for file, size in file_sizes.items()
        if size < SMALL_FILE_RATIO * target_bytes
    }
    group_counts = Counter(map(_get_compaction_group, affected_files | small_files))
    selected_files = affected_files | {
        file for file in small_files if group_counts[_get_compaction_group(file)] > 1
    }
    files_to_rewrite = {file: file_sizes.pop(file) for file in sorted(selected_files)}
    return CompactionPlan(files_to_rewrite, file_sizes, changed_bytes, target_bytes)
