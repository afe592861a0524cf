"""Physical table layout: partitioning, bucketing and file sizing. A layout affects query cost, never query results."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from tillhouse.functions.names import column, quoted, text_literal
from tillhouse.operators.sizes import estimated_bytes, scanned_bytes, shuffle_partitions
from tillhouse.sources.files import Location

# Each file's rows are sorted by a single task and take roughly 20 times the file size in memory.
LARGEST_FILE_BYTES = 16 * 1024**2
SMALLEST_FILE_BYTES = 32 * 1024
MIN_FILES = 8
# Below this average row count per file, a shuffle to merge the files is worthwhile.
MIN_ROWS_PER_FILE = 5_000
COMPRESSION = "zstd"
# By default, Parquet falls back to plain encoding once a column's dictionary exceeds 1 MB (about 30,000 names).
FILE_OPTIONS = {
    "compression": COMPRESSION,
    "parquet.compression.codec.zstd.level": 6,
    "parquet.dictionary.page.size": 8 * 1024**2,
    "parquet.page.row.count.limit": 100_000,
}
# The size Spark reports for a source it cannot estimate, such as a database.
UNKNOWN_BYTES = 2**63 - 1


def file_bytes(table_bytes: int) -> int:
    """Return the target file size, chosen so that rewriting one file touches only a small part of the table."""
    return min(
        LARGEST_FILE_BYTES, max(math.ceil(table_bytes / MIN_FILES), SMALLEST_FILE_BYTES)
    )


def estimate_min_partitions(rows: DataFrame) -> int:
    """Estimate how many partitions the inputs of ``rows`` need for one task to sort each; 1 if the size is unknown."""
    input_bytes = scanned_bytes(rows)
    return (
        math.ceil(input_bytes / LARGEST_FILE_BYTES)
        if 0 < input_bytes < UNKNOWN_BYTES
        else 1
    )


def has_enough_rows_per_file(rows: DataFrame, folder: Column) -> bool:
    """Return whether writing ``rows`` partitioned by ``folder`` without a shuffle averages enough rows per file."""
    row_counts_df = (
        rows.select(spark_partition_id().alias("task"), folder.alias("folder"))
        .groupBy("task", "folder")
        .count()
    )
    return (row_counts_df.agg(avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. By default, rows are written with their existing partitioning, without a shuffle.

    ``partition_by`` creates a folder per value of those columns, enabling partition pruning. ``range_by``
    range-partitions files on those columns, so changes to recent keys affect few files. ``bucket_by`` hashes that
    column into ``buckets``, so Spark can group by it, and join on it to tables with the same bucket count, without a
    shuffle.
    """

    partition_by: tuple[str, ...] = ()
    range_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 0

    def __post_init__(self) -> None:
        if bool(self.bucket_by) != (self.buckets > 0):
            raise ValueError("bucket_by and a positive number of buckets go together")
        if self.bucket_by and self.partition_by:
            raise ValueError("a table has either buckets or partition folders")

    @classmethod
    def from_json(cls, fields: dict) -> Layout:
        columns = (tuple(fields.get(name, ())) for name in ("partition_by", "range_by"))
        return cls(*columns, fields.get("bucket_by"), fields.get("buckets", 0))

    def arranged(self, rows: DataFrame, num_files: int | None = None) -> DataFrame:
        """Repartition ``rows`` to write about ``num_files`` files. By default, the count is based on data size.

        Ranges are evenly sized, so a skewed partition or bucket is still written by many tasks.
        """
        bucket_exprs = (
            [pmod(F.hash(column(self.bucket_by)), lit(self.buckets))]
            if self.bucket_by
            else []
        )
        sort_columns = [
            *map(column, self.partition_by),
            *bucket_exprs,
            *map(column, self._sort_by),
        ]
        if num_files is None:
            if not self._sort_by:
                return rows.hint("rebalance", *sort_columns) if sort_columns else rows
            # Join size estimates are far too high, so cap the file count based on the input size.
            size_bytes = estimated_bytes(rows)
            max_files = max(
                shuffle_partitions(rows), MIN_FILES, estimate_min_partitions(rows)
            )
            num_files = min(math.ceil(size_bytes / file_bytes(size_bytes)), max_files)
        num_files = max(num_files, 1)
        return (
            rows.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
                *sort_columns
            )
            if sort_columns
            else rows.repartition(num_files)
        )

    def write(self, rows: DataFrame, folder: Location) -> None:
        writer = rows.write.format("parquet").options(**FILE_OPTIONS)
        if not self.bucket_by:
            writer.partitionBy(*self.partition_by).save(folder.path)
            return
        # Spark only supports bucketed writes to a table. Dropping an external table leaves its files in place.
        temp_table_name = new_temp_table_name()
        writer.bucketBy(self.buckets, self.bucket_by).sortBy(
            *self._sort_by
        ).saveAsTable(temp_table_name, path=folder.qualified())
        rows.sparkSession.sql(f"DROP TABLE {temp_table_name}")

    def register(self, name: str, schema: StructType, folder: Location) -> None:
        """Register an existing folder as the external table ``name``. The catalog never owns or deletes the files."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet"
        ]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if self.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({quoted(self.bucket_by)}) INTO {self.buckets} BUCKETS"
            )
        folder.spark.sql(
            f"{' '.join(clauses)} LOCATION {text_literal(folder.qualified())}"
        )
        if self.partition_by:
            folder.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    @property
    def _sort_by(self) -> list[str]:
        return list(dict.fromkeys(filter(None, (self.bucket_by, *self.range_by))))


def new_temp_table_name() -> str:
    """Generate a unique name for an external table that is dropped immediately after use."""
    return f"tillhouse_{uuid.uuid4().hex}"
