"""Bronze load checks: rows missed by the watermark, source drift and key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tillhouse.bronze.loads import WATERMARK_COLUMN, watermark_or_default
from tillhouse.functions.names import column
from tillhouse.operators.changes import as_initial_batch
from tillhouse.plans.manifest import SHOP_MANIFEST, Manifest, TableLoad
from tillhouse.sources.exports import CHANGE_TABLES, ExportCatalog
from tillhouse.sources.lake import open_catalog


def audit_watermark_misses(
    spark: SparkSession, source_dir: str, manifest: Manifest = SHOP_MANIFEST
) -> DataFrame:
    """Count the rows per extract that a watermark load ingests, or misses due to tied, late or null timestamps."""
    exports = ExportCatalog(spark, source_dir)
    timestamp_dfs, change_dfs = [], []
    for entry in (entry for entry in manifest if entry.is_incremental):
        table_name = lit(CHANGE_TABLES[entry.source]).alias("table_name")
        changes = exports.changes(entry.source)
        for df in (as_initial_batch(exports.read(entry.source)), changes):
            timestamp_dfs.append(df.select(table_name, "batch_no", WATERMARK_COLUMN))
        change_counts = changes.groupBy("batch_no", *entry.keys, WATERMARK_COLUMN).agg(
            count("*").alias("copies")
        )
        change_dfs.append(
            change_counts.select(table_name, "batch_no", WATERMARK_COLUMN, "copies")
        )

    max_timestamps = (
        reduce(DataFrame.union, timestamp_dfs)
        .groupBy("table_name", "batch_no")
        .agg(F.max(WATERMARK_COLUMN).alias(WATERMARK_COLUMN))
    )
    prior_batches_window = (
        Window.partitionBy("table_name")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermark = watermark_or_default(F.max(WATERMARK_COLUMN).over(prior_batches_window))
    batch_watermarks = broadcast(
        max_timestamps.select("table_name", "batch_no", watermark.alias("watermark"))
    )

    modified_at = col(WATERMARK_COLUMN)
    watermark = col("watermark")
    df = reduce(DataFrame.union, change_dfs).join(
        batch_watermarks, ["table_name", "batch_no"]
    )
    return df.groupBy("table_name", "batch_no", "watermark").agg(
        F.sum("copies").alias("delivered_rows"),
        count_if(modified_at > watermark).alias("newer_rows"),
        count_if(modified_at == watermark).alias("tied_rows"),
        count_if(modified_at < watermark).alias("late_rows"),
        count_if(modified_at.isNull()).alias("unstamped_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        F.min(when(modified_at < watermark, modified_at)).alias("earliest_late_stamp"),
    )


def detect_source_drift(
    bronze_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between Bronze and the source, with each side's modified timestamp.

    ``drift`` is 'missing' if only the source has the row, 'deleted' if only Bronze has it, and 'stale' if any
    column differs under null-safe comparison. Watermark loads can cause all three; a full reload fixes them.
    """
    payload = struct(*(column(name) for name in bronze_df.columns if name not in keys))
    joined_df = bronze_df.select(*keys, payload.alias("stored")).join(
        source_df.select(*keys, payload.alias("live")), list(keys), "full"
    )
    bronze_row = col("stored")
    source_row = col("live")
    drift = (
        when(bronze_row.isNull(), "missing")
        .when(source_row.isNull(), "deleted")
        .otherwise("stale")
    )
    return joined_df.where(~bronze_row.eqNullSafe(source_row)).select(
        *keys,
        drift.alias("drift"),
        bronze_row[WATERMARK_COLUMN].alias("bronze_modified"),
        source_row[WATERMARK_COLUMN].alias("source_modified"),
    )


def manifest_key_audit(
    spark: SparkSession, source_dir: str, manifest: Manifest = SHOP_MANIFEST
) -> DataFrame:
    """Check each table's manifest key for uniqueness and count the rows an upsert on that key would drop."""
    catalog = open_catalog(spark, source_dir)

    def audit_table(entry: TableLoad) -> DataFrame:
        rows_per_key = col("count")
        row_count = coalesce(F.sum(rows_per_key), lit(0))
        key_counts = catalog.read(entry.source).groupBy(*entry.keys).count()
        return key_counts.agg(
            lit(entry.source).alias("table_name"),
            lit(",".join(entry.keys)).alias("key_column"),
            row_count.alias("row_count"),
            count("*").alias("key_count"),
            count_if(rows_per_key > 1).alias("repeated_keys"),
            coalesce(F.max(rows_per_key), lit(0)).alias("max_rows_per_key"),
            (row_count - count("*")).alias("rows_lost"),
        )

    audits = reduce(
        DataFrame.union, (audit_table(entry) for entry in manifest if entry.keys)
    )
    return audits.withColumn("upsert_safe", col("rows_lost") == 0)
