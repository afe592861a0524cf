"""Customer dimensions that preserve what a rebuild would lose: stable surrogate keys and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tillhouse.operators.changes import as_initial_batch, get_latest_per_key
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake, StoredTable
from tillhouse.sources.scratch import own_scratch

SCD1_COLUMNS = ("company_name", "sales_person", "email_address")
SCD2_COLUMNS = ("title", "first_name", "last_name", *SCD1_COLUMNS)


def upsert_with_stable_keys(
    dimension: StoredTable, customers_df: DataFrame, batch_no: int | None
) -> None:
    """Upsert customers, preserving existing surrogate keys. New customers get the next keys in customer ID order."""
    batch_df = get_latest_per_key(
        customers_df.select("customer_id", *SCD1_COLUMNS), ["customer_id"]
    )
    incoming_df = batch_df.select(
        "customer_id", lit(batch_no).cast("int").alias("first_batch_no"), *SCD1_COLUMNS
    )
    if not dimension.exists():
        dimension.replace(add_row_numbers(incoming_df, ["customer_id"], "customer_key"))
        return
    existing_keys_df = dimension.read().select(
        "customer_key", "customer_id", "first_batch_no"
    )
    max_key = dimension.greatest("customer_key") or 0
    inserts_df = add_row_numbers(
        incoming_df.join(existing_keys_df, "customer_id", "left_anti"),
        ["customer_id"],
        "customer_key",
        max_key + 1,
    )
    dimension.upsert(
        inserts_df.unionByName(existing_keys_df.join(batch_df, "customer_id")),
        ["customer_id"],
    )


def gold_stable_customer_keys(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the customer snapshot and then each extract into an SCD Type 1 dimension with stable surrogate keys."""
    exports = ExportCatalog(spark, source_dir)
    dimension = Lake.at(spark, lake_dir).gold.table("dim_customer_stable")
    with own_scratch(spark):
        upsert_with_stable_keys(dimension, exports.read("shop_customer"), None)
        for batch_no, extract in exports.extracts(["shop_customer"]):
            upsert_with_stable_keys(dimension, extract.read("shop_customer"), batch_no)
    return dimension.read()


def read_customer_batches(exports: ExportCatalog, *columns: str) -> DataFrame:
    """Read the customer snapshot and changes with ``batch_no`` and timestamp: at most one row per customer and extract."""
    customers_df = as_initial_batch(exports.read("shop_customer")).unionByName(
        exports.changes("shop_customer")
    )
    return customers_df.select(
        "customer_id", "batch_no", "modified_date", *columns
    ).distinct()


def customer_dimension_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with one row per version and its effective batch range.

    Versions are ordered by batch number, not timestamp. Changes to untracked columns, such as a password, do not
    create a new version.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("batch_no")
    )
    tracked_values = struct(*SCD2_COLUMNS)
    batches_df = read_customer_batches(ExportCatalog(spark, source_dir), *SCD2_COLUMNS)
    versions_df = batches_df.withColumn(
        "opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(customer_window))
    ).where("opens")
    to_batch_no = lead("batch_no").over(customer_window)
    history_df = versions_df.select(
        "customer_id",
        row_number().over(customer_window).alias("version_no"),
        *SCD2_COLUMNS,
        "modified_date",
        col("batch_no").alias("from_batch_no"),
        to_batch_no.alias("to_batch_no"),
        to_batch_no.isNull().alias("is_current"),
    )
    return (
        Lake.at(spark, lake_dir).gold.table("dim_customer_history").replace(history_df)
    )
