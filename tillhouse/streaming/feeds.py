"""Helpers for reading a table's files as a stream and processing all available data."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import own_scratch

ORDER_HEADER_SCHEMA = (
    "sales_order_id bigint, order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz, "
    "order_status int, online_order_flag boolean, ship_method string, customer_id bigint, "
    "ship_to_address_id bigint, bill_to_address_id bigint, sub_total decimal(19,4), tax_amt decimal(19,4), "
    "freight decimal(19,4), total_due decimal(19,4), modified_date timestamp_ntz"
)
ORDER_DETAIL_SCHEMA = (
    "sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, order_qty int, "
    "unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(38,6), "
    "modified_date timestamp_ntz"
)
FEED_SCHEMAS = {
    "order_detail": ORDER_DETAIL_SCHEMA,
    "order_detail_changes": f"{ORDER_DETAIL_SCHEMA}, batch_no int",
    "order_header_changes": f"{ORDER_HEADER_SCHEMA}, batch_no int",
}

# Limits both the work lost on failure and the number of rows per key in a micro-batch.
MAX_BYTES_PER_BATCH = 32 * 1024**3


def read_feed(spark: SparkSession, folder: str, feed_name: str) -> DataFrame:
    """Read the export ``feed_name`` as a stream, from either a folder of incoming files or a single file."""
    path = ExportCatalog(spark, folder).path(feed_name)
    if not Location(spark, path).is_folder():
        # The file source accepts only directories and globs, so convert a single file path to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        spark.readStream.schema(FEED_SCHEMAS[feed_name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter, table: Location) -> None:
    """Process all available files and stop. The checkpoint is stored next to the target table."""
    query = (
        writer.option("checkpointLocation", f"{table.path}.checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Location,
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows. A failure may replay the last batch."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with own_scratch(table.spark):
            process_batch(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch_with_cleanup
        ),
        table,
    )
