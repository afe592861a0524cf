"""Build the star schema's fact and dimension tables from cleaned order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    make_date,
    trunc,
    year,
)

from tillhouse.functions.dates import (
    CALENDAR_ATTRIBUTES,
    date_sequence,
    timestamp_ntz_lit,
    month_of,
)
from tillhouse.functions.hashes import row_hash
from tillhouse.model.rules import DATE_ROLES
from tillhouse.model.sales import LINE_ID, ORDER_ID, SalesModel
from tillhouse.model.star import (
    ADDRESSES,
    CUSTOMERS,
    DIMENSIONS,
    FACT_MONTH,
    FLAGS,
    PRODUCTS,
    Dimension,
)
from tillhouse.operators.bitmaps import build_bitmap, join_bitmap
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sizes import (
    BROADCAST_HEADROOM,
    broadcast_limit,
    fits_broadcast,
    fits_in_memory,
)
from tillhouse.sources.catalog import Overlay
from tillhouse.sources.scratch import materialize

AddressMatch = Literal["pair", "single"]

SALES_DATES = tuple(f"{role}_date" for role in DATE_ROLES)

FACT_COLUMNS = (
    "sales_order_id",
    "sales_order_detail_id",
    "customer_key",
    "flag_key",
    "product_key",
    "ship_address_key",
    "bill_address_key",
    *SALES_DATES,
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "days_to_ship",
    "days_to_due",
    "price_vs_list",
    "silver_processed_date",
    "gold_processed_date",
)

# Input columns of the fact table: its pass-through columns, and the natural keys that its surrogate keys replace.
FACT_INPUTS = (
    *(
        name
        for name in FACT_COLUMNS
        if not name.endswith("_key") and name != "gold_processed_date"
    ),
    *(name for dimension in DIMENSIONS for name in dimension.natural_key),
)


def _prededuplicate_members(dimension: Dimension, sales: SalesModel) -> SalesModel:
    """Reduce ``sales`` to roughly one line per dimension member version, if its line table is large and denormalized.

    Most members appear in every partition, so each task would shuffle all their attributes. Instead, select line IDs
    by a hash of the attributes, then filter the lines with a bitmap semi join that does not shuffle them.
    """
    lines_df = sales.tables.read(sales.line_table)
    if (
        not {LINE_ID, *dimension.columns} <= set(lines_df.columns)
        or broadcast_limit(lines_df) <= 0
        or fits_in_memory(lines_df)
    ):
        return sales
    version_groups = lines_df.groupBy(
        *dimension.natural_key, row_hash(dimension.columns)
    )
    line_ids_df = materialize(
        version_groups.agg(F.min(LINE_ID).alias(LINE_ID)).select(LINE_ID)
    )
    if (bitmap := build_bitmap(line_ids_df, LINE_ID, BROADCAST_HEADROOM)) is None:
        return sales
    filtered_df = join_bitmap(lines_df, bitmap, LINE_ID, "left_semi")
    return replace(
        sales, tables=Overlay(sales.tables, **{sales.line_table: filtered_df})
    )


def build_dimension_table(dimension: Dimension, sales: SalesModel) -> DataFrame:
    """Return one row per natural key in ``sales``, including null, with surrogate keys from 1 in natural key order.

    Keys shift when members are added or removed, so a fact table is valid only with dimensions from the same build.
    """
    if len(dimension.columns) == len(dimension.natural_key):
        return assign_surrogate_keys(dimension, sales.members(*dimension.columns))
    members_df = _prededuplicate_members(dimension, sales).members(*dimension.columns)
    return assign_surrogate_keys(
        dimension, get_latest_per_key(members_df, dimension.natural_key)
    )


def assign_surrogate_keys(
    dimension: Dimension, members_df: DataFrame, start: int = 1
) -> DataFrame:
    """Assign sequential surrogate keys from ``start`` and rename the attributes to the dimension's column names."""
    keyed_df = add_row_numbers(
        members_df.select(*dimension.columns),
        dimension.natural_key,
        dimension.key,
        start,
    )
    return keyed_df.toDF(dimension.key, *dimension.columns.values())


def build_calendar_range(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    """Build a date dimension with one row per day from ``first_day`` to ``last_day`` inclusive."""
    if first_day > last_day:
        raise ValueError(
            f"the calendar would end on {last_day}, before it starts on {first_day}"
        )
    return _explode_calendar(
        spark.range(1, numPartitions=1).select(
            date_sequence(lit(first_day), lit(last_day))
        )
    )


def build_calendar_table(
    lines_df: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Build a daily date dimension. Omitted bounds default to the full years spanned by all sales date columns."""
    if first_day and last_day:
        return build_calendar_range(lines_df.sparkSession, first_day, last_day)
    default_start = trunc(F.min(least(*SALES_DATES)), "year")
    default_end = make_date(year(F.max(greatest(*SALES_DATES))), lit(12), lit(31))
    return _explode_calendar(
        lines_df.agg(
            date_sequence(
                coalesce(lit(first_day), default_start),
                coalesce(lit(last_day), default_end),
            )
        )
    )


def _explode_calendar(date_array_df: DataFrame) -> DataFrame:
    dates_df = date_array_df.toDF("days").select(explode("days").alias("calendar_date"))
    return dates_df.withColumns(
        {
            name: attribute_fn(col("calendar_date"))
            for name, attribute_fn in CALENDAR_ATTRIBUTES.items()
        }
    )


def build_fact_table(
    lines_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    processed_at: datetime,
    address_match: AddressMatch = "pair",
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table by replacing the lines' dimension attributes with surrogate keys. No key is null.

    The address dimension has one row per shipping and billing address pair. ``pair`` joins on both IDs and uses
    the resulting key for both roles. ``single`` joins each role on its own ID, which fans out a line to every pair
    that shares the address and inflates revenue. It exists to reproduce figures that were calculated that way.

    Customer and addresses are order-level attributes. Unless both dimensions can be broadcast, their keys are looked
    up once per order, so the lines are shuffled once instead of once per dimension. The output ends with any
    ``passthrough_columns`` from the lines, followed by the order month.
    """
    address_join_keys = {
        "pair": {"ship": ADDRESSES.natural_key},
        "single": {role: [f"{role}_to_address_id"] for role in ("ship", "bill")},
    }
    if address_match not in address_join_keys:
        raise ValueError(f"address_match is 'pair' or 'single', not {address_match!r}")

    def build_key_lookup(
        dimension: Dimension, join_keys: Sequence[str], key_alias: str
    ) -> DataFrame:
        join_columns = (
            col(dimension.columns[attribute]).alias(attribute)
            for attribute in join_keys
        )
        return dimensions[dimension.table].select(
            *join_columns, col(dimension.key).alias(key_alias)
        )

    def join_surrogate_keys(
        df: DataFrame, lookups: Sequence[DataFrame], id_column: str
    ) -> DataFrame:
        for lookup_df in lookups:
            df = lookup(
                df,
                lookup_df,
                lookup_df.columns[:-1],
                spread_by=[id_column],
                keys_from=lines_df,
                null_safe=True,
            )
        return df

    fact_df = join_surrogate_keys(
        lines_df,
        [build_key_lookup(dim, dim.natural_key, dim.key) for dim in (FLAGS, PRODUCTS)],
        LINE_ID,
    )
    order_lookups = [build_key_lookup(CUSTOMERS, CUSTOMERS.natural_key, CUSTOMERS.key)]
    order_lookups += [
        build_key_lookup(ADDRESSES, join_keys, f"{role}_address_key")
        for role, join_keys in address_join_keys[address_match].items()
    ]
    if all(map(fits_broadcast, order_lookups)):
        fact_df = join_surrogate_keys(fact_df, order_lookups, LINE_ID)
    else:
        natural_keys = (*CUSTOMERS.natural_key, *ADDRESSES.natural_key)
        orders_df = join_surrogate_keys(
            lines_df.select(ORDER_ID, *natural_keys).distinct(), order_lookups, ORDER_ID
        ).drop(*natural_keys)
        fact_df = lookup(
            fact_df,
            orders_df,
            ORDER_ID,
            spread_by=[LINE_ID],
            keys_from=lines_df,
            null_safe=True,
        )
    if address_match == "pair":
        fact_df = fact_df.withColumn("bill_address_key", col("ship_address_key"))
    fact_df = fact_df.withColumn("gold_processed_date", timestamp_ntz_lit(processed_at))
    return fact_df.select(
        *FACT_COLUMNS,
        *passthrough_columns,
        month_of(col("order_date")).alias(FACT_MONTH),
    )
