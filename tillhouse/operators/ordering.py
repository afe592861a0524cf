"""Globally ordered row numbers and running totals, without moving all rows to a single partition.

The rows are range-partitioned and materialized once, so their partition assignments cannot change. Each partition is
then processed independently, and offset by the totals of preceding partitions from a table with one row per partition.
"""

from __future__ import annotations

import decimal
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.sources.scratch import materialize, create_small_dataframe

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id() % (1 << POSITION_BITS)
    return materialize(
        ordered.withColumns({"_range": spark_partition_id(), "_position": position})
    )


def with_partition_offsets(
    df: DataFrame, partition_by: str, totals: Mapping[str, Column]
) -> DataFrame:
    """Add each aggregate's sum over all partitions that sort before the row's own. A partition is a task or a file."""
    subtotals = df.groupBy(partition_by).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    offsets, cumulative = [], [0] * len(totals)
    with decimal.localcontext(prec=38):
        for name, *values in sorted(subtotals.collect()):
            offsets.append((name, *cumulative))
            cumulative = [acc + (value or 0) for acc, value in zip(cumulative, values)]
    return df.join(
        broadcast(create_small_dataframe(df.sparkSession, offsets, subtotals.schema)),
        partition_by,
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers from ``start``. ``order_by`` must not produce ties."""
    partitioned = with_partition_offsets(
        _materialize_range_partitions(df, order_by), "_range", {"_earlier": count("*")}
    )
    return partitioned.select(
        (col("_earlier") + col("_position") + start).alias(name), *df.columns
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named expression in ``totals``. Nulls count as 0."""
    aggregates = {f"_earlier_{name}": F.sum(value) for name, value in totals.items()}
    partitioned = with_partition_offsets(
        _materialize_range_partitions(df, order_by), "_range", aggregates
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (col(f"_earlier_{name}") + coalesce(F.sum(value).over(window), lit(0))).alias(
            name
        )
        for name, value in totals.items()
    ]
    return partitioned.select(*df.columns, *running_totals)


def rank_descending(df: DataFrame, value_column: str, name: str) -> DataFrame:
    """Return each distinct value with its rank: 1 plus the number of rows with a greater value. Nulls rank last."""
    value_counts = df.groupBy(value_column).agg(count("*").alias("_ties"))
    cumulative = add_running_totals(
        value_counts, [desc_nulls_last(value_column)], {"_so_far": col("_ties")}
    )
    return cumulative.select(
        value_column, (col("_so_far") - col("_ties") + 1).alias(name)
    )
