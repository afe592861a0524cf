"""Row counts, null counts and column maximums, collected during writes to avoid a second scan."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.names import quoted

# Tombstone column marking the keys that an upsert deletes. Tombstone rows are counted separately.
REMOVED_COLUMN = "_removed"

# SQL templates that convert key and timestamp types to Spark's internal integer representation.
TO_INTEGER_TEMPLATES = {
    IntegralType: "{}",
    DateType: "unix_date({})",
    TimestampType: "unix_micros({})",
    TimestampNTZType: "CAST({} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6)) * 1000000",
}


class WriteMetrics(NamedTuple):
    """Metrics for one write. ``greatest`` holds the maximum of each profiled integer, date or timestamp column."""

    rows: int
    removed: int
    nulls: dict[str, int]
    greatest: dict[str, int]

    @property
    def is_empty(self) -> bool:
        return not (self.rows or self.removed)


def get_integer_template(data_type: DataType) -> str | None:
    return next(
        (
            template
            for type_class, template in TO_INTEGER_TEMPLATES.items()
            if isinstance(data_type, type_class)
        ),
        None,
    )


def _build_metric_aggregates(df: DataFrame, column_names: list[str]) -> list[Column]:
    def exclude_tombstones(expr: str) -> str:
        return (
            f"CASE WHEN {REMOVED_COLUMN} IS NULL THEN {expr} END"
            if REMOVED_COLUMN in df.columns
            else expr
        )

    value_exprs = [exclude_tombstones(quoted(name)) for name in column_names]
    templates = [
        get_integer_template(df.schema[name].dataType) or "NULL"
        for name in column_names
    ]
    max_exprs = (
        f"CAST({template.format(f'max({expr})')} AS BIGINT)"
        for template, expr in zip(templates, value_exprs)
    )
    expressions = {
        "written": "count(*)",
        "kept": f"count({exclude_tombstones('1')})",
        "filled": f"array({', '.join(f'count({expr})' for expr in value_exprs)})",
        "greatest": f"array({', '.join(max_exprs)})",
    }
    return [F.expr(expression).alias(name) for name, expression in expressions.items()]


def _build_metrics(
    column_names: list[str],
    written: int,
    kept: int,
    filled: list[int],
    greatest: list[int | None],
) -> WriteMetrics:
    return WriteMetrics(
        rows=kept,
        removed=written - kept,
        nulls={
            name: kept - non_null_count
            for name, non_null_count in zip(column_names, filled)
            if name != REMOVED_COLUMN
        },
        greatest={
            name: value
            for name, value in zip(column_names, greatest)
            if value is not None
        },
    )


def observe_write(
    df: DataFrame, write: Callable[[DataFrame], None], profiled: bool = True
) -> WriteMetrics:
    """Write ``df`` and return its row counts, plus column metrics if ``profiled`` is set.

    Metrics are collected in the write tasks, so a retried task is counted only once.
    """
    observation = Observation()
    column_names = df.columns if profiled else []
    write(df.observe(observation, *_build_metric_aggregates(df, column_names)))
    return _build_metrics(column_names, **observation.get)


def measure(df: DataFrame) -> WriteMetrics:
    """Compute write metrics by scanning ``df``, for data that was written without them."""
    return _build_metrics(
        df.columns, **df.agg(*_build_metric_aggregates(df, df.columns)).first().asDict()
    )
