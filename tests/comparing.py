"""Helpers for comparing a job's output with its reference SQL and inspecting its execution."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.shop import COLUMNS


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in COLUMNS:
            path = Path(folder) / f"{name}.parquet"
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a small relative tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            differences = {
                name: pair
                for name, *pair in zip(actual.column_names, actual_row, expected_row)
                if not _values_equal(*pair)
            }
            assert not differences, f"{differences} in {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def values(df: DataFrame, column: str, by: str) -> list:
    """Collect the values of ``column``, ordered by the ``by`` column."""
    return [row[0] for row in df.orderBy(by).select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as formatted ``explain`` output."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Run the query and return the maximum number of rows written by any single shuffle."""

    def max_shuffle_rows(node) -> int:
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "AdaptiveSparkPlanExec":
            return max_shuffle_rows(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return max_shuffle_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return max(
            [
                rows_written,
                *(
                    max_shuffle_rows(children.apply(index))
                    for index in range(children.size())
                ),
            ]
        )

    df.collect()
    return max_shuffle_rows(df._jdf.queryExecution().executedPlan())


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt these files on purpose, so that any scan which opens one fails."""
    for file in files:
        file.write_bytes(b"x" * file.stat().st_size)
