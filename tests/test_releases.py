"""Tests for releases: a build must reconcile with Silver to be published, and releases can be rolled back."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from tillhouse.sources.lake import Layer


def read_published_totals(spark, prefix: str) -> tuple:
    """Return Gold revenue, Gold product count and Silver line count, using a new session to mimic another user."""
    subqueries = (
        f"(SELECT sum(line_total) FROM {prefix}_gold.fact_sales)",
        f"(SELECT count(*) FROM {prefix}_gold.dim_product)",
        f"(SELECT count(*) FROM {prefix}_silver.silver_obt)",
    )
    return tuple(spark.newSession().sql(f"SELECT {', '.join(subqueries)}").first())


def test_version_is_incomplete_once_any_of_its_files_is_deleted(spark, tmp_path):
    table = Layer(spark, str(tmp_path)).table("numbers")
    table.replace(spark.range(40_000, numPartitions=4))
    for changes_df in (spark.range(1), spark.range(39_999, 40_000)):
        table.upsert(changes_df, ["id"], removed=spark.range(-1, 0))
        table.compact()
    assert list(map(table.is_whole, table.positions())) == [True] * 3
    table.versions.remove_own(table.superseded())
    assert list(map(table.is_whole, table.positions())) == [True, False, False]
