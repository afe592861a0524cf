"""Small embedding tables for tests."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.sources.scratch import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "code",
    "error",
    "part",
    "fingerprint",
    "node",
    "copies",
    "cells",
    "block",
    "kept",
    "_salt",
)


def make_invalid_vector_rows(dim: int) -> list[tuple]:
    """Return rows whose vector is null or has one null or non-finite component."""
    invalid_vectors = [
        [1.0] * (dim - 1) + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return list(enumerate([None, *invalid_vectors], start=-10))


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns to test for column name collisions."""
    df = create_small_dataframe(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    ).repartition(num_partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x")))
