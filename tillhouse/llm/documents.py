"""Shared helpers for document tables: row fingerprints, joins and materialization of intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillhouse.operators.settings import eager_shuffle_cleanup
from tillhouse.sources.scratch import materialize


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def fingerprint(text: Column) -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(coalesce(text, lit("")))


def join_documents(docs: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``other_df`` on ``doc_id`` (null-safe) and the text ``fingerprint``."""
    key_aliases = {
        name: f"{name}_{uuid.uuid4().hex}" for name in ("doc_id", "fingerprint")
    }
    join_condition = [
        col("doc_id").eqNullSafe(col(key_aliases["doc_id"])),
        fingerprint(col("text")) == col(key_aliases["fingerprint"]),
    ]
    return docs.join(
        other_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage and clean up its shuffle files as soon as it is written."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)
