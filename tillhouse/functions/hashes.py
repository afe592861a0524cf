"""Row hashing for compact comparison of wide rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def row_hash(columns: Collection[str]) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so null indicators are hashed as well."""
    return xxhash64(*columns, *map(isnull, columns))
