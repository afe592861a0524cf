"""Shared helpers for operators on tables with ``vec_id`` and ``embedding`` columns."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    # array_contains returns null rather than false when the value is absent and the array contains a null.
    has_non_finite = reduce(
        or_,
        (array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)),
    )
    return coalesce(~has_non_finite, lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, zero-padded to ``width`` (default: the maximum vector length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    max_length = lengths.max(initial=0)
    if width is not None and max_length > width:
        raise ValueError(
            f"a vector has {max_length} components, but no more than {width} are expected"
        )
    matrix = np.zeros((len(lengths), width or max_length))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
