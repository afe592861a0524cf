"""Shared column expressions for operators built on the DataFrame API."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    floor,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly or in a loop."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, using a Hillis-Steele scan with O(log n) passes."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = least(F.pow(2, step).cast("int"), size(sums))
        shifted = concat(
            array_repeat(lit(0), offset), F.slice(sums, 1, size(sums) - offset)
        )
        return zip_with(sums, shifted, lambda x, y: x + y)

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1)).cast("int")), array, scan_step
        )

    return let_bind(values.cast("array<int>"), scan)
