"""Monetary arithmetic. Amounts remain exact decimals; only ratios are cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

AMOUNT_TYPE = "decimal(38,6)"


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null for a zero or null divisor. Decimal division would keep only six places."""
    dividend, divisor = (
        col(value) if isinstance(value, str) else value for value in (dividend, divisor)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right``, treating a single null operand as 0. The result is null if both are null."""
    return coalesce(left - right, left, -right)


def growth(current: Column, previous: Column) -> Column:
    """Return the growth rate relative to ``previous``. A drop from nonzero to zero or null gives -1."""
    return ratio(difference(current, previous), previous)


def is_discounted(discount: Column) -> Column:
    return coalesce(discount > 0, lit(False))


def rounded_price_ratio(price: Column, list_price: Column) -> Column:
    """Return the ratio of price paid to list price, rounded half away from zero to four decimal places."""
    return F.round(try_divide(price, list_price), 4).cast("decimal(24,4)")
