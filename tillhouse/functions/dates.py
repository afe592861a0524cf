"""Date and time helpers. Source timestamps are timezone-naive, and nothing here depends on the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    date_format,
    datediff,
    dayofmonth,
    extract,
    lit,
    make_dt_interval,
    month,
    quarter,
    sequence,
    trunc,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret ``timestamp`` in the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(time: Column) -> Column:
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(time), "month")


def null_safe_isin(day: Column, days: Collection[date | None]) -> Column:
    """Check whether ``day`` is in ``days`` using null-safe equality."""
    is_match = coalesce(day.isin(sorted(value for value in days if value)), lit(False))
    return is_match | day.isNull() if None in days else is_match


def whole_seconds(time: Column) -> Column:
    return time - make_dt_interval(secs=extract(lit("second"), time) % 1)


def calendar_days(start: Column, end: Column) -> Column:
    """Return the signed difference in calendar days, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the signed elapsed time in 24-hour days, rounded half to even."""
    return bround((end - start).cast("decimal(20,6)") / SECONDS_PER_DAY).cast("bigint")


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(start, end))


def quarter_label(day: Column) -> Column:
    return concat(lit("Q"), quarter(day).cast("string"))


def month_name(day: Column) -> Column:
    return date_format(day, "MMMM")


def day_name(day: Column) -> Column:
    return date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


# Calendar attributes, in the column order of the date dimension.
CALENDAR_ATTRIBUTES = {
    "year": year,
    "month": month,
    "month_name": month_name,
    "quarter": quarter_label,
    "day": dayofmonth,
    "day_name": day_name,
    "is_weekend": is_weekend,
}
