"""Data quality checks that a load must pass before it is published, evaluated on metrics observed during the write."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from tillhouse.sources.metrics import WriteMetrics

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)


class Violation(NamedTuple):
    rule: str
    finding: str


class LoadRejectedError(ValueError):
    """Raised when a load violates its expectations.

    The table and its watermark are unchanged. The rejected rows remain unpublished in the table's newest directory.
    """

    def __init__(self, table: str, violations: Sequence[Violation]):
        super().__init__(
            f"refused a load of {table}: {'; '.join(f'{finding} ({rule})' for rule, finding in violations)}"
        )
        self.breaches = violations


@dataclass(frozen=True)
class Expectations:
    """Data quality thresholds for a load. All checks are off by default, and a value equal to its threshold passes.

    ``max_null_share`` limits the fraction of nulls in each named column of a load; a missing column counts as all null.
    ``max_shrink`` limits the fraction of rows that a table may lose in a reload, which catches truncated exports.
    ``max_hours_ahead`` limits how far a timestamp may be ahead of the current UTC time. A single future-dated row would
    otherwise advance the watermark, and every real change up to that time would be silently skipped.
    """

    max_null_share: Mapping[str, float] = field(default_factory=dict, hash=False)
    max_shrink: float | None = None
    max_hours_ahead: float | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= share <= 1
            for share in (*self.max_null_share.values(), self.max_shrink or 0)
        ):
            raise ValueError("a share lies between 0 and 1")

    def breaches(
        self,
        metrics: WriteMetrics,
        timestamp_column: str,
        now: datetime,
        rows_replaced: int = 0,
    ) -> Iterator[Violation]:
        """Yield a violation for each check that the write fails. Column names match case-insensitively."""
        null_counts, max_values = (
            _lowercase_keys(stats) for stats in (metrics.nulls, metrics.greatest)
        )
        for name, threshold in self.max_null_share.items():
            if (
                null_count := null_counts.get(name.lower(), metrics.rows)
            ) and null_count / metrics.rows > threshold:
                yield Violation(
                    "max_null_share",
                    f"{name} is null in {null_count} of {metrics.rows} rows",
                )
        if (
            self.max_shrink is not None
            and (rows_replaced - metrics.rows) / max(rows_replaced, 1) > self.max_shrink
        ):
            yield Violation(
                "max_shrink", f"{metrics.rows} rows would replace {rows_replaced}"
            )
        if self.max_hours_ahead is not None and timestamp_column.lower() in max_values:
            hours_ahead = (
                timedelta(microseconds=max_values[timestamp_column.lower()])
                - (now - EPOCH)
            ) / HOUR
            if hours_ahead > self.max_hours_ahead:
                yield Violation(
                    "max_hours_ahead",
                    f"{timestamp_column} reaches {hours_ahead:.1f} hours into the future",
                )


def _lowercase_keys(stats: Mapping[str, int]) -> dict[str, int]:
    return {name.lower(): value for name, value in stats.items()}
