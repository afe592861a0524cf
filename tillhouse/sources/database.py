"""JDBC source for operational tables in a relational database."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.functions.names import column

FETCH_SIZE = 10_000
# Clauses that fetch one row at an offset: standard SQL, and the LIMIT syntax used by the dialects below.
ONE_ROW = "OFFSET {skipped} ROWS FETCH NEXT 1 ROWS ONLY"
ONE_ROW_BY_LIMIT = "LIMIT 1 OFFSET {skipped}"
LIMIT_DIALECTS = ("jdbc:mysql", "jdbc:mariadb", "jdbc:sqlite")

# A single column, or the columns of a composite key in sort order.
Key = str | Sequence[str]


def _build_lower_bound_predicate(keys: Sequence[str], boundary: Sequence[str]) -> str:
    """Build a predicate matching rows that sort after ``boundary``.

    Few databases support row-value comparisons, and this form allows an index range scan on all of them.
    """
    key, value = keys[0], boundary[0]
    if len(keys) == 1:
        return f"{key} > {value}"
    return f"{key} >= {value} AND ({key} > {value} OR {_build_lower_bound_predicate(keys[1:], boundary[1:])})"


def _build_upper_bound_predicate(keys: Sequence[str], boundary: Sequence[str]) -> str:
    key, value = keys[0], boundary[0]
    if len(keys) == 1:
        return f"{key} <= {value}"
    return f"{key} <= {value} AND ({key} < {value} OR {_build_upper_bound_predicate(keys[1:], boundary[1:])})"


def _build_not_null_predicate(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def _build_partition_predicates(
    keys: Sequence[str], boundaries: Sequence[Sequence[str]]
) -> list[str]:
    """Build predicates that assign every row, including newly inserted ones, to exactly one partition.

    The first and last ranges are open-ended, and the first includes rows with a null in any key column.
    """
    middle_predicates = [
        f"{_build_lower_bound_predicate(keys, lower)} AND {_build_upper_bound_predicate(keys, upper)}"
        for lower, upper in pairwise(boundaries)
    ]
    first_predicate = " OR ".join(
        [
            _build_upper_bound_predicate(keys, boundaries[0]),
            *(f"{key} IS NULL" for key in keys),
        ]
    )
    return [
        f"({first_predicate})",
        *(
            f"{_build_not_null_predicate(keys)} AND {predicate}"
            for predicate in (
                *middle_predicates,
                _build_lower_bound_predicate(keys, boundaries[-1]),
            )
        ),
    ]


class Database:
    """Reads tables and query results over JDBC. Filters and projections are pushed down to the database.

    ``options`` are passed to Spark's JDBC reader (user, password, queryTimeout, etc.). A table listed in
    ``split_by`` is read in parallel as ``connections`` ranges of its key; other tables use a single task. Key columns
    may be numeric, string, date or timestamp, and should be indexed. Partition boundaries are the key's quantiles, so
    row counts are balanced regardless of the value distribution. A skewed value in the first column, such as one
    customer in a bridge table, is split by the next column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str | None = None,
        split_by: Mapping[str, Key] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self._url = url
        options = {
            "fetchsize": FETCH_SIZE,
            "preferTimestampNTZ": True,
            **(options or {}),
        }
        self._options = {name: str(value) for name, value in options.items()}
        self._prefix = f"{schema}." if schema else ""
        self._split_by = split_by or {}
        self._connections = connections

    def read(self, name: str) -> DataFrame:
        return self._load(self._table(name), self._split_by.get(name, ()))

    def read_after(
        self, name: str, timestamp_column: str, watermark: datetime
    ) -> DataFrame:
        """Read rows newer than ``watermark``, partitioned by their own quantiles as changes cluster in recent IDs."""
        watermark_predicate = f"{self._dialect.quoteIdentifier(timestamp_column)} > {self._literal(watermark)}"
        df = self._load(
            self._table(name),
            self._split_by.get(name, ()),
            cut_among=watermark_predicate,
        )
        return df.where(column(timestamp_column) > timestamp_ntz_lit(watermark))

    def query(self, sql: str, split_by: Key = ()) -> DataFrame:
        """Return the result of ``sql``, which must be written in the database's dialect."""
        return self._load(f"({sql}) extracted", split_by)

    @cached_property
    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._url
        )

    def _table(self, name: str) -> str:
        return name if "." in name else self._prefix + name

    def _literal(self, value: object) -> str:
        # The braces are JDBC escape syntax for dates and timestamps, which each driver translates to its dialect.
        if isinstance(value, datetime):
            return f"{{ts '{value.isoformat(sep=' ')}'}}"
        if isinstance(value, date):
            return f"{{d '{value.isoformat()}'}}"
        if isinstance(value, str):
            return self._dialect.compileValue(value)
        if isinstance(value, int | float | Decimal):
            return format(value, "f") if isinstance(value, Decimal) else repr(value)
        raise TypeError(
            f"a table cannot be split by a column of {type(value).__name__}"
        )

    def _row(self, sql: str) -> Row | None:
        return self._load(f"({sql}) asked").first()

    def _cuts(
        self, relation: str, keys: Sequence[str], predicate: str
    ) -> list[list[str]]:
        """Return the boundaries between equal-sized key ranges as SQL literals, in the database's ascending order.

        Each boundary is found by offsetting one range's rows from the previous one, so the key's index is scanned once
        overall and only one key per range is fetched. A key that spans several ranges yields a single boundary.
        """
        from_where = (
            f"FROM {relation} WHERE {_build_not_null_predicate(keys)} AND {predicate}"
        )
        key_list = ", ".join(keys)
        rows_per_partition = math.ceil(
            self._row(f"SELECT COUNT(*) AS n {from_where}")[0] / self._connections
        )
        boundaries = []
        offset_template = (
            ONE_ROW_BY_LIMIT if self._url.startswith(LIMIT_DIALECTS) else ONE_ROW
        )
        while rows_per_partition and len(boundaries) < self._connections - 1:
            lower_bound_clause = (
                f" AND {_build_lower_bound_predicate(keys, boundaries[-1])}"
                if boundaries
                else ""
            )
            boundary = self._row(
                f"SELECT {key_list} {from_where}{lower_bound_clause} ORDER BY {key_list} {offset_template.format(skipped=rows_per_partition - 1)}"
            )
            if boundary is None:
                break
            boundaries.append(list(map(self._literal, boundary)))
        return boundaries

    def _load(
        self, relation: str, split_by: Key = (), cut_among: str = "1 = 1"
    ) -> DataFrame:
        keys = list(
            map(
                self._dialect.quoteIdentifier,
                [split_by] if isinstance(split_by, str) else split_by,
            )
        )
        predicates = (
            _build_partition_predicates(keys, boundaries)
            if keys and (boundaries := self._cuts(relation, keys, cut_among))
            else None
        )
        return self.spark.read.jdbc(
            self._url, relation, predicates=predicates, properties=self._options
        )
