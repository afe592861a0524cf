"""Source for Parquet exports of the shop database, including incremental extracts of the tables that change."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.changes import apply_all_changes, with_ids
from tillhouse.sources.catalog import Overlay

# Maps each mutable table to the table holding its incremental extracts. batch_no identifies each row's extract.
CHANGE_TABLES = {
    "order_header": "order_header_changes",
    "order_detail": "order_detail_changes",
    "shop_customer": "customer_changes",
}
# Maps each mutable table to the table listing the IDs that still exist in the source after all extracts.
KEY_TABLES = {
    "order_header": "order_header_keys",
    "order_detail": "order_detail_keys",
    "shop_customer": "customer_keys",
}


class ExportCatalog:
    """A catalog over a folder with one ``<table>.parquet`` file or folder per table, and one subfolder per schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name.replace('.', '/')}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def changes(self, name: str) -> DataFrame:
        """Read all incremental extracts of a table, including ``batch_no``."""
        return self.read(CHANGE_TABLES[name])

    def keys(self, name: str) -> DataFrame:
        """Read the IDs that still exist in the source table. May contain duplicates."""
        return self.read(KEY_TABLES[name])

    def extract_numbers(
        self, names: Iterable[str] = tuple(CHANGE_TABLES), after: int | None = None
    ) -> list[int]:
        """Return the named tables' distinct ``batch_no`` values greater than ``after``, in ascending order."""
        batch_no_dfs = [self.changes(name).select("batch_no") for name in names]
        batch_rows = (
            reduce(DataFrame.union, batch_no_dfs).distinct().collect()
            if batch_no_dfs
            else []
        )
        return sorted(
            batch_no for (batch_no,) in batch_rows if after is None or batch_no > after
        )

    def extracts(
        self, names: Collection[str] = tuple(CHANGE_TABLES)
    ) -> Iterator[tuple[int, Overlay]]:
        """Yield each batch number in order, with a catalog whose named tables contain only that batch's rows."""
        for batch_no in self.extract_numbers(names):
            tables = {
                name: self.changes(name)
                .where(col("batch_no") == batch_no)
                .drop("batch_no")
                for name in names
            }
            yield batch_no, Overlay(self, **tables)

    def delivered(
        self, batch_numbers: Sequence[int], names: Iterable[str] = tuple(CHANGE_TABLES)
    ) -> Overlay:
        """Return a catalog of each named table's changes in the given range of batches, including ``batch_no``."""
        in_batch_range = (
            col("batch_no").between(batch_numbers[0], batch_numbers[-1])
            if batch_numbers
            else lit(False)
        )
        return Overlay(
            **{name: self.changes(name).where(in_batch_range) for name in names}
        )

    def after_all_extracts(
        self, names: Iterable[str] = tuple(CHANGE_TABLES), through: int | None = None
    ) -> Overlay:
        """Return a catalog whose named tables hold each key's row from its latest extract, regardless of timestamp.

        Extracts with a batch number greater than ``through`` are excluded.
        """
        batch_filter = lit(True) if through is None else col("batch_no") <= through
        tables = {
            name: apply_all_changes(
                self.read(name), self.changes(name).where(batch_filter)
            )
            for name in names
        }
        return Overlay(self, **tables)

    def after_deletes(self, names: Collection[str] = tuple(CHANGE_TABLES)) -> Overlay:
        """Return a catalog with all extracts and source deletes applied to the named tables. Deletes do not cascade."""
        current_catalog = self.after_all_extracts(names)
        ids_by_table = {name: self.keys(name) for name in names}
        tables = {
            name: with_ids(
                current_catalog.read(name), ids_df, ids_df.columns[0], packed=True
            )
            for name, ids_df in ids_by_table.items()
        }
        return Overlay(self, **tables)
