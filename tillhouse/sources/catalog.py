"""Table lookup by name. Jobs read through a catalog, so they run unchanged on exports, a database or a lake layer."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Catalog(Protocol):
    """Reads tables by name, qualified as ``schema.table`` if the source has multiple schemas."""

    def read(self, name: str) -> DataFrame: ...


class Metastore:
    """Reads tables from one database in the Spark catalog, regardless of storage format."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = database

    def read(self, name: str) -> DataFrame:
        return self._spark.read.table(
            name if "." in name else f"{self._database}.{name}"
        )


class Overlay:
    """A catalog in which the given DataFrames override the base catalog's tables of the same name."""

    def __init__(self, base: Catalog | None = None, /, **tables: DataFrame):
        self._base = base
        self._tables = tables

    def read(self, name: str) -> DataFrame:
        return (
            self._tables[name]
            if name in self._tables or self._base is None
            else self._base.read(name)
        )
