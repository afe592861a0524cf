"""The sales semantic model: shared attributes and measures over the operational tables or the star schema."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import SalesModel
from tillhouse.model.star import FACT_TABLE, build_star_model
from tillhouse.sources.lake import Layer, open_catalog


def open_sales(spark: SparkSession, folder: str) -> SalesModel:
    """Open the sales model for ``folder``, which may contain Parquet exports, a Bronze layer or a Gold layer."""
    tables = open_catalog(spark, folder)
    if isinstance(tables, Layer) and tables.table(FACT_TABLE).exists():
        return build_star_model(tables)
    return build_operational_model(tables)
