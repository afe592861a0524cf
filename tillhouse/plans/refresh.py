"""End-to-end pipeline: load Bronze from the manifest, then build Silver and Gold."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.bronze.loads import refresh_bronze_tables, load_missing_tables
from tillhouse.functions.dates import now
from tillhouse.gold.build import build_gold_from_silver, table_totals
from tillhouse.model.measures import build_aggregates, get_measure_inputs
from tillhouse.model.sales import SalesModel
from tillhouse.model.star import (
    ADDRESSES,
    CUSTOMERS,
    FACT_TABLE,
    PRODUCTS,
    StarSnapshot,
    build_star_model,
)
from tillhouse.plans.manifest import SHOP_MANIFEST, Manifest
from tillhouse.silver.wide_table import WIDE_TABLE, build_silver
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake, new_run_id

log = logging.getLogger(__name__)


def refresh(
    source: Catalog,
    lake: Lake,
    manifest: Manifest,
    at: datetime,
    run_id: str | None = None,
    extracts: Sequence[Catalog] | None = None,
) -> StarSnapshot:
    """Refresh Bronze, Silver and Gold, each only after the previous layer has succeeded.

    Incremental tables are read from ``extracts`` in order, defaulting to ``source``. Safe to rerun after a failure
    at any point: the stored tables are the only state, and the watermarks exclude rows that were already loaded.
    Pass the failed run's ``run_id`` to also skip the tables that run completed.
    """
    run_id = run_id or new_run_id()
    log.info("refreshing as run %s", run_id)
    if lake.silver.table(WIDE_TABLE).tag() != run_id:
        refresh_bronze_tables(
            source,
            [source] if extracts is None else extracts,
            lake.bronze,
            manifest,
            run_id,
        )
        build_silver(lake.bronze, lake.silver, at, run_id=run_id)
    return build_gold_from_silver(lake.silver, lake.gold, at)


def refresh_from_exports(
    exports: ExportCatalog,
    lake: Lake,
    manifest: Manifest,
    at: datetime,
    run_id: str | None = None,
) -> StarSnapshot:
    """Refresh all layers using every incremental extract in the export catalog."""
    incremental_tables = [entry.source for entry in manifest if entry.is_incremental]
    return refresh(
        exports,
        lake,
        manifest,
        at,
        run_id,
        [extract for _, extract in exports.extracts(incremental_tables)],
    )


def compute_layer_totals(lake: Lake, manifest: Manifest) -> DataFrame:
    """Return row counts and revenue per refreshed table. Order line counts and revenue must match across layers."""
    star = StarSnapshot(lake.gold)
    tables = {
        **{
            entry.sink: lake.bronze.read(entry.sink)
            for entry in manifest
            if entry.is_incremental
        },
        WIDE_TABLE: lake.silver.read(WIDE_TABLE),
        **{
            name: star.read(name)
            for name in (FACT_TABLE, CUSTOMERS.table, PRODUCTS.table, ADDRESSES.table)
        },
    }
    return reduce(
        DataFrame.union, (table_totals(name, df) for name, df in tables.items())
    ).drop("max_key")


def monthly_category_sales(sales: SalesModel) -> DataFrame:
    """Aggregate sales by order month and category, including the number of salespeople with active customers."""
    group_cols = ["order_month_start", "category_name"]
    measures = [
        "line_count",
        "revenue",
        "list_revenue",
        "orders_count",
        "active_customers",
    ]
    by_sales_person = get_measure_inputs(
        sales, measures, [*group_cols, "sales_person"]
    ).groupBy(*group_cols, "sales_person")
    # Each customer has one salesperson, so customer counts, like order counts, are additive across salespeople.
    by_month_category = by_sales_person.agg(*build_aggregates(measures)).groupBy(
        *group_cols
    )
    report = by_month_category.agg(
        *(F.sum(name).alias(name) for name in measures),
        count("sales_person").alias("sales_people"),
    )
    return report.withColumnRenamed("order_month_start", "order_month")


def refresh_all_layers(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    manifest: Manifest = SHOP_MANIFEST,
    at: datetime | None = None,
) -> DataFrame:
    """Run any missing initial loads, refresh all layers from the extracts, and return Gold's monthly category sales."""
    exports = ExportCatalog(spark, source_dir)
    lake = Lake.at(spark, lake_dir)
    load_missing_tables(exports, lake.bronze, manifest)
    refresh_from_exports(exports, lake, manifest, at or now())
    return monthly_category_sales(build_star_model(lake.gold))
