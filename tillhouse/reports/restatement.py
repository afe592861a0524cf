"""Revenue restatement: reconcile previously reported revenue with revenue after a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillhouse.functions.amounts import AMOUNT_TYPE
from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import LINE_ID, ORDER_ID
from tillhouse.sources.catalog import Catalog, Overlay
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.scratch import materialize

GROUP_COLUMNS = ("order_month", "category_name")


def _get_line_amounts(catalog: Catalog, alias: str) -> DataFrame:
    lines = build_operational_model(catalog).lines(
        LINE_ID, "order_month_start", "category_name", "line_total"
    )
    group_key = struct(col("order_month_start").alias("order_month"), "category_name")
    return lines.select(
        LINE_ID,
        struct(
            group_key.alias("cell"), coalesce("line_total", lit(0)).alias("amount")
        ).alias(alias),
    )


def compute_restatement(before: Catalog, after: Catalog) -> DataFrame:
    """Reconcile revenue between ``before`` and ``after`` by month and category. Amounts are never null.

    ``revenue_before + added - deleted + moved_in - moved_out + corrected`` always equals ``revenue_after``. Lines
    are joined on their id, which must be unique, and each is counted once in its old group and once in its new one.
    """
    old, new = col("old"), col("new")
    is_same_group = old["cell"].eqNullSafe(new["cell"])

    def build_entry(side: Column, is_new: bool) -> Column:
        match_status = (
            when((old if is_new else new).isNull(), "alone")
            .when(is_same_group, "stayed")
            .otherwise("moved")
        )
        return struct(
            side["cell"].alias("cell"),
            side["amount"].alias("amount"),
            lit(is_new).alias("is_new"),
            match_status.alias("fate"),
        )

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(when(condition, col("amount")).otherwise(0)).cast(AMOUNT_TYPE)

    lines = _get_line_amounts(before, "old").join(
        _get_line_amounts(after, "new"), LINE_ID, "full"
    )
    entries = lines.select(
        inline(array(build_entry(old, False), build_entry(new, True)))
    ).dropna(subset="amount")
    is_new = col("is_new")
    match_status = col("fate")
    return entries.groupBy(
        *(col("cell")[name].alias(name) for name in GROUP_COLUMNS)
    ).agg(
        sum_amount_if(~is_new).alias("revenue_before"),
        sum_amount_if(is_new & (match_status == "alone")).alias("added"),
        sum_amount_if(~is_new & (match_status == "alone")).alias("deleted"),
        sum_amount_if(is_new & (match_status == "moved")).alias("moved_in"),
        sum_amount_if(~is_new & (match_status == "moved")).alias("moved_out"),
        (
            sum_amount_if(is_new & (match_status == "stayed"))
            - sum_amount_if(~is_new & (match_status == "stayed"))
        )
        .cast(AMOUNT_TYPE)
        .alias("corrected"),
        sum_amount_if(is_new).alias("revenue_after"),
    )


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile revenue by month and category before and after applying the change extracts and deletes."""
    exports = ExportCatalog(spark, source_dir)
    after = exports.after_deletes(["order_detail", "order_header"])
    # Materialize the lines: each large join first scans them for hot keys, which would reapply the changes and deletes.
    lines = materialize(
        after.read("order_detail").select(LINE_ID, ORDER_ID, "product_id", "line_total")
    )
    return compute_restatement(exports, Overlay(after, order_detail=lines))
