"""Referential integrity checks for the Gold star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillhouse.gold.jobs import open_or_build_star
from tillhouse.model.links import Link


def gold_relationship_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count matched, null and orphaned fact rows, and unused dimension members, for each of the eight foreign keys.

    Surrogate keys should always match; a date may be null or fall outside a fixed-range calendar. The star
    schema is built first unless either directory already contains one.
    """
    sales = open_or_build_star(spark, data_dir, lake_dir)

    def audit_foreign_key(link: Link) -> DataFrame:
        key_counts = (
            sales.lines(link.key).groupBy(link.key).agg(F.count("*").alias("fact_rows"))
        )
        dimension_keys = sales.tables.read(link.table).select(
            col(link.target).alias("member")
        )
        foreign_key = col(link.key)
        is_matched = col("member").isNotNull()
        conditions = {
            "resolved_rows": is_matched,
            "null_rows": foreign_key.isNull(),
            "dangling_rows": foreign_key.isNotNull() & ~is_matched,
        }
        row_counts = {
            name: F.sum(when(condition, col("fact_rows")))
            for name, condition in conditions.items()
        }
        return key_counts.join(
            dimension_keys, foreign_key == col("member"), "full"
        ).agg(
            lit(link.key).alias("fact_column"),
            lit(link.table).alias("dimension"),
            *(
                coalesce(count, lit(0)).alias(name)
                for name, count in row_counts.items()
            ),
            count_if(col("fact_rows").isNull()).alias("unused_members"),
        )

    return reduce(
        DataFrame.union, map(audit_foreign_key, sales.line_links + sales.order_links)
    )
