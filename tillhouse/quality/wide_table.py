"""Data quality checks on the inputs to the Silver wide table. None of them requires the table to be built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.text import folded
from tillhouse.model import open_sales
from tillhouse.model.links import Link
from tillhouse.model.operational import (
    BILL_ADDRESS,
    CATEGORY,
    CUSTOMER,
    HEADER,
    MODEL,
    PRODUCT,
    SHIP_ADDRESS,
    build_operational_model,
)
from tillhouse.model.rules import ALTERNATE_RULES, DATE_ONLY_RULES, PRIMARY_RULES, Rule
from tillhouse.model.sales import SalesModel
from tillhouse.operators.joins import lookup
from tillhouse.operators.profile import profile_columns, row_counts
from tillhouse.silver.wide_table import KEY_COLUMNS, count_key_nulls
from tillhouse.sources.lake import open_catalog
from tillhouse.sources.scratch import materialize

# The wide table's joins, keyed by audit name, each with the column that is non-null when the join matches.
ORDER_LINKS = {
    "header": (HEADER, "known_order_id"),
    "customer": (CUSTOMER, "known_customer_id"),
    "ship_address": (SHIP_ADDRESS, "known_ship_address_id"),
    "bill_address": (BILL_ADDRESS, "known_bill_address_id"),
}
PRODUCT_LINKS = {
    "product": (PRODUCT, "known_product_id"),
    "category": (CATEGORY, "known_category_id"),
    "model": (MODEL, "known_model_id"),
}

PROFILED_LINE_COLUMNS = (
    "sales_order_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
)
PROFILED_ORDER_COLUMNS = (
    "order_date",
    "due_date",
    "ship_date",
    "order_status",
    "ship_method",
    "customer_id",
    "title",
    "company_name",
    "sales_person",
    "email_address",
    "ship_city",
    "bill_city",
)
PROFILED_PRODUCT_COLUMNS = (
    "product_name",
    "color",
    "product_size",
    "list_price",
    "category_name",
    "model_name",
)

RULE_DEPENDENT_COLUMNS = (
    "gender",
    "full_name",
    "days_to_ship",
    "days_to_due",
    "color",
    "product_size",
    "product_id",
)

# Categorical order and product attributes that reports group by.
ORDER_LABEL_COLUMNS = (
    "ship_method",
    "sales_person",
    "ship_city",
    "ship_state_province",
    "ship_country_region",
)
PRODUCT_LABEL_COLUMNS = ("color", "product_size", "category_name", "model_name")


def _product_totals(sales: SalesModel, *attributes: str) -> DataFrame:
    lines = sales.lines("product_id", "line_total")
    totals = lines.groupBy("product_id").agg(
        count("*").alias("line_count"), F.sum("line_total").alias("revenue")
    )
    return sales.describe(totals, "product_id", *attributes)


def silver_key_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row with the null count of each key column in the wide table.

    An unmatched product counts as null because its id comes from the product table. An unmatched customer does not.
    """
    return count_key_nulls(open_sales(spark, source_dir).lines(*KEY_COLUMNS.values()))


def silver_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count order lines with a matched, null or orphaned join key for each of the seven joins."""
    catalog = open_catalog(spark, source_dir)
    sales = build_operational_model(catalog, rules={})

    def get_audit_columns(links: dict[str, tuple[Link, str]]) -> list[str]:
        return [
            name for link, match_col in links.values() for name in (link.key, match_col)
        ]

    def explode_join_results(
        totals: DataFrame, links: dict[str, tuple[Link, str]]
    ) -> DataFrame:
        join_results = [
            struct(
                lit(name).alias("link_name"),
                col(match_col).isNotNull().alias("matched"),
                when(col(match_col).isNull(), col(link.key)).alias("orphan_id"),
            )
            for name, (link, match_col) in links.items()
        ]
        return totals.select("line_count", "revenue", inline(array(*join_results)))

    join_results = explode_join_results(
        sales.order_totals(*get_audit_columns(ORDER_LINKS)), ORDER_LINKS
    ).union(
        explode_join_results(
            _product_totals(sales, *get_audit_columns(PRODUCT_LINKS)), PRODUCT_LINKS
        )
    )
    is_orphan = col("orphan_id").isNotNull()
    conditions = {
        "matched_lines": col("matched"),
        "null_id_lines": ~col("matched") & ~is_orphan,
        "orphan_lines": is_orphan,
    }
    audit_df = join_results.groupBy("link_name").agg(
        *(
            F.sum(when(condition, col("line_count"))).alias(name)
            for name, condition in conditions.items()
        ),
        count_distinct("orphan_id").alias("orphan_ids"),
        F.sum(when(is_orphan, col("revenue"))).alias("orphan_revenue"),
    )
    target_counts = row_counts(
        {
            name: catalog.read(link.table)
            for name, (link, _) in (ORDER_LINKS | PRODUCT_LINKS).items()
        }
    )
    return (
        target_counts.toDF("link_name", "target_rows")
        .join(audit_df, "link_name", "left")
        .fillna(0, [*conditions, "orphan_ids"])
    )


def silver_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and value ranges of the wide table's columns before nulls are filled.

    Order and product columns are profiled at order and product grain, weighted by line count.
    """
    sales = build_operational_model(open_catalog(spark, source_dir), DATE_ONLY_RULES)
    weight = col("line_count")
    return (
        profile_columns(sales.lines(*PROFILED_LINE_COLUMNS), PROFILED_LINE_COLUMNS)
        .union(
            profile_columns(
                sales.order_totals(*PROFILED_ORDER_COLUMNS),
                PROFILED_ORDER_COLUMNS,
                weight,
            )
        )
        .union(
            profile_columns(
                _product_totals(sales, *PROFILED_PRODUCT_COLUMNS),
                PROFILED_PRODUCT_COLUMNS,
                weight,
            )
        )
    )


def silver_variant_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each column, count the order lines where the primary and alternate rules produce different values."""

    def build_diff_rule(name: str) -> Rule:
        primary, alternate = (
            rules.get(name, Rule(name)) for rules in (PRIMARY_RULES, ALTERNATE_RULES)
        )
        is_equal = primary.column().eqNullSafe(alternate.column())
        return Rule(*primary.inputs, *alternate.inputs, compute=lambda *_: ~is_equal)

    rules = {
        f"{name}_differs": build_diff_rule(name) for name in RULE_DEPENDENT_COLUMNS
    }
    lines = build_operational_model(open_catalog(spark, source_dir), rules).lines(
        *rules
    )
    diff_counts = (
        count_if(f"{name}_differs").alias(name) for name in RULE_DEPENDENT_COLUMNS
    )
    counts = lines.agg(count("*").alias("line_count"), *diff_counts)
    counts_by_column = counts.unpivot(
        "line_count", list(RULE_DEPENDENT_COLUMNS), "column_name", "differing_lines"
    )
    return counts_by_column.select("column_name", "line_count", "differing_lines")


def silver_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find labels that differ from a more common one only in case or surrounding spaces, splitting report groups.

    ``usual_spelling`` is the variant with the most lines, or the last in sort order on a tie. Mapping to it merges them.
    """
    sales = build_operational_model(open_catalog(spark, source_dir), rules={})
    totals_by_columns = {ORDER_LABEL_COLUMNS: sales.order_totals(*ORDER_LABEL_COLUMNS)}
    totals_by_columns[PRODUCT_LABEL_COLUMNS] = _product_totals(
        sales, *PRODUCT_LABEL_COLUMNS
    )
    measures = ["line_count", "revenue"]
    label_dfs = (
        df.unpivot(measures, list(label_cols), "column_name", "spelling")
        for label_cols, df in totals_by_columns.items()
    )
    spellings = (
        DataFrame.union(*label_dfs)
        .dropna(subset="spelling")
        .groupBy("column_name", "spelling")
    )
    spellings = spellings.agg(*(F.sum(name).alias(name) for name in measures))
    spellings = materialize(spellings.withColumn("label", folded(col("spelling"))))
    most_common = F.max(struct("line_count", "spelling"))["spelling"].alias(
        "usual_spelling"
    )
    canonical_spellings = spellings.groupBy("column_name", "label").agg(most_common)
    variants = lookup(
        spellings, canonical_spellings, ["column_name", "label"], spread_by=["spelling"]
    )
    variants = variants.where(col("spelling") != col("usual_spelling"))
    return variants.select(
        "column_name", "spelling", "usual_spelling", "line_count", "revenue"
    )
