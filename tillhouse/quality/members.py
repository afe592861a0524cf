"""Data quality checks for the sources of the customer, product and address dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from tillhouse.functions.amounts import AMOUNT_TYPE
from tillhouse.functions.text import extract_digits, folded
from tillhouse.model import open_sales
from tillhouse.model.measures import summarize
from tillhouse.model.operational import build_operational_model
from tillhouse.model.sales import ORDER_ID
from tillhouse.model.star import ADDRESSES
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.lake import open_catalog
from tillhouse.sources.scratch import materialize

# Values the source system uses for a missing email address.
EMAIL_PLACEHOLDERS = ("", "none@unknown.example")


def address_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find address pairs whose order lines would fan out if joined on the ship-to and bill-to ids separately.

    The fan-out factor, ``copies``, is computed from counts without materializing the duplicate rows.
    """
    address_keys = list(ADDRESSES.natural_key)
    audit_df = pair_totals = materialize(
        summarize(
            open_sales(spark, source_dir), ["line_count", "revenue"], address_keys
        )
    )
    for address_col in address_keys:
        pair_counts = pair_totals.groupBy(address_col).agg(
            count("*").alias(f"pairs_by_{address_col}")
        )
        audit_df = lookup(
            audit_df,
            pair_counts,
            address_col,
            spread_by=address_keys,
            keys_from=pair_totals,
            null_safe=True,
        )
    fanout = col("pairs_by_ship_to_address_id") * col("pairs_by_bill_to_address_id")
    inflated_revenue = (
        (col("revenue") * fanout).cast(AMOUNT_TYPE).alias("inflated_revenue")
    )
    return audit_df.where(fanout > 1).select(
        *address_keys, fanout.alias("copies"), "line_count", "revenue", inflated_revenue
    )


def members_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customers, products and addresses excluded from Gold because no order line references them."""
    catalog = open_catalog(spark, source_dir)
    sales = build_operational_model(catalog, rules={})
    buyers = materialize(sales.members("customer_id", *ADDRESSES.natural_key))
    referenced_ids = {
        "customer": ("shop_customer", buyers.select("customer_id")),
        "address": (
            "street_address",
            buyers.select(explode(array(*ADDRESSES.natural_key)).alias("address_id")),
        ),
        "product": ("product", sales.lines("product_id")),
    }
    unreferenced_dfs = (
        catalog.read(table)
        .join(ids.distinct(), ids.columns, "left_anti")
        .select(
            lit(entity).alias("entity"),
            col(*ids.columns).alias("entity_id"),
            "modified_date",
        )
        for entity, (table, ids) in referenced_ids.items()
    )
    return reduce(DataFrame.union, unreferenced_dfs)


def orders_to_unlisted_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders shipped or billed to an address not listed for their customer in ``customer_address``."""
    catalog = open_catalog(spark, source_dir)
    customer_addresses = catalog.read("customer_address")
    headers = catalog.read("order_header").select(
        ORDER_ID, "customer_id", *ADDRESSES.natural_key
    )
    orders = headers = headers.where(col("customer_id").isNotNull())
    for role in ("ship", "bill"):
        address_col = f"{role}_to_address_id"
        address_lookup = customer_addresses.select(
            "customer_id",
            col("address_id").alias(address_col),
            lit(True).alias("listed"),
        )
        orders = lookup(
            orders,
            address_lookup,
            ["customer_id", address_col],
            spread_by=[ORDER_ID],
            keys_from=headers,
        )
        is_unlisted = col(address_col).isNotNull() & col("listed").isNull()
        orders = orders.withColumn(f"{role}_unlisted", is_unlisted).drop("listed")
    orders = orders.where(col("ship_unlisted") | col("bill_unlisted"))
    address_counts = customer_addresses.groupBy("customer_id").agg(
        count("*").alias("addresses_on_file")
    )
    orders = lookup(
        orders, address_counts, "customer_id", spread_by=[ORDER_ID], keys_from=headers
    )
    orders = orders.select(
        *headers.columns, "ship_unlisted", "bill_unlisted", "addresses_on_file"
    )
    return orders.fillna(0, ["addresses_on_file"])


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each account to a duplicate group: its connected component over shared emails and phone numbers.

    Accounts that share a contact are linked to the one with the lowest id rather than pairwise, so the number of
    edges grows linearly. Each group is identified by its smallest ``customer_id``.
    """
    customers = open_catalog(spark, source_dir).read("shop_customer")
    email = folded(col("email_address"))
    phone = extract_digits(col("phone"))
    match_keys = array(
        when(~email.isin(*EMAIL_PLACEHOLDERS), concat(lit("email:"), email)),
        when(phone != "", concat(lit("phone:"), phone)),
    )
    contacts = customers.select(
        "customer_id", explode(match_keys).alias("contact")
    ).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("accounts")
    )
    shared_contacts = materialize(
        contact_stats.where(col("accounts") > 1).drop("accounts")
    )
    edges = lookup(
        contacts, shared_contacts, "contact", spread_by=["customer_id"], how="inner"
    ).drop("contact")

    non_root_accounts = find_connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_accounts.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    customer_groups = customers.select("customer_id").join(
        non_root_accounts, "customer_id", "left"
    )
    customer_groups = customer_groups.withColumn(
        "group_id", coalesce("group_id", "customer_id")
    )
    customer_groups = lookup(
        customer_groups,
        group_sizes,
        "group_id",
        spread_by=["customer_id"],
        keys_from=non_root_accounts,
    )
    return customer_groups.select("customer_id", "group_id", "group_size").fillna(
        1, ["group_size"]
    )
