"""Sales model over the stored star schema, joining dimensions to the fact table on surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    last_day,
    lit,
)

from tillhouse.functions.dates import CALENDAR_ATTRIBUTES, null_safe_isin, month_of
from tillhouse.model.links import Link, identity_mapping
from tillhouse.model.operational import PLACE_COLUMNS
from tillhouse.model.rules import DATE_ROLES, MONTH_START_RULES
from tillhouse.model.sales import ORDER_ID, Filters, SalesModel
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.sources.lake import Layer
from tillhouse.sources.scratch import create_small_dataframe

FACT_TABLE = "fact_sales"
CALENDAR_TABLE = "dim_date"
# The fact table's partition column: the month of the order date.
FACT_MONTH = "month_of_order"
# The fact table marker that records the versions (positions) of the other star schema tables.
STAR_MARKER = "star"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a surrogate ``key`` and one row per ``natural_key``.

    ``columns`` maps attribute names to the table's column names, in schema order.
    """

    table: str
    key: str
    natural_key: tuple[str, ...]
    columns: Mapping[str, str]


def _address_columns(role: str) -> dict[str, str]:
    return {
        f"{role}_to_address_id": f"{role}_address_id",
        **identity_mapping(*(f"{role}_{name}" for name in PLACE_COLUMNS)),
    }


CUSTOMERS = Dimension(
    table="dim_customer",
    key="customer_key",
    natural_key=("customer_id",),
    columns=identity_mapping(
        "customer_id",
        "full_name",
        "gender",
        "company_name",
        "sales_person",
        "email_address",
    ),
)

PRODUCTS = Dimension(
    table="dim_product",
    key="product_key",
    natural_key=("product_id",),
    columns={
        **identity_mapping(
            "product_id",
            "product_name",
            "product_number",
            "color",
            "standard_cost",
            "list_price",
        ),
        **identity_mapping("product_size", "category_name", "model_name"),
    },
)

FLAGS = Dimension(
    table="dim_flags",
    key="flag_key",
    natural_key=("order_status", "is_discounted", "online_order_flag", "ship_method"),
    columns=identity_mapping(
        "order_status", "is_discounted", "online_order_flag", "ship_method"
    ),
)

ADDRESSES = Dimension(
    table="dim_address",
    key="address_key",
    natural_key=("ship_to_address_id", "bill_to_address_id"),
    columns={**_address_columns("ship"), **_address_columns("bill")},
)

DIMENSIONS = (CUSTOMERS, PRODUCTS, FLAGS, ADDRESSES)
STAR_TABLES = (
    FACT_TABLE,
    *(dimension.table for dimension in DIMENSIONS),
    CALENDAR_TABLE,
)


def _surrogate_key_link(dimension: Dimension) -> Link:
    return Link(dimension.table, dimension.key, dimension.key, dimension.columns)


def _natural_key_link(dimension: Dimension, entity_id: str) -> Link:
    attributes = {
        name: source_col
        for name, source_col in dimension.columns.items()
        if name != entity_id
    }
    return Link(dimension.table, entity_id, entity_id, attributes)


LINE_LINKS = (_surrogate_key_link(FLAGS), _surrogate_key_link(PRODUCTS))

# Role-playing dimensions: address has two roles and calendar has three. Attributes are prefixed with the role.
ORDER_LINKS = (
    _surrogate_key_link(CUSTOMERS),
    *(
        Link(
            ADDRESSES.table,
            f"{role}_address_key",
            ADDRESSES.key,
            _address_columns(role),
        )
        for role in ("ship", "bill")
    ),
    *(
        Link(
            CALENDAR_TABLE,
            f"{role}_date",
            "calendar_date",
            {f"{role}_{name}": name for name in CALENDAR_ATTRIBUTES},
        )
        for role in DATE_ROLES
    ),
)


class StarSnapshot:
    """A snapshot of the fact table at ``position`` (latest by default), with the dimensions as of that write."""

    def __init__(self, gold: Layer, position: str | None = None):
        fact_table = gold.table(FACT_TABLE)
        position = position or fact_table.position()
        self.positions: dict[str, str] = {
            **fact_table.marks(position).get(STAR_MARKER, {}),
            FACT_TABLE: position,
        }
        self._gold = gold
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        return self._stored(name).drop(FACT_MONTH)

    def lines_for(self, where: Filters) -> DataFrame:
        """Read the fact table, pruning most rows that cannot match the filters before any shuffle.

        Filters on a dimension are pushed down as a Bloom filter of its matching keys. This is skipped for a
        broadcast table that is joined before any shuffle, and when an unmatched row would satisfy the filters.
        """
        fact_df = self._in_months_for(where)
        for link in (*LINE_LINKS, *ORDER_LINKS):
            if filter_cols := [name for name in where if name in link.columns]:
                dim_df = link.select(self, filter_cols)
                predicate = reduce(and_, (where[name] for name in filter_cols))
                nulls_df = create_small_dataframe(
                    fact_df.sparkSession, [[None] * len(dim_df.columns)], dim_df.schema
                )
                if (
                    not (link in LINE_LINKS and fits_broadcast(dim_df))
                    and nulls_df.where(predicate).isEmpty()
                ):
                    fact_df = apply_bloom_filter(
                        fact_df, link.key, dim_df.where(predicate)
                    )
        return fact_df

    def _in_months_for(self, where: Filters) -> DataFrame:
        """Read the fact table, pruning monthly partitions in which no date matches the order date filters.

        Filters are evaluated against the calendar, so any predicate on a calendar attribute can prune partitions.
        Months that the calendar does not fully cover are always read.
        """
        df = self._stored(FACT_TABLE)
        day = col("calendar_date")
        attributes = {f"order_{name}": col(name) for name in CALENDAR_ATTRIBUTES}
        attributes |= {"order_date": day, "order_month_start": month_of(day)}
        if predicates := [where[name] for name in attributes if name in where]:
            calendar_df = self.read(CALENDAR_TABLE)
            nulls_df = df.sparkSession.range(1, numPartitions=1).select(
                lit(None).cast("date").alias("calendar_date")
            )
            calendar_df = calendar_df.unionByName(
                nulls_df, allowMissingColumns=True
            ).withColumns(attributes)
            is_full_month = count(day) == coalesce(
                dayofmonth(last_day(F.min(day))), lit(0)
            )
            can_prune = is_full_month & (count_if(reduce(and_, predicates)) == 0)
            months_df = calendar_df.groupBy("order_month_start").agg(
                can_prune.alias("skipped")
            )
            df = df.where(
                ~null_safe_isin(
                    col(FACT_MONTH),
                    {month for month, _ in months_df.where("skipped").collect()},
                )
            )
        return df.drop(FACT_MONTH)

    def _stored(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._gold.table(name).read(self.positions.get(name))
        return self._opened[name]

    def create_views(self) -> None:
        """Register the fact and dimension tables as temporary views for ``spark.sql``, under their table names."""
        for name in STAR_TABLES:
            self.read(name).createOrReplaceTempView(name)


def build_star_model(gold: Layer) -> SalesModel:
    snapshot = StarSnapshot(gold)
    return SalesModel(
        tables=snapshot,
        line_table=FACT_TABLE,
        line_links=LINE_LINKS,
        order_columns=(
            ORDER_ID,
            "days_to_ship",
            "days_to_due",
            *(link.key for link in ORDER_LINKS),
        ),
        order_links=ORDER_LINKS,
        entity_links={
            "product_id": _natural_key_link(PRODUCTS, "product_id"),
            "customer_id": _natural_key_link(CUSTOMERS, "customer_id"),
        },
        rules=MONTH_START_RULES,
        lines_for=snapshot.lines_for,
        buyer_table=CUSTOMERS.table,
    )
