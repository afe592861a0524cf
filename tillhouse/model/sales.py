"""Queries over order lines and their attributes, at the coarsest grain each query allows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.amounts import AMOUNT_TYPE
from tillhouse.model.links import Link, join_links, find_required_links
from tillhouse.model.rules import Rule, Rules
from tillhouse.sources.catalog import Catalog

LINE_ID = "sales_order_detail_id"
ORDER_ID = "sales_order_id"

# Maps each filtered attribute to its predicate, such as {"gender": F.col("gender") == "Female"}.
Filters = Mapping[str, Column]

# Additive measures that roll up from lines to orders and then to any group.
LINE_TOTALS: Rules = {
    "line_count": Rule(compute=lambda: count("*")),
    "quantity": Rule("order_qty", compute=F.sum),
    "revenue": Rule("line_total", compute=F.sum),
    "list_revenue": Rule(
        "order_qty",
        "list_price",
        compute=lambda qty, price: F.sum(qty * price).cast(AMOUNT_TYPE),
    ),
}


@dataclass(frozen=True)
class SalesModel:
    """An order line table, its links to related tables, and the rules for derived attributes.

    ``order_columns`` are the line table's columns that are constant within an order, and ``order_links`` join on
    them. ``entity_links`` resolve a ``product_id`` or ``customer_id`` to that entity's attributes.
    The optional ``lines_for`` prunes line table rows that cannot match the filters, and the optional ``buyer_table``
    names a table listing the customers of all lines. If ``bucketed_by_order`` is set, lines are joined to orders
    first, before another join can shuffle them.
    """

    tables: Catalog
    line_table: str
    line_links: tuple[Link, ...] = ()
    order_columns: tuple[str, ...] = (ORDER_ID,)
    order_links: tuple[Link, ...] = ()
    entity_links: Mapping[str, Link] = field(default_factory=dict)
    rules: Rules = field(default_factory=dict)
    lines_for: Callable[[Filters], DataFrame] | None = None
    buyer_table: str | None = None
    bucketed_by_order: bool = False

    def lines(self, *attributes: str, gather_by: str | None = None) -> DataFrame:
        """Return one row per order line. Broadcast joins run last to keep rows narrow for the join to orders.

        If that join needs a shuffle, ``gather_by`` can partition the lines by an order-level key; see ``join_links``.
        """
        inputs = self._inputs(attributes)
        fits = (
            link.is_held_in_memory(self.tables, inputs)
            for link in find_required_links(inputs, self.line_links)
        )
        orders_first = self.bucketed_by_order or all(fits)
        links = (
            self.order_links + self.line_links
            if orders_first
            else self.line_links + self.order_links
        )
        gather_by = None if self.bucketed_by_order else gather_by
        df = self._attach(
            self.tables.read(self.line_table),
            links,
            attributes,
            [LINE_ID],
            gather_by=gather_by,
        )
        return df.select(*attributes)

    def order_totals(
        self,
        *attributes: str,
        totals: Sequence[str] = ("line_count", "revenue"),
        where: Filters | None = None,
    ) -> DataFrame:
        """Aggregate the requested ``LINE_TOTALS`` to one row per order and combination of line-level attributes.

        Lines are aggregated before order attributes are joined. This reduces the shuffle, avoids skew from very
        large orders, and makes a group's row count equal to its distinct order count.
        """
        where = where or {}
        all_cols = list(dict.fromkeys([*attributes, *where]))
        order_cols = [name for name in all_cols if self.is_of_order(name)]
        line_cols = [name for name in all_cols if name not in order_cols]
        source_cols = self._starting_columns(
            order_cols, self.order_links, self.order_columns
        )
        grain = [ORDER_ID, *(name for name in line_cols if name in attributes)]

        df = (
            self.lines_for(where)
            if self.lines_for
            else self.tables.read(self.line_table)
        )
        agg_cols = [name for total in totals for name in LINE_TOTALS[total].inputs]
        lines_df = _apply_filters(
            self._attach(df, self.line_links, [*line_cols, *agg_cols], [LINE_ID]),
            where,
            line_cols,
        )
        aggregates = (LINE_TOTALS[total].column().alias(total) for total in totals)
        orders_df = lines_df.groupBy(*dict.fromkeys([*grain, *source_cols])).agg(
            *aggregates
        )
        orders_df = _apply_filters(
            self._attach(orders_df, self.order_links, order_cols, grain, df),
            where,
            order_cols,
        )
        return orders_df.select(*dict.fromkeys([ORDER_ID, *attributes]), *totals)

    def members(self, *attributes: str) -> DataFrame:
        """Return the distinct attribute combinations across order lines, deduplicating before any join."""
        lines_df = self.tables.read(self.line_table)
        links = self.line_links + self.order_links
        source_cols = self._starting_columns(attributes, links, lines_df.columns)
        df = self._attach(
            lines_df.select(*source_cols).distinct(), links, attributes, source_cols
        ).select(*attributes)
        return (
            df
            if set(source_cols) <= set(attributes) - self.rules.keys()
            else df.distinct()
        )

    def buyers(self, *attributes: str) -> DataFrame:
        """Return the customers with at least one purchase, with the requested attributes."""
        columns = dict.fromkeys(["customer_id", *attributes])
        return (
            self.tables.read(self.buyer_table).select(*columns)
            if self.buyer_table
            else self.members(*columns)
        )

    def describe(self, df: DataFrame, entity_id: str, *attributes: str) -> DataFrame:
        """Add product or customer attributes to a DataFrame that is already aggregated by ``entity_id``."""
        enriched_df = self._attach(
            df, [self.entity_links[entity_id]], attributes, [entity_id]
        )
        return enriched_df.select(*dict.fromkeys([*df.columns, *attributes]))

    def is_of_order(self, attribute: str) -> bool:
        """Return whether the attribute is order-level, meaning constant across an order's lines."""
        order_cols = set(self.order_columns).union(
            *(link.offers for link in self.order_links)
        )
        return order_cols.issuperset(self._inputs([attribute]))

    def _inputs(self, attributes: Iterable[str]) -> set[str]:
        return {
            raw_col
            for name in attributes
            for raw_col in self.rules.get(name, Rule(name)).inputs
        }

    def _starting_columns(
        self, attributes: Iterable[str], links: Iterable[Link], columns: Iterable[str]
    ) -> list[str]:
        inputs = self._inputs(attributes)
        required = inputs | {link.key for link in find_required_links(inputs, links)}
        return [name for name in columns if name in required]

    def _attach(
        self,
        df: DataFrame,
        links: Iterable[Link],
        attributes: Collection[str],
        spread_by: Sequence[str],
        keys_from: DataFrame | None = None,
        gather_by: str | None = None,
    ) -> DataFrame:
        inputs = self._inputs(attributes)
        df = join_links(df, links, inputs, self.tables, spread_by, keys_from, gather_by)
        if unknown := inputs.difference(df.columns):
            raise ValueError(
                f"the sales in {self.line_table} have no attributes {sorted(unknown)}"
            )
        derived_cols = {
            name: self.rules[name].column() for name in attributes if name in self.rules
        }
        return df.withColumns(derived_cols) if derived_cols else df


def _apply_filters(
    df: DataFrame, where: Filters, attributes: Collection[str]
) -> DataFrame:
    return reduce(
        DataFrame.where, (where[name] for name in attributes if name in where), df
    )


def not_null_filters(*attributes: str) -> Filters:
    """Build filters that require all the given attributes to be non-null."""
    return {name: col(name).isNotNull() for name in attributes}
