"""Many-to-one relationships (links) between tables.

Spark does not eliminate a left join whose right-side columns are unused, so links are declared once and joined
only when they provide a required column.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillhouse.operators.bitmaps import is_integral_column
from tillhouse.operators.gathering import PART, SALT, directory_of, copartition_for_join
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizes import fits_broadcast, fits_in_memory
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.layout import COMPRESSION
from tillhouse.sources.scratch import materialize


def identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


@dataclass(frozen=True)
class Link:
    """A relationship in which the foreign key column ``key`` references column ``target`` of ``table``.

    ``columns`` maps output names to source column names. ``onward`` holds the nested links from that table.
    ``of_lines`` marks a table whose join would shuffle all order lines, so it is broadcast if it fits in memory.
    """

    table: str
    key: str
    target: str
    columns: Mapping[str, str]
    onward: tuple[Link, ...] = ()
    of_lines: bool = False

    @property
    def offers(self) -> set[str]:
        return set(self.columns).union(*(link.offers for link in self.onward))

    def select(self, tables: Catalog, required: Collection[str]) -> DataFrame:
        """Select the join key, the required columns, and the foreign keys of any required nested links."""
        names = {
            *required,
            *(link.key for link in find_required_links(required, self.onward)),
        }
        columns = [
            col(source_col).alias(name)
            for name, source_col in self.columns.items()
            if name in names
        ]
        return tables.read(self.table).select(
            col(self.target).alias(self.key), *columns
        )

    def is_held_in_memory(self, tables: Catalog, required: Collection[str]) -> bool:
        return self.of_lines and fits_in_memory(self.select(tables, required))


def flatten_links(links: Iterable[Link]) -> list[Link]:
    """Return the links and all their nested links, depth first."""
    return [node for link in links for node in (link, *flatten_links(link.onward))]


def find_required_links(required: Collection[str], links: Iterable[Link]) -> list[Link]:
    return [link for link in links if not link.offers.isdisjoint(required)]


def join_links(
    rows: DataFrame,
    links: Iterable[Link],
    required: Collection[str],
    tables: Catalog,
    spread_by: Sequence[str],
    keys_from: DataFrame | None = None,
    gather_by: str | None = None,
) -> DataFrame:
    """Left join the required columns onto ``rows``, with nulls for unmatched keys. No row is dropped or duplicated.

    A large table is first joined to its nested links at its own grain, so ``rows`` is shuffled only once per
    branch: customers and addresses are joined to orders, never to individual order lines. Each of those joins
    shuffles the columns added by earlier ones, so the link that adds the most columns is joined last.

    ``gather_by`` names the key of a nested link to partition ``rows`` by, if their ids support it. This avoids
    most of those shuffles for a query that runs inside ``allow_subset_copartitioning``.
    """
    keys_from = rows if keys_from is None else keys_from
    for link in find_required_links(required, links):
        table = link.select(tables, required)
        if fits_broadcast(table):
            rows = rows.join(table, link.key, "left")
            if find_required_links(required, link.onward):
                rows = join_links(
                    rows,
                    link.onward,
                    required,
                    tables,
                    spread_by,
                    keys_from.join(table, link.key, "left"),
                )
        elif link.is_held_in_memory(tables, required):
            rows = rows.join(
                broadcast(join_links(table, link.onward, required, tables, [link.key])),
                link.key,
                "left",
            )
        else:
            links_by_width = sorted(
                link.onward, key=lambda child: len(child.offers.intersection(required))
            )
            can_copartition = gather_by in table.columns and is_integral_column(
                rows, link.key
            )
            if (
                can_copartition
                and (directory := directory_of(table, link.key, gather_by)) is not None
            ):
                rows, table = copartition_for_join(
                    rows, table, link.key, directory, spread_by, keys_from
                )
                table = _join_links_partitioned(table, links_by_width, required, tables)
                rows = (
                    rows.repartition(PART)
                    .join(table.hint("merge"), [PART, link.key, SALT], "left")
                    .drop(PART, SALT)
                )
            else:
                table = join_links(table, links_by_width, required, tables, [link.key])
                rows = lookup(
                    rows, table, link.key, spread_by=spread_by, keys_from=keys_from
                )
    return rows


def _join_links_partitioned(
    rows: DataFrame, links: Sequence[Link], required: Collection[str], tables: Catalog
) -> DataFrame:
    """Repartition ``rows`` by ``PART`` and add the required columns, shuffled once per partition's distinct keys."""
    keys = [PART, *(link.key for link in find_required_links(required, links))]
    lookup_df = join_links(
        materialize(rows.select(keys).distinct(), COMPRESSION),
        links,
        required,
        tables,
        keys,
    )
    aliases = {key: f"_own_{key}" for key in keys}
    join_on = [
        col(PART) == col(aliases[PART]),
        *(col(key).eqNullSafe(col(aliases[key])) for key in keys[1:]),
    ]
    lookup_df = lookup_df.repartition(PART).withColumnsRenamed(aliases).hint("merge")
    return (
        rows.repartition(PART).join(lookup_df, join_on, "left").drop(*aliases.values())
    )
