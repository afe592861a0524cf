"""Bronze ingestion manifest: source tables, their target names and their load types."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum

from tillhouse.plans.expectations import Expectations
from tillhouse.sources.layout import Layout

WATERMARK_COLUMN = "modified_date"


class LoadType(str, Enum):
    INCREMENTAL = "incremental"
    FULL = "full"


@dataclass(frozen=True)
class TableLoad:
    """Configuration for loading ``source``, in an optional ``schema``, into the Bronze ``sink`` using ``layout``.

    A load that fails the expectations in ``expect`` is rejected and leaves the sink unchanged.

    The remaining options apply only to incremental loads. ``stamp`` is the last-modified timestamp column. Each
    batch is deduplicated on ``keys``, keeping the latest row by timestamp, or by ``sequence`` if the source has a
    change sequence column. ``evolve`` enables schema evolution: sink columns are added and widened to match the source.
    """

    source: str
    sink: str
    keys: tuple[str, ...] = ()
    load_type: LoadType = LoadType.FULL
    schema: str | None = None
    stamp: str = WATERMARK_COLUMN
    sequence: str | None = None
    evolve: bool = False
    layout: Layout = Layout()
    expect: Expectations = Expectations()

    def __post_init__(self) -> None:
        if self.is_incremental and not self.keys:
            raise ValueError(f"the incremental load of {self.source} needs a key")

    @property
    def source_name(self) -> str:
        return f"{self.schema}.{self.source}" if self.schema else self.source

    @property
    def is_incremental(self) -> bool:
        return self.load_type == LoadType.INCREMENTAL


Manifest = Sequence[TableLoad]

ORDER_HEADERS = TableLoad(
    "order_header", "order_header", ("sales_order_id",), LoadType.INCREMENTAL
)
ORDER_LINES = TableLoad(
    "order_detail", "order_detail", ("sales_order_detail_id",), LoadType.INCREMENTAL
)
CUSTOMER_ACCOUNTS = TableLoad(
    "shop_customer", "shop_customer", ("customer_id",), LoadType.INCREMENTAL
)

# The tables that Silver is built from.
SALES_MANIFEST: Manifest = (
    ORDER_HEADERS,
    ORDER_LINES,
    CUSTOMER_ACCOUNTS,
    TableLoad("street_address", "street_address", ("address_id",)),
    TableLoad("product", "product", ("product_id",)),
    TableLoad("product_category", "product_category", ("product_category_id",)),
    TableLoad("product_model", "product_model", ("product_model_id",)),
)

# The two bridge tables declare only part of their composite key, which is safe as long as they use full loads.
SHOP_MANIFEST: Manifest = (
    *SALES_MANIFEST,
    TableLoad("customer_address", "customer_address", ("customer_id",)),
    TableLoad("model_description", "model_description", ("product_model_id",)),
)


def bucketed_by_order(manifest: Manifest, buckets: int) -> Manifest:
    """Return the manifest with order headers and lines bucketed by order id, so they join without a shuffle."""

    def apply_bucketing(entry: TableLoad) -> TableLoad:
        return replace(
            entry,
            layout=Layout(
                range_by=entry.keys, bucket_by=ORDER_HEADERS.keys[0], buckets=buckets
            ),
        )

    return [
        (
            apply_bucketing(entry)
            if entry.sink in (ORDER_HEADERS.sink, ORDER_LINES.sink)
            else entry
        )
        for entry in manifest
    ]


def manifest_from_json(text: str) -> Manifest:
    """Parse a manifest from a JSON array of objects. ``source`` is required; all other fields have defaults."""
    manifest = [
        TableLoad(
            source=entry["source"],
            sink=entry.get("sink", entry["source"]),
            keys=tuple(entry.get("keys", ())),
            load_type=LoadType(entry.get("load_type", "full")),
            schema=entry.get("schema"),
            stamp=entry.get("stamp", WATERMARK_COLUMN),
            sequence=entry.get("sequence"),
            evolve=entry.get("evolve", False),
            layout=Layout.from_json(entry.get("layout", {})),
            expect=Expectations(**entry.get("expect", {})),
        )
        for entry in json.loads(text)
    ]
    if len({entry.sink for entry in manifest}) < len(manifest):
        raise ValueError("two entries of the manifest have the same sink")
    return manifest
