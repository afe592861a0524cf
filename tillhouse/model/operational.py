"""Sales model over the seven operational tables, read from exports, a database or the Bronze layer.

No link exposes header amounts, passwords or photos, so downstream code cannot depend on them.
Each link also exposes the referenced row's id as ``known_..._id``, which is null when the foreign key has no match.
"""

from __future__ import annotations

from tillhouse.model.links import Link, flatten_links, identity_mapping
from tillhouse.model.rules import PRIMARY_RULES, Rules
from tillhouse.model.sales import ORDER_ID, SalesModel
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.lake import Layer

LINE_TABLE = "order_detail"
PLACE_COLUMNS = ("city", "state_province", "country_region")


def _address_link(role: str) -> Link:
    columns = {
        f"known_{role}_address_id": "address_id",
        **{f"{role}_{name}": name for name in PLACE_COLUMNS},
    }
    return Link("street_address", f"{role}_to_address_id", "address_id", columns)


SHIP_ADDRESS = _address_link("ship")
BILL_ADDRESS = _address_link("bill")

CUSTOMER = Link(
    table="shop_customer",
    key="customer_id",
    target="customer_id",
    columns={
        "known_customer_id": "customer_id",
        **identity_mapping(
            "title",
            "first_name",
            "last_name",
            "company_name",
            "sales_person",
            "email_address",
        ),
    },
)

HEADER = Link(
    table="order_header",
    key=ORDER_ID,
    target=ORDER_ID,
    columns={
        "known_order_id": ORDER_ID,
        **identity_mapping(
            "order_date",
            "due_date",
            "ship_date",
            "order_status",
            "online_order_flag",
            "ship_method",
        ),
        **identity_mapping("customer_id", "ship_to_address_id", "bill_to_address_id"),
    },
    onward=(CUSTOMER, SHIP_ADDRESS, BILL_ADDRESS),
)

CATEGORY = Link(
    table="product_category",
    key="product_category_id",
    target="product_category_id",
    columns={
        "known_category_id": "product_category_id",
        **identity_mapping("category_name"),
    },
)

MODEL = Link(
    table="product_model",
    key="product_model_id",
    target="product_model_id",
    columns={"known_model_id": "product_model_id", **identity_mapping("model_name")},
)

PRODUCT = Link(
    table="product",
    key="product_id",
    target="product_id",
    columns={
        "known_product_id": "product_id",
        **identity_mapping(
            "product_name",
            "product_number",
            "color",
            "standard_cost",
            "list_price",
            "product_size",
        ),
        **identity_mapping("product_category_id", "product_model_id"),
    },
    onward=(CATEGORY, MODEL),
    of_lines=True,
)

SOURCE_TABLES = (
    LINE_TABLE,
    *dict.fromkeys(link.table for link in flatten_links((HEADER, PRODUCT))),
)


def build_operational_model(
    tables: Catalog, rules: Rules = PRIMARY_RULES
) -> SalesModel:
    return SalesModel(
        tables=tables,
        line_table=LINE_TABLE,
        line_links=(PRODUCT,),
        order_links=(HEADER,),
        entity_links={"product_id": PRODUCT, "customer_id": CUSTOMER},
        rules=rules,
        bucketed_by_order=isinstance(tables, Layer)
        and tables.table(LINE_TABLE).layout().bucket_by == ORDER_ID,
    )
