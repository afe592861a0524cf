"""Small shop datasets for tests. All names, addresses, contact details and passwords are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(19, 4)


def _make_schema(**types: pa.DataType) -> dict[str, pa.DataType]:
    return {**types, "modified_date": TIME}


def _string_columns(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, TEXT)


COLUMNS = {
    "order_header": _make_schema(
        sales_order_id=ID,
        **dict.fromkeys(("order_date", "due_date", "ship_date"), TIME),
        order_status=pa.int32(),
        online_order_flag=pa.bool_(),
        ship_method=TEXT,
        **dict.fromkeys(
            ("customer_id", "ship_to_address_id", "bill_to_address_id"), ID
        ),
        **dict.fromkeys(("sub_total", "tax_amt", "freight", "total_due"), MONEY),
    ),
    "order_detail": _make_schema(
        **dict.fromkeys(("sales_order_detail_id", "sales_order_id", "product_id"), ID),
        order_qty=pa.int32(),
        unit_price=MONEY,
        unit_price_discount=MONEY,
        line_total=pa.decimal128(38, 6),
    ),
    "shop_customer": _make_schema(
        customer_id=ID,
        name_style=pa.bool_(),
        **_string_columns(
            "title",
            "first_name",
            "middle_name",
            "last_name",
            "suffix",
            "company_name",
            "sales_person",
        ),
        **_string_columns(
            "email_address", "phone", "password_hash", "password_salt", "rowguid"
        ),
    ),
    "street_address": _make_schema(
        address_id=ID,
        **_string_columns(
            "address_line1",
            "address_line2",
            "city",
            "state_province",
            "country_region",
            "postal_code",
        ),
        rowguid=TEXT,
    ),
    "customer_address": _make_schema(customer_id=ID, address_id=ID, address_type=TEXT),
    "product": _make_schema(
        product_id=ID,
        **_string_columns("product_name", "product_number", "color"),
        standard_cost=MONEY,
        list_price=MONEY,
        product_size=TEXT,
        weight=pa.decimal128(8, 2),
        product_category_id=ID,
        product_model_id=ID,
        **dict.fromkeys(
            ("sell_start_date", "sell_end_date", "discontinued_date"), TIME
        ),
        thumbnail_photo=pa.binary(),
        **_string_columns("thumbnail_photo_file_name", "rowguid"),
    ),
    "product_category": _make_schema(
        product_category_id=ID,
        parent_product_category_id=ID,
        **_string_columns("category_name", "rowguid"),
    ),
    "product_model": _make_schema(
        product_model_id=ID,
        **_string_columns("model_name", "catalog_description", "rowguid"),
    ),
    "model_description": _make_schema(
        product_model_id=ID,
        product_description_id=ID,
        **_string_columns("culture", "description_text"),
    ),
}
CHANGE_FEED_TABLES = {
    "order_header_changes": "order_header",
    "order_detail_changes": "order_detail",
    "customer_changes": "shop_customer",
}
COLUMNS |= {
    name: {**COLUMNS[table], "batch_no": pa.int32()}
    for name, table in CHANGE_FEED_TABLES.items()
}
KEY_SNAPSHOT_TABLES = {
    "order_header_keys": "order_header",
    "order_detail_keys": "order_detail",
    "customer_keys": "shop_customer",
}
COLUMNS |= {
    name: {next(iter(COLUMNS[table])): ID}
    for name, table in KEY_SNAPSHOT_TABLES.items()
}

# Fixed timestamp that tests assign to their rows.
PERIOD_CLOSE = datetime(2008, 8, 1)


def to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to the named table's schema. Omitted columns are null; timestamps and decimals are coerced."""

    def coerce_value(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if data_type == TIME and isinstance(value, str)
            else value
        )

    columns = COLUMNS[name]
    records = [
        {column: coerce_value(value, columns[column]) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def write_shop(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table as a Parquet export and return the folder path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.pop(name, ())), folder / f"{name}.parquet"
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


# Five order lines, so results can be verified by hand. Order 8, product 9 and customer 99 are intentionally missing.
SMALL_SHOP = {
    "order_detail": make_rows(
        "sales_order_detail_id sales_order_id product_id order_qty unit_price unit_price_discount line_total",
        (1, 1, 1, 2, 100, 0, 200),
        (2, 1, 2, 1, 100, "0.1", 90),
        (3, 2, 1, 1, 50, 0, 50),
        (4, 3, 9, 3, 20, None, 60),
        (5, 8, 1, 1, 5, 0, 5),
    ),
    "order_header": make_rows(
        "sales_order_id order_date due_date ship_date order_status online_order_flag ship_method"
        " customer_id ship_to_address_id bill_to_address_id sub_total",
        (
            1,
            "2008-06-01 23:00",
            "2008-06-13 23:00",
            "2008-06-02 01:00",
            5,
            False,
            "TRUCK",
            10,
            100,
            100,
            290,
        ),
        (2, "2008-06-02", "2008-06-12", None, 1, True, None, 11, 100, 101, 50),
        (
            3,
            "2009-06-02",
            "2009-06-16",
            "2009-06-09",
            5,
            False,
            "TRUCK",
            99,
            102,
            102,
            75,
        ),
        (
            4,
            "2009-06-03",
            "2009-06-15",
            "2009-06-10",
            5,
            False,
            "TRUCK",
            12,
            102,
            102,
            10,
        ),
    ),
    "product": make_rows(
        "product_id list_price color product_size product_category_id",
        (1, 160, "Red", "M", 1),
        (2, 0, None, None, 1),
        (3, 10, "Blue", "S", 1),
    ),
    "product_category": make_rows("product_category_id category_name", (1, "Bikes")),
    "shop_customer": make_rows(
        "customer_id title first_name last_name sales_person",
        (10, "Mr.", "Al", "One", "north"),
        (11, "Sra.", "Bo", None, "north"),
        (12, "Dr.", "Cy", "Three", "south"),
    ),
    "street_address": make_rows(
        "address_id country_region", (100, "Here"), (101, "There"), (102, "Here")
    ),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from a small pool of edge-case values, with frequent nulls, ties, orphan rows and hot keys."""
    rng = random.Random(seed)

    def generate_ids(count: int) -> list[int]:
        return sorted({0, -7, 2**40, *(rng.randrange(2**34) for _ in range(count - 3))})

    id_pools = {
        "sales_order_id": generate_ids(120),
        "customer_id": generate_ids(30),
        "address_id": generate_ids(12),
        "product_id": generate_ids(24),
    }
    id_pools |= {
        "product_category_id": generate_ids(14),
        "product_model_id": generate_ids(5),
        "sales_order_detail_id": generate_ids(400),
    }
    foreign_keys = {
        "ship_to_address_id": "address_id",
        "bill_to_address_id": "address_id",
    }
    foreign_keys["parent_product_category_id"] = "product_category_id"
    # The dates cover leap days, year boundaries and the start of daylight saving time in New York.
    dates = "2005-12-31 2007-01-01 2007-02-28 2007-03-01 2007-06-04 2007-12-31 2008-01-01 2008-02-28 2008-02-29"
    dates += " 2008-03-09 2008-04-01 2008-05-31 2008-06-01 2008-06-04 2008-07-01 2008-07-02 2009-02-28"
    time_offsets = [
        timedelta(0),
        timedelta(hours=2, minutes=30),
        timedelta(hours=12),
        timedelta(days=1, microseconds=-1),
    ]
    strings = [
        "",
        " ",
        "Red",
        "red",
        "Red ",
        "Unkown",
        "Zürich",
        "\tTab",
        " gap",
        "😀 in front of it",
        "～",
        "a.b",
    ]
    choices = {
        "title": ["Mr.", "Ms.", "Mrs.", "Sr.", "Sra.", "Ms.", "mr.", "Ms. ", "Dr."],
        "email_address": [
            "",
            " NONE@unknown.example",
            "É@x.example",
            "é@x.example",
            "123",
        ],
        "phone": ["", "n/a", "١٢٣", "123", "0123"],
        "order_status": [1, 2, 4, 5, 6],
        "order_qty": [-3, 0, 1, 1, 2, 2_000_000_000],
        "unit_price_discount": [0, "0.05", "-0.1", "0.0001"],
        "list_price": [0, 10, "9.9999", 160, 32, -8],
        "culture": ["en", "EN", " en ", "fr", "É", ""],
        "weight": ["1.25"],
    }
    choices["email_address"] += [
        f"{prefix}{n}@x.example " for n in range(9) for prefix in "aA"
    ]
    choices["phone"] += [
        f"(555){separator}01{n:02d}" for n in range(9) for separator in " -"
    ]

    def random_value(column: str, data_type: pa.DataType, nullable: bool = True):
        if nullable and rng.random() < 0.12:
            return None
        if column in choices:
            return rng.choice(choices[column])
        if data_type == ID:
            pool = id_pools.get(foreign_keys.get(column, column), range(5))
            return rng.choice(
                [pool[3], rng.choice(pool), rng.choice([*pool, *range(40, 46)])]
            )
        if data_type == TIME:
            return datetime.fromisoformat(rng.choice(dates.split())) + rng.choice(
                time_offsets
            )
        if pa.types.is_decimal(data_type):
            return rng.choice(
                [0, 5, "5.01", "5.0101", "-1.239", "0.0016", 100, "99999.9999"]
            )
        return rng.choice(
            {TEXT: strings, pa.bool_(): [True, False], pa.binary(): [b"", b"\x00\xff"]}[
                data_type
            ]
        )

    def random_row(name: str, **overrides) -> dict:
        row = {
            column: random_value(column, data_type, nullable=column != "sales_order_id")
            for column, data_type in COLUMNS[name].items()
        }
        return row | overrides

    tables = {}
    for name in ("customer_address", "model_description"):
        key = list(COLUMNS[name])[: 2 if name == "customer_address" else 3]
        unique_keys = {
            tuple(
                random_value(column, COLUMNS[name][column], nullable=False)
                for column in key
            ): 0
            for _ in range(60)
        }
        tables[name] = [
            random_row(name, **dict(zip(key, values))) for values in unique_keys
        ]
    for name in [
        name
        for name in COLUMNS
        if name not in tables and name not in CHANGE_FEED_TABLES | KEY_SNAPSHOT_TABLES
    ]:
        key = next(iter(COLUMNS[name]))
        tables[name] = [
            random_row(name, **{key: id_})
            for id_ in rng.sample(id_pools[key], len(id_pools[key]))
        ]
    for name, table in CHANGE_FEED_TABLES.items():
        key, tables[name] = next(iter(COLUMNS[table])), []
        latest_by_key = {record[key]: record for record in tables[table]}
        for week, batch_no in enumerate(rng.sample([1, 2, 5, 9], 3)):
            for id_ in rng.sample(
                [*id_pools[key][: len(id_pools[key]) // 3], *range(40, 46)],
                len(id_pools[key]) // 4,
            ):
                timestamp = datetime(2009, 3, 1) + timedelta(
                    days=7 * week + rng.choice([-7, -1, 0, 0, 7])
                )
                new_row = random_row(
                    table,
                    **{key: id_},
                    modified_date=rng.choice([timestamp] * 5 + [None]),
                )
                latest_by_key[id_] = rng.choice(
                    [new_row, new_row, latest_by_key.get(id_, new_row)]
                )
                tables[name] += [
                    latest_by_key[id_] | {"batch_no": batch_no}
                ] * rng.choice([1, 1, 2])
        rng.shuffle(tables[name])
    for name in KEY_SNAPSHOT_TABLES:
        (key,) = COLUMNS[name]
        tables[name] = [
            {key: id_}
            for id_ in (*id_pools[key], *range(40, 48))
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
    return tables
