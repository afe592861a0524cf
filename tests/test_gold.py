from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import assert_tables_equal, values
from tests.shop import PERIOD_CLOSE, SMALL_SHOP, make_rows, write_shop
from tillhouse.bronze.loads import initial_load
from tillhouse.gold import tables
from tillhouse.gold.customers import (
    customer_dimension_history,
    gold_stable_customer_keys,
    upsert_with_stable_keys,
)
from tillhouse.gold.monthly import gold_fact_month_replacement
from tillhouse.gold.tables import build_calendar_range
from tillhouse.model.star import FACT_TABLE, STAR_TABLES, StarSnapshot
from tillhouse.plans.manifest import SALES_MANIFEST
from tillhouse.plans.refresh import refresh_from_exports
from tillhouse.quality.star import gold_relationship_audit
from tillhouse.silver.wide_table import WIDE_TABLE, build_wide_lines
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake, Layer, StoredTable


@pytest.fixture
def lines(spark, small_shop):
    return build_wide_lines(ExportCatalog(spark, small_shop), PERIOD_CLOSE)


@pytest.fixture
def gold(spark, tmp_path):
    return Layer(spark, str(tmp_path / "gold"))


def inject_write_failure(monkeypatch, table_name: str, method: str) -> None:
    """Patch a StoredTable write method to raise InterruptedError for the given table."""
    original_write = getattr(StoredTable, method)

    def write_or_fail(table, *args, **kwargs):
        if table.location.path.endswith(table_name):
            raise InterruptedError(table_name)
        return original_write(table, *args, **kwargs)

    monkeypatch.setattr(StoredTable, method, write_or_fail)


def test_calendar_covers_date_range_and_rejects_reversed_bounds(spark):
    days = (
        build_calendar_range(spark, date(2008, 6, 1), date(2008, 7, 1))
        .orderBy("calendar_date")
        .collect()
    )
    assert (len(days), sum(day.is_weekend for day in days)) == (31, 9)
    assert days[0] == (date(2008, 6, 1), 2008, 6, "June", "Q2", 1, "Sunday", True)
    with pytest.raises(ValueError, match="before it starts"):
        build_calendar_range(spark, date(2008, 7, 1), date(2008, 6, 1))


def test_restarted_refresh_matches_uninterrupted_refresh(
    spark, awkward_shop, tmp_path, monkeypatch
):
    exports = ExportCatalog(spark, awkward_shop)
    baseline, interrupted = (
        Lake.at(spark, str(tmp_path / name)) for name in ("unbroken", "broken")
    )
    for lake in (baseline, interrupted):
        initial_load(exports, lake.bronze, SALES_MANIFEST)
    for table, method, downstream_layer in (
        ("order_detail", "upsert", interrupted.silver),
        (WIDE_TABLE, "replace", interrupted.gold),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_write_failure(patch, table, method)
            refresh_from_exports(exports, interrupted, SALES_MANIFEST, PERIOD_CLOSE)
        assert not downstream_layer.location.exists()

    restarted = Lake.at(spark, str(tmp_path / "broken"))
    for lake in (baseline, restarted):
        refresh_from_exports(exports, lake, SALES_MANIFEST, PERIOD_CLOSE)
    for entry in SALES_MANIFEST:
        assert_tables_equal(
            restarted.bronze.read(entry.sink), baseline.bronze.read(entry.sink)
        )
    for name in (WIDE_TABLE, *STAR_TABLES):
        assert_tables_equal(
            StarSnapshot(restarted.gold).read(name),
            StarSnapshot(baseline.gold).read(name),
        )


def test_resumed_refresh_skips_published_tables(
    spark, small_shop, tmp_path, monkeypatch
):
    def get_published_versions():
        return {
            marker.parent.parent.name + marker.parent.name
            for marker in tmp_path.rglob("_published.json")
        }

    exports = ExportCatalog(spark, small_shop)
    lake = Lake.at(spark, str(tmp_path))
    initial_load(exports, lake.bronze, SALES_MANIFEST)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, FACT_TABLE, "replace")
        refresh_from_exports(exports, lake, SALES_MANIFEST, PERIOD_CLOSE, "week 27")
    versions_before = get_published_versions()
    refresh_from_exports(
        exports, Lake.at(spark, str(tmp_path)), SALES_MANIFEST, PERIOD_CLOSE, "week 27"
    )
    assert get_published_versions() - versions_before == {"fact_sales00000001"}
    audit_df = gold_relationship_audit(spark, lake.gold.location.path).where(
        "fact_column LIKE '%key'"
    )
    assert {(row.resolved_rows, row.dangling_rows) for row in audit_df.collect()} == {
        (5, 0)
    }


def test_month_partition_is_dropped_when_its_only_order_changes_month(spark, tmp_path):
    changes = make_rows(
        "sales_order_id order_date batch_no", (3, "2009-08-31 23:59", 1)
    )
    shop = write_shop(tmp_path / "shop", **SMALL_SHOP, order_header_changes=changes)
    assert set(
        gold_fact_month_replacement(spark, shop, str(tmp_path / "lake")).collect()
    ) == {
        (date(2008, 6, 1), False, 3, 3, 340, 340),
        (date(2009, 6, 1), True, 1, 0, 60, None),
        (date(2009, 8, 1), True, 0, 1, None, 60),
        (None, False, 1, 1, 5, 5),
    }
    partition_versions = {
        path.name.partition("=")[2]: int(path.parent.name)
        for path in tmp_path.rglob("order_month=*")
    }
    assert partition_versions == {
        "2008-06-01": 1,
        "__HIVE_DEFAULT_PARTITION__": 1,
        "2009-08-01": 2,
    }


def test_surrogate_keys_are_stable_after_lower_id_insert_and_batch_replay(
    spark, tmp_path
):
    changes = make_rows(
        "customer_id sales_person batch_no",
        (5, "east", 1),
        (11, None, 1),
        (11, None, 1),
        (4, "west", 2),
    )
    shop = write_shop(tmp_path / "shop", **SMALL_SHOP, customer_changes=changes)
    gold_stable_customer_keys(spark, shop, str(tmp_path))
    dimension = Lake.at(spark, str(tmp_path)).gold.table("dim_customer_stable")
    upsert_with_stable_keys(
        dimension,
        ExportCatalog(spark, shop).changes("shop_customer").where("batch_no = 2"),
        2,
    )
    assert sorted(dimension.read().drop("company_name", "email_address").collect()) == [
        (1, 10, None, "north"),
        (2, 11, None, None),
        (3, 12, None, "south"),
        (4, 5, 1, "east"),
        (5, 4, 2, "west"),
    ]


def test_scd2_versions_reverted_values_and_ignores_untracked_columns(spark, tmp_path):
    columns = "customer_id sales_person phone batch_no"
    changes = make_rows(
        columns,
        (1, "north", "2", 1),
        (1, None, "2", 2),
        (1, None, "2", 2),
        (1, "north", "2", 4),
    )
    initial_rows = make_rows("customer_id sales_person", (1, "north"))
    history_df = customer_dimension_history(
        spark,
        write_shop(tmp_path, shop_customer=initial_rows, customer_changes=changes),
    )
    versions = history_df.select(
        "version_no", "sales_person", "from_batch_no", "to_batch_no", "is_current"
    ).collect()
    assert sorted(versions) == [
        (1, "north", None, 2, False),
        (2, None, 2, 4, False),
        (3, "north", 4, None, True),
    ]
