from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.shop import SMALL_SHOP, make_rows, write_shop
from tillhouse.cli import main
from tillhouse.sources.lake import Lake


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run(*args):
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        main([*map(str, args), "--output", str(output_path)])
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run


def test_load_refresh_and_query(answer, tmp_path):
    columns = "sales_order_detail_id sales_order_id line_total modified_date batch_no"
    changes = make_rows(columns, (3, 2, 70, "2008-07-02", 1))
    shop = write_shop(tmp_path / "shop", **SMALL_SHOP, order_detail_changes=changes)
    lake = tmp_path / "lake"
    assert len(answer("initial-load", shop, lake)) == 9
    assert ("fact_sales", 5, 425) in answer(
        "refresh", shop, lake, "--extracts", "--at", "2008-07-03", "--publish", "cli"
    )

    year_filter = ["--where", "order_year", "> 2007", "--where", "order_year", "< 2009"]
    assert answer(
        "measures", lake / "gold", "revenue", "--by", "gender", *year_filter
    ) == [("Male", 290), ("Female", 70)]
    assert answer(
        "sql", lake / "gold", "SELECT DISTINCT day(gold_processed_date) FROM fact_sales"
    ) == [(3,)]
    assert answer(
        "sql", lake / "gold", "SELECT count(*) FROM cli_silver.silver_obt"
    ) == [(5,)]
    by_year = answer(
        "measures",
        lake / "gold",
        "orders_count",
        "previous_year_revenue",
        "--grain",
        "year",
    )
    assert [(start.year, *measures) for start, *measures in by_year] == [
        (2008, 2, None),
        (2009, 1, 360),
    ]
    assert answer("run", "silver_key_null_counts", lake / "bronze") == [
        (5, 0, 0, 2, 1, 0, 1)
    ]


def test_incremental_refresh_from_bucketed_bronze(answer, small_shop, tmp_path):
    columns = "sales_order_detail_id sales_order_id line_total modified_date batch_no"
    changes = make_rows(columns, (3, 2, 70, "2008-07-02", 5))
    shop = write_shop(tmp_path / "shop", **SMALL_SHOP, order_detail_changes=changes)
    lake = tmp_path / "lake"
    answer("initial-load", small_shop, lake, "--buckets", 2)
    assert ("fact_sales", 5, 405) in answer(
        "refresh", small_shop, lake, "--changes-only"
    )
    assert ("fact_sales", 5, 425) in answer(
        "refresh", shop, lake, "--changes-only", "--extracts", "--publish", "fresh"
    )
    query = "SELECT sales_order_detail_id, refreshed_in FROM fresh_gold.fact_sales WHERE refreshed_in IS NOT NULL"
    assert answer("sql", lake / "gold", query) == [(3, 5)]
    assert sorted(
        row_count
        for name, _, _, row_count, *_ in answer("loads", lake)
        if name == "order_detail"
    ) == [1, 5]


def test_compact_command_merges_pending_upserts(spark, answer, tmp_path):
    table = Lake.at(spark, str(tmp_path)).bronze.table("numbers")
    table.replace(spark.range(40_000, numPartitions=4))
    table.upsert(spark.range(39_999, 40_001, numPartitions=1), ["id"])
    assert answer("compact", tmp_path) == [("bronze", "numbers", 10_001, 3)]
    assert (
        answer("compact", tmp_path) == [] and len(answer("superseded", tmp_path)) == 2
    )


def test_jobs_command_lists_job_descriptions(capsys):
    main(["jobs"])
    assert "kpi_card_revenue: One row over all sales" in capsys.readouterr().out
