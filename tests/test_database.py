"""Tests for the JDBC source using Spark's bundled Derby database, which runs in-process with no server or port."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit, sha1, spark_partition_id, when

from tests.comparing import assert_tables_equal, get_physical_plan
from tillhouse.bronze.loads import full_load, incremental_load
from tillhouse.cli import main
from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.plans.manifest import ORDER_HEADERS, LoadType, TableLoad
from tillhouse.sources.catalog import Overlay
from tillhouse.sources.database import Database
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Layer, StoredTable

JDBC_URL = "jdbc:derby:memory:shop"
NEW_YEAR = datetime(2008, 1, 1)


@pytest.fixture(scope="module")
def headers(spark, sample_shop, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    headers = ExportCatalog(spark, sample_shop).read("order_header")
    headers.write.jdbc(f"{JDBC_URL};create=true", "order_header")
    headers.limit(0).write.jdbc(JDBC_URL, "no_orders")
    return headers


@pytest.fixture(scope="module")
def database(spark, headers):
    split_by = dict.fromkeys(["order_header", "no_orders"], "sales_order_id")
    return Database(spark, JDBC_URL, schema="APP", split_by=split_by, connections=3)


def test_partitioned_read_matches_source_table(database, headers):
    df = database.read("order_header")
    assert df.select(spark_partition_id()).distinct().count() == 3
    assert_tables_equal(df, headers)
    assert database.read("no_orders").isEmpty()


@pytest.mark.parametrize("name", ["shop_customer", "order_header"])
def test_jdbc_round_trip_preserves_edge_case_rows(spark, headers, awkward_shop, name):
    df = ExportCatalog(spark, awkward_shop).read(name)
    df.write.jdbc(JDBC_URL, f"awkward_{name}")
    assert_tables_equal(
        Database(spark, JDBC_URL).query(
            f"SELECT * FROM awkward_{name}", split_by=df.columns[0]
        ),
        df,
    )


def test_query_is_executed_by_database(database, headers):
    counts_df = database.query(
        'SELECT "order_status", COUNT(*) AS orders FROM order_header GROUP BY "order_status"'
    )
    assert dict(counts_df.collect()) == dict(
        headers.groupBy("order_status").count().collect()
    )


def test_row_written_during_load_is_deferred_to_next_load(
    spark, headers, tmp_path, monkeypatch
):
    def insert_order(order_id: int, timestamp: datetime) -> None:
        order_df = headers.limit(1).withColumns(
            {
                "sales_order_id": lit(order_id),
                "modified_date": timestamp_ntz_lit(timestamp),
            }
        )
        order_df.write.jdbc(JDBC_URL, "live_orders", "append")

    original_upsert = StoredTable.upsert
    bronze = Layer(spark, str(tmp_path))
    next_day = datetime(2008, 1, 2)
    table_load = TableLoad(
        "live_orders", "live_orders", ("sales_order_id",), LoadType.INCREMENTAL
    )
    insert_order(1, NEW_YEAR)
    with monkeypatch.context() as patch:
        patch.setattr(
            StoredTable,
            "upsert",
            lambda *args, **kwargs: insert_order(2, next_day)
            or original_upsert(*args, **kwargs),
        )
        first_load = incremental_load(Database(spark, JDBC_URL), bronze, table_load)
    second_load = incremental_load(Database(spark, JDBC_URL), bronze, table_load)
    assert [
        load.loaded.select("sales_order_id").collect()
        for load in (first_load, second_load)
    ] == [[(1,)], [(2,)]]


def test_watermark_filter_is_pushed_down_to_database(
    spark, database, headers, tmp_path
):
    after_watermark = col("modified_date") > timestamp_ntz_lit(NEW_YEAR)
    assert "*GreaterThan(modified_date,2008-01-01T00:00)" in get_physical_plan(
        database.read("order_header").where(after_watermark)
    )
    bronze = Layer(spark, str(tmp_path))
    full_load(
        Overlay(order_header=headers.where(~after_watermark)), bronze, ORDER_HEADERS
    )
    assert (
        incremental_load(database, bronze, ORDER_HEADERS).loaded.count()
        == headers.where(after_watermark).count()
    )
    assert_tables_equal(
        bronze.read("order_header"), headers.dropna(subset="modified_date")
    )


def test_incremental_read_is_balanced_across_connections(spark, database, headers):
    watermark = datetime(2008, 6, 1, 0, 0, 0, 1)
    recent_df = database.read_after("APP.order_header", "modified_date", watermark)
    assert_tables_equal(
        recent_df, headers.where(col("modified_date") > timestamp_ntz_lit(watermark))
    )

    timestamp = when(col("id") >= 970, timestamp_ntz_lit(NEW_YEAR)).otherwise(
        timestamp_ntz_lit(datetime(2007, 1, 1))
    )
    spark.range(1_000).withColumn("ModifiedDate", timestamp).write.jdbc(
        JDBC_URL, "ordered_by_time"
    )
    source = Database(
        spark, JDBC_URL, split_by={"ordered_by_time": "id"}, connections=3
    )
    jdbc_df = source.read_after("ordered_by_time", "ModifiedDate", datetime(2007, 6, 1))
    partition_sizes = [
        size for _, size in jdbc_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 30
        and len(partition_sizes) == 3
        and max(partition_sizes) <= 11
    )


def get_partition_sizes(df) -> list[int]:
    return [
        size for _, size in sorted(df.groupBy(spark_partition_id()).count().collect())
    ]


@pytest.mark.parametrize(
    ("kind", "key"),
    [
        ("sparse", "IF(id < 390, id, id * 1000000000000)"),
        (
            "text",
            "concat(element_at(array('o''Neil ', 'Zoë', 'a\\\\', '😀'), INT(id % 4 + 1)), id * id)",
        ),
        ("decimal", "CAST(id * id * id / 1000000000 AS DECIMAL(20, 9))"),
        ("date", "date_add(DATE '1999-01-01', INT(id * id))"),
        (
            "time",
            "TIMESTAMP_NTZ '2008-03-09 02:00' + make_dt_interval(0, 0, 0, id * id / 100)",
        ),
    ],
)
def test_partitions_are_balanced_for_any_key_type_and_distribution(
    spark, headers, kind, key
):
    df = spark.range(400).select("id", expr(key).alias("Key"))
    write_options = (
        {"createTableColumnTypes": "Key VARCHAR(40)"} if kind == "text" else {}
    )
    df.write.options(**write_options).jdbc(JDBC_URL, f"keyed_by_{kind}")
    jdbc_df = Database(
        spark, JDBC_URL, split_by={f"keyed_by_{kind}": "Key"}, connections=4
    ).read(f"keyed_by_{kind}")
    assert get_partition_sizes(jdbc_df) == [100] * 4
    assert_tables_equal(jdbc_df, df)


def test_rows_with_null_duplicate_or_late_keys_are_read_exactly_once(spark, headers):
    df = spark.range(90).select(
        "id", expr("CASE WHEN id >= 70 THEN id WHEN id >= 10 THEN 7 END").alias("key")
    )
    df.write.jdbc(JDBC_URL, "crowded")
    jdbc_df = Database(
        spark, JDBC_URL, split_by={"crowded": "key"}, connections=8
    ).read("crowded")
    assert get_partition_sizes(jdbc_df) == [70, 10, 10]
    late_df = spark.range(2).select("id", expr("id * 2000 - 1000").alias("key"))
    late_df.write.jdbc(JDBC_URL, "crowded", "append")
    assert_tables_equal(jdbc_df, df.union(late_df))


def test_skewed_leading_key_column_is_split_by_next_column(spark, headers):
    owner_expr = "IF(id BETWEEN 50 AND 349, 50, id) AS owner"
    shelf_expr = "id % 2 AS shelf"
    df = spark.range(400).selectExpr(owner_expr, shelf_expr, "-id AS item")
    df.write.jdbc(JDBC_URL, "bridge")
    jdbc_df = Database(
        spark, JDBC_URL, split_by={"bridge": df.columns}, connections=4
    ).read("bridge")
    assert get_partition_sizes(jdbc_df) == [100] * 4
    late_df = spark.sql(
        "VALUES (NULL, 0, 0), (50, NULL, 0), (50, 1, NULL), (60, NULL, 0), (999, 0, NULL), (999, 0, 0)"
    )
    late_df.toDF(*df.columns).write.jdbc(JDBC_URL, "bridge_later")
    union_query = "SELECT * FROM bridge UNION ALL SELECT * FROM bridge_later"
    assert_tables_equal(
        Database(spark, JDBC_URL, connections=4).query(union_query, df.columns),
        df.union(late_df),
    )


def test_cli_loads_table_with_string_key(spark, headers, tmp_path):
    codes_df = spark.range(30).select(sha1(col("id").cast("string")).alias("code"))
    codes_df.write.option("createTableColumnTypes", "code VARCHAR(40)").jdbc(
        JDBC_URL, "codes"
    )
    (manifest_path := tmp_path / "tables.json").write_text(
        json.dumps([{"source": "codes", "keys": ["code"]}])
    )
    main(
        [
            "initial-load",
            JDBC_URL,
            str(tmp_path),
            "--manifest",
            str(manifest_path),
            "--connections",
            "3",
        ]
    )
    bronze_df = Layer(spark, str(tmp_path / "bronze")).read("codes")
    assert [
        size for _, size in bronze_df.groupBy("_metadata.file_name").count().collect()
    ] == [10] * 3
