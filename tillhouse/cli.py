"""Command-line interface for loading, refreshing and querying a data lake."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from tillhouse.bronze.ledger import summarize_full_loads, read_load_ledger
from tillhouse.bronze.loads import initial_load
from tillhouse.functions.dates import now
from tillhouse.jobs import discover_jobs
from tillhouse.model import open_sales
from tillhouse.model.measures import MEASURES, summarize
from tillhouse.model.star import StarSnapshot
from tillhouse.operators.periods import PERIOD, Grain
from tillhouse.plans.incremental import refresh_by_extracts, refresh_changes
from tillhouse.plans.manifest import (
    SHOP_MANIFEST,
    Manifest,
    bucketed_by_order,
    manifest_from_json,
)
from tillhouse.plans.publishing import compact, publish, retire, superseded_folders
from tillhouse.plans.refresh import compute_layer_totals, refresh, refresh_from_exports
from tillhouse.plans.releases import list_builds, release, roll_back
from tillhouse.reports.trends import TIME_MEASURES, summarize_by_period
from tillhouse.session import build_session
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.database import Database
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.names import Names
from tillhouse.sources.scratch import own_scratch, create_small_dataframe

MAX_DISPLAY_ROWS = 50


def _resolve_manifest(args: argparse.Namespace) -> Manifest:
    manifest = (
        manifest_from_json(args.manifest.read_text())
        if args.manifest
        else SHOP_MANIFEST
    )
    return (
        bucketed_by_order(manifest, args.buckets)
        if getattr(args, "buckets", None)
        else manifest
    )


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    if not args.source.startswith("jdbc:"):
        return ExportCatalog(spark, args.source)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    partition_keys = {
        entry.source_name: entry.keys for entry in _resolve_manifest(args)
    }
    return Database(
        spark, args.source, options, args.jdbc_schema, partition_keys, args.connections
    )


def _initial_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    manifest = _resolve_manifest(args)
    bronze = Lake.at(spark, args.lake).bronze
    initial_load(_open_source(spark, args), bronze, manifest)
    return summarize_full_loads(bronze, manifest)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source = _open_source(spark, args)
    lake = Lake.at(spark, args.lake)
    manifest = _resolve_manifest(args)
    if not args.changes_only:
        (refresh_from_exports if args.extracts else refresh)(
            source, lake, manifest, args.at, args.resume
        )
    elif args.extracts:
        extracts = source.extracts(
            [entry.source for entry in manifest if entry.is_incremental]
        )
        refresh_by_extracts(source, extracts, lake, manifest, args.at)
    else:
        refresh_changes(source, lake, manifest, args.at)
    if catalog_names := args.publish and Names(spark, args.publish):
        (release if args.audit else publish)(lake, catalog_names)
    if args.retire:
        retire(lake, catalog_names, args.keep_builds)
    return compute_layer_totals(lake, manifest)


def _list_builds(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return list_builds(
        Lake.at(spark, args.lake), args.published and Names(spark, args.published)
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return release(Lake.at(spark, args.lake), Names(spark, args.prefix), args.build)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(roll_back(Lake.at(spark, args.lake), Names(spark, args.prefix)),)],
        "build string",
    )


def _list_loads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_load_ledger(Lake.at(spark, args.lake).bronze, _resolve_manifest(args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return compact(Lake.at(spark, args.lake))


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    catalog_names = args.published and Names(spark, args.published)
    folders = superseded_folders(
        Lake.at(spark, args.lake), catalog_names, args.keep_builds
    )
    return create_small_dataframe(
        spark, [(folder,) for folder in folders], "folder string"
    )


def _query_measures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    filters = {}
    for attribute, condition in args.where:
        filters[attribute] = filters.get(attribute, lit(True)) & expr(
            f"{attribute} {condition}"
        )
    sales = open_sales(spark, args.data)
    if args.grain:
        result_df = summarize_by_period(
            sales,
            args.measures,
            args.by,
            args.grain,
            filters,
            args.first_day,
            args.last_day,
        )
        return result_df.orderBy(*args.by, PERIOD)
    return summarize(sales, args.measures, args.by, filters).orderBy(
        desc(args.measures[0])
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    StarSnapshot(Layer(spark, args.gold)).create_views()
    return spark.sql(args.statement)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    job_options = {"lake_dir": args.lake, "at": args.at}
    supported_options = job_options.keys() & inspect.signature(job).parameters
    return job(
        spark, args.data, **{name: job_options[name] for name in supported_options}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        subparser.set_defaults(action=action)
        return subparser

    initial_load_cmd = add_command(
        "initial-load", _initial_load, "copy every source table whole into Bronze"
    )
    refresh_cmd = add_command(
        "refresh", _refresh, "bring Bronze, Silver and Gold up to date"
    )
    loads_cmd = add_command(
        "loads",
        _list_loads,
        "list each load's watermark, rows and null cells, without reading any row",
    )
    compact_cmd = add_command(
        "compact",
        _compact,
        "fold in all pending upserts, rewriting only the files they touch",
    )
    superseded_cmd = add_command(
        "superseded",
        _list_superseded,
        "list the folders of earlier refreshes that can be retired",
    )
    builds_cmd = add_command(
        "builds",
        _list_builds,
        "list the builds of Gold, and which of them can still be published",
    )
    release_cmd = add_command(
        "release",
        _release,
        "audit a build against Silver, and publish it if nothing differs",
    )
    rollback_cmd = add_command(
        "roll-back", _roll_back, "publish the build before the one that the names show"
    )
    for cmd in (initial_load_cmd, refresh_cmd):
        cmd.add_argument("source", help="a folder of Parquet exports, or a jdbc: URL")
        cmd.add_argument(
            "--jdbc-options",
            type=Path,
            help="a JSON file of JDBC options, such as user and password",
        )
        cmd.add_argument(
            "--jdbc-schema", help="the database schema that holds the tables"
        )
        cmd.add_argument(
            "--connections",
            type=int,
            default=8,
            help="parallel connections per database table",
        )
    for manifest_cmd in (initial_load_cmd, refresh_cmd, loads_cmd):
        manifest_cmd.add_argument(
            "--manifest",
            type=Path,
            help="a JSON file of the tables; by default the shop's nine",
        )
    for lake_cmd in (
        initial_load_cmd,
        refresh_cmd,
        loads_cmd,
        compact_cmd,
        superseded_cmd,
        builds_cmd,
        release_cmd,
        rollback_cmd,
    ):
        lake_cmd.add_argument(
            "lake", help="the folder that holds bronze, silver and gold"
        )
    for prefix_cmd in (release_cmd, rollback_cmd):
        prefix_cmd.add_argument(
            "prefix", help="that of the names <prefix>_silver and <prefix>_gold"
        )
    for retention_cmd in (refresh_cmd, superseded_cmd):
        retention_cmd.add_argument(
            "--keep-builds",
            type=int,
            default=1,
            help="keep so many builds, the current included",
        )
    release_cmd.add_argument(
        "--build", help="one that 'builds' lists; by default the last"
    )
    builds_cmd.add_argument(
        "--published",
        metavar="prefix",
        help="mark the build that the names under this prefix show",
    )
    initial_load_cmd.add_argument(
        "--buckets",
        type=int,
        help="keep headers and lines in so many buckets of the order id",
    )
    superseded_cmd.add_argument(
        "--published",
        metavar="prefix",
        help="keep what the names under this prefix still show",
    )
    refresh_cmd.add_argument(
        "--changes-only",
        action="store_true",
        help="write only the affected rows of Silver and Gold",
    )
    refresh_cmd.add_argument(
        "--extracts",
        action="store_true",
        help="load the changes tables that lie beside the exports",
    )
    refresh_cmd.add_argument(
        "--resume", metavar="run_id", help="finish the stopped run that logged this id"
    )
    refresh_cmd.add_argument(
        "--publish",
        metavar="prefix",
        help="register <prefix>_silver and <prefix>_gold in the catalog",
    )
    refresh_cmd.add_argument(
        "--audit", action="store_true", help="publish only if Gold agrees with Silver"
    )
    refresh_cmd.add_argument(
        "--retire",
        action="store_true",
        help="remove the folders that this run wrote and superseded",
    )

    measures_cmd = add_command(
        "measures", _query_measures, "show measures by attributes, greatest first"
    )
    measures_cmd.add_argument(
        "data", help="a folder of exports, a Bronze layer or a Gold layer"
    )
    measure_names = [*MEASURES, *TIME_MEASURES]
    measures_cmd.add_argument(
        "measures",
        nargs="+",
        choices=measure_names,
        metavar="measure",
        help=", ".join(measure_names),
    )
    measures_cmd.add_argument(
        "--grain",
        choices=get_args(Grain),
        help="a row per period, as the time measures need",
    )
    for bound in ("first", "last"):
        measures_cmd.add_argument(
            f"--{bound}-day",
            type=date.fromisoformat,
            help=f"with --grain, the {bound} order day",
        )
    measures_cmd.add_argument("--by", nargs="+", default=[], metavar="attribute")
    measures_cmd.add_argument(
        "--where",
        nargs=2,
        action="append",
        default=[],
        metavar=("attribute", "condition"),
    )

    sql_cmd = add_command(
        "sql", _run_sql, "run Spark SQL on the fact and dimension tables"
    )
    sql_cmd.add_argument("gold", help="a Gold layer")
    sql_cmd.add_argument("statement")

    run_cmd = add_command("run", _run_job, "run one job")
    run_cmd.add_argument("job", choices=list(discover_jobs()), metavar="job")
    run_cmd.add_argument("data", help="the folder of tables that the job reads")
    run_cmd.add_argument(
        "--lake", help="where the job keeps what it stores; by default nothing is kept"
    )
    for timestamp_cmd in (refresh_cmd, run_cmd):
        timestamp_cmd.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=now(),
            help="the run's instant (now, UTC)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "refresh" and args.extracts and args.source.startswith("jdbc:"):
        parser.error("--extracts needs a folder of exports")
    if args.command == "refresh" and args.audit and not args.publish:
        parser.error("--audit needs --publish")
    if args.command == "measures" and not args.grain:
        if args.first_day or args.last_day or set(args.measures) & set(TIME_MEASURES):
            parser.error("time measures and date ranges need --grain")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    with own_scratch(spark):
        result_df = args.action(spark, args)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)
