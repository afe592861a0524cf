"""Parity tests: every job with a reference SQL statement must return the same result as that statement."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_tables_equal, get_physical_plan, run_sql
from tests.shop import PERIOD_CLOSE
from tillhouse.jobs import discover_jobs
from tillhouse.plans.manifest import SALES_MANIFEST, TableLoad
from tillhouse.plans.refresh import refresh
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.lake import Lake
from tillhouse.statements import get_sql_statement

SQL_JOBS = {
    name: job for name, job in discover_jobs().items() if get_sql_statement(job)
}

# Reports that need data missing from the star schema: raw IDs, the category hierarchy, or orders without lines.
NON_GOLD_REPORTS = {
    "category_tree_revenue",
    "lead_times_by_ship_method",
    "open_order_backlog_daily",
    "product_catalog_by_culture",
    "product_category_paths",
    "product_pairs_bought_together",
    "revenue_by_sales_person_as_of",
    "revenue_price_volume_split",
    "revenue_restatement",
}
GOLD_REPORTS = [
    name
    for name, job in SQL_JOBS.items()
    if ".reports." in job.__module__ and name not in NON_GOLD_REPORTS
]

CASES = [
    (name, case)
    for case in ("sample", "awkward_shuffled", "empty")
    for name in SQL_JOBS
]
CASES += [(name, "awkward_gold") for name in (*GOLD_REPORTS, "gold_relationship_audit")]

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


@pytest.fixture(scope="module")
def outcomes(
    request,
    spark,
    shuffling_spark,
    sample_shop,
    awkward_shop,
    empty_shop,
    tmp_path_factory,
):
    """Map selected cases to (plan, result, source_dir) futures. Small jobs mostly wait, so they run concurrently."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    lake = Lake.at(spark, str(tmp_path_factory.mktemp("lake")))
    if any(params["case"] == "awkward_gold" for params in selected):
        full_loads = [TableLoad(entry.source, entry.sink) for entry in SALES_MANIFEST]
        refresh(ExportCatalog(spark, awkward_shop), lake, full_loads, PERIOD_CLOSE)
    settings = {
        "sample": (spark, sample_shop, sample_shop),
        "awkward_shuffled": (shuffling_spark, awkward_shop, awkward_shop),
        "empty": (spark, empty_shop, empty_shop),
        "awkward_gold": (spark, lake.gold.location.path, awkward_shop),
    }

    def run_case(name: str, case: str):
        session, input_dir, source_dir = settings[case]
        timestamp_kwargs = (
            {"at": PERIOD_CLOSE}
            if "at" in inspect.signature(SQL_JOBS[name]).parameters
            else {}
        )
        result = SQL_JOBS[name](session, input_dir, **timestamp_kwargs)
        return get_physical_plan(result), result.toArrow(), source_dir

    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["case"]): pool.submit(run_case, **params)
        for params in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "case"), CASES)
def test_job_matches_reference_sql(outcomes, name, case):
    plan, result, source_dir = outcomes[name, case].result()
    assert_tables_equal(result, run_sql(get_sql_statement(SQL_JOBS[name]), source_dir))
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
