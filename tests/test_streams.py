"""Tests that streaming jobs produce the same final rows regardless of micro-batch boundaries or failures."""

from __future__ import annotations

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal, run_sql
from tillhouse.model import links
from tillhouse.statements import get_sql_statement
from tillhouse.streaming import feeds, headers, lines

STREAMS = [
    headers.stream_bronze_upsert,
    headers.stream_header_change_windows,
    headers.stream_order_progress,
    lines.stream_silver_lines,
    lines.stream_product_revenue,
    lines.stream_line_header_match,
]


class StreamFeeder:
    """Writes a shop dataset to the feed directories in three batches, latest extracts first."""

    def __init__(self, shop: str, folder: Path):
        self.shop = shop
        self.folder = folder / "feeds"
        self.lake = folder / "lake"
        for name in feeds.FEED_SCHEMAS:
            (self.folder / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, batch_index: int) -> None:
        for name in feeds.FEED_SCHEMAS:
            table = pq.read_table(f"{self.shop}/{name}.parquet")
            table = table.sort_by([(table.column_names[-1], "descending")])
            # Deliver header batches in reverse order, so lines arrive both before and after their headers.
            slice_index = (
                2 - batch_index if name == headers.HEADER_FEED else batch_index
            )
            start, end = (
                len(table) * boundary // 3
                for boundary in (slice_index, slice_index + 1)
            )
            pq.write_table(
                table[start:end],
                self.folder / f"{name}.parquet" / f"{batch_index}.parquet",
            )

    def run(self, spark, job):
        if "feed_dir" in inspect.signature(job).parameters:
            return job(spark, self.shop, str(self.lake), str(self.folder))
        return job(spark, str(self.folder), str(self.lake))

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
        (commits_dir,) = self.lake.glob("*/*.checkpoint/commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(awkward_shop, tmp_path):
    return StreamFeeder(awkward_shop, tmp_path)


def test_lines_are_enriched_when_only_some_tables_can_be_broadcast(
    shuffling_spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(links, "fits_broadcast", lambda df: "order_date" in df.columns)
    job = lines.stream_silver_lines
    assert_tables_equal(
        job(shuffling_spark, awkward_shop),
        run_sql(get_sql_statement(job), awkward_shop),
    )


@pytest.mark.parametrize("name", feeds.FEED_SCHEMAS)
def test_declared_feed_schemas_match_exports(spark, sample_shop, name):
    declared_schema = feeds.read_feed(spark, sample_shop, name).schema
    assert declared_schema == spark.read.parquet(f"{sample_shop}/{name}.parquet").schema
