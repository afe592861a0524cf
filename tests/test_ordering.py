from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.comparing import get_physical_plan, values
from tillhouse.operators.ordering import (
    add_row_numbers,
    rank_descending,
    add_running_totals,
)
from tillhouse.sources.scratch import create_small_dataframe

LARGE_DECIMAL = Decimal("1234567890123456789012345.000001")


@pytest.fixture(scope="module")
def records():
    rng = random.Random(4)
    amounts = [None, Decimal(0), Decimal(0), Decimal(0), Decimal("-2.5"), Decimal(7)]
    return [
        (id_, rng.choice([*amounts, Decimal(id_ % 97)]))
        for id_ in rng.sample(range(2**40), 500)
    ]


@pytest.fixture(scope="module")
def rows(shuffling_spark, records):
    return create_small_dataframe(
        shuffling_spark, records, "id bigint, amount decimal(38,6)"
    ).repartition(7)


def test_rows_are_numbered_in_order_without_gaps(rows, records):
    numbered_df = add_row_numbers(rows, ["id"], "number", start=11)
    assert numbered_df.columns == ["number", "id", "amount"]
    assert values(numbered_df, "number", by="id") == list(range(11, 11 + len(records)))
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_running_totals_are_exact_across_partitions(rows, records):
    totals_df = add_running_totals(
        rows, [desc("id")], {"so_far": col("amount"), "huge": lit(LARGE_DECIMAL)}
    )
    expected = accumulate(amount or 0 for _, amount in sorted(records, reverse=True))
    assert values(totals_df, "so_far", by="id")[::-1] == list(expected)
    assert (
        str(values(totals_df, "huge", by="id")[0])
        == "617283945061728394506172500.000500"
    )
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_ties_share_a_rank_and_nulls_rank_last(rows, records):
    amounts = [amount for _, amount in records]
    greater_counts = {
        a: sum(b is not None and (a is None or b > a) for b in amounts)
        for a in set(amounts)
    }
    assert dict(rank_descending(rows, "amount", "rank").collect()) == {
        a: n + 1 for a, n in greater_counts.items()
    }


def test_row_numbering_handles_empty_input(rows):
    assert add_row_numbers(rows.limit(0), ["id"], "number").isEmpty()
