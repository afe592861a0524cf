"""Tests for verifying large groups of similar shingle sets, such as pages generated from one template."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import assert_rows_equal
from tillhouse.llm import verification
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.templates import split_large_groups
from tillhouse.llm.verification import Verifier
from tillhouse.sources.scratch import materialize, create_small_dataframe


def pages(
    num_pages: int,
    num_values: int,
    num_slots: int = 8,
    template_shingles: range = range(156),
) -> list[frozenset[int]]:
    """Generate sets containing ``template_shingles`` plus five shingles for each slot's random value."""
    rng = random.Random(f"{num_values} {template_shingles}")
    shingle_sets = []
    for _ in range(num_pages):
        slot_values = [
            slot * num_values + rng.randrange(num_values) for slot in range(num_slots)
        ]
        shingle_sets.append(
            frozenset(
                [
                    *template_shingles,
                    *(
                        -1 - 5 * value - shingle
                        for value in slot_values
                        for shingle in range(5)
                    ),
                ]
            )
        )
    return shingle_sets


def drop_random_elements(
    sets: list[frozenset[int]], max_dropped: int
) -> list[frozenset[int]]:
    rng = random.Random(max_dropped)
    return [
        shingles.difference(rng.sample(sorted(shingles), rng.randint(0, max_dropped)))
        for shingles in sets
    ]


def make_nodes_df(spark, sets: list[frozenset[int]]):
    ship_library(spark)
    rows = [
        (
            node,
            len(shingles),
            len(shingles),
            np.array(sorted(shingles), np.int64).tobytes(),
        )
        for node, shingles in enumerate(sets)
    ]
    return materialize(
        create_small_dataframe(
            spark,
            rows,
            "node bigint, n_shingles bigint, shared bigint, shingles binary",
        )
    )


def compute_edges(
    spark, sets: list[frozenset[int]], every_link: bool
) -> list[tuple[int, int]]:
    """Return the verified edges for a single candidate neighbourhood containing all the sets."""
    nodes_df = make_nodes_df(spark, sets)
    members_df = nodes_df.where("node > 0").select(
        lit(0).cast("bigint").alias("centre"), "node"
    )
    return (
        Verifier(
            nodes_df.select("node", "shingles"),
            nodes_df.drop("shingles"),
            75,
            every_link,
        )
        .links(members_df)
        .collect()
    )


def brute_force_edges(
    sets: list[frozenset[int]], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (high, low)
        for (low, left), (high, right) in pairs
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def find_component_roots(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    while unmerged_edges := [
        (high, low) for high, low in edges if roots[high] != roots[low]
    ]:
        for high, low in unmerged_edges:
            roots[high] = roots[low] = min(roots[high], roots[low])
    return roots


@pytest.mark.parametrize("percent, first_block", [(75, 0), (85, 0), (75, 1)])
def test_split_large_groups_preserves_similar_pairs_with_or_without_template(
    shuffling_spark, percent, first_block
):
    sets = [
        *drop_random_elements(pages(120, 6), 12),
        *drop_random_elements([frozenset(range(156))] * 30, 40),
        frozenset(range(156)),
    ]
    group_columns = {
        "group": lit(7),
        "blocks": lit(4),
        "block": first_block + col("node") % 3,
    }
    large_group_df = make_nodes_df(shuffling_spark, sets).withColumns(
        {name: value.cast("bigint") for name, value in group_columns.items()}
    )
    groups_by_node = defaultdict(set)
    for row in split_large_groups(
        large_group_df.withColumn("unsettled", col("node") % 2 == 1), percent
    ).collect():
        groups_by_node[row.node].add(row.group)
        groups_by_node[row.centre].add(row.group)
    expected_edges = [
        (high, low)
        for high, low in brute_force_edges(sets, percent)
        if high % 2 or low % 2
    ]
    assert expected_edges and all(
        groups_by_node[high] & groups_by_node[low] for high, low in expected_edges
    )


@pytest.mark.parametrize("every_link", [False, True])
def test_verifier_matches_brute_force_on_mixed_templates(
    spark, monkeypatch, every_link
):
    monkeypatch.setattr(verification, "BLOCK_NODES", 4)
    near_duplicates = drop_random_elements([frozenset(range(70, 270))] * 25, 2)
    sets = [*pages(300, 40), *near_duplicates, *pages(60, 2, 20, range(1_000, 1_020))]
    actual = compute_edges(spark, sets, every_link)
    expected = brute_force_edges(sets)
    assert find_component_roots(len(sets), actual) == find_component_roots(
        len(sets), expected
    )
    if every_link:
        assert_rows_equal(set(actual), expected)


@pytest.mark.parametrize("values", [30, 300])
def test_verified_row_count_scales_linearly_with_template_pages(
    spark, monkeypatch, values
):
    row_counts = []
    original_verified = Verifier._verified

    def count_and_verify(self, tiles):
        row_counts[-1] += tiles.count()
        return original_verified(self, tiles)

    monkeypatch.setattr(Verifier, "_verified", count_and_verify)
    for num_pages in (3_000, 6_000):
        row_counts.append(0)
        compute_edges(spark, pages(num_pages, values), every_link=False)
    assert row_counts[0] < 10 * 3_000 and row_counts[1] < 2.1 * row_counts[0]
