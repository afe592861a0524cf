"""Check connected components, ancestry and frequent pairs against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tillhouse.operators import baskets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.hierarchy import resolve_ancestry
from tillhouse.sources.scratch import create_small_dataframe


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: label for node, label in labels.items() if label != node}


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(1000, 1300), 300))]
    edges += [(2**40, leaf) for leaf in range(2000, 2100)] + [
        (5000, 5000),
        (6001, 6000),
        (6000, 6001),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)]
    components_df = find_connected_components(
        create_small_dataframe(
            spark, [*edges, (None, 3), (None, None)], "a bigint, b bigint"
        )
    )
    assert dict(components_df.collect()) == reference_connected_components(edges)


def test_ancestry_handles_deep_hierarchies_missing_parents_and_cycles(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 150)}}
    parents |= {
        200: 999,
        201: 200,
        300: 300,
        400: 404,
        **{node: node - 1 for node in range(401, 412)},
    }
    nodes_df = create_small_dataframe(
        spark,
        [(*edge, None) for edge in parents.items()],
        "id int, up int, name string",
    )

    def walk_ancestors(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return path, "rooted" if node is None else "loop" if node in path else "broken"

    ancestry_rows = resolve_ancestry(nodes_df, "id", "up", "name").collect()
    actual = {
        row.id: ([ancestor.id for ancestor in row.path], row.outcome)
        for row in ancestry_rows
    }
    assert actual == {node: walk_ancestors(node) for node in parents}


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets_and_small_blocks(
    shuffling_spark, monkeypatch, min_baskets
):
    monkeypatch.setattr(baskets, "ITEMS_PER_BLOCK", 8)
    rng = random.Random(3)
    items_by_basket = {
        basket: {0, *rng.sample(range(90), rng.randrange(5))} for basket in range(150)
    }
    items_by_basket |= {
        900 + n: set(rng.sample(range(90), size))
        for n, size in enumerate([90, 70, 70, 40])
    }
    rows = [
        (basket, item) for basket, items in items_by_basket.items() for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair
        for items in items_by_basket.values()
        for pair in combinations(sorted(items), 2)
    )

    pairs_df = baskets.find_frequent_pairs(
        create_small_dataframe(shuffling_spark, rows, "basket int, item int"),
        min_baskets,
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert sorted(pairs_df.collect()) == sorted(expected)
