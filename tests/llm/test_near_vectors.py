from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import assert_rows_equal
from tests.llm.embeddings import embeddings, make_invalid_vector_rows
from tillhouse.llm.collisions import LshPartitioning, CollisionFilter
from tillhouse.llm.near_vectors import group_near_vectors

EMBEDDING_DIM = 24


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    labels = np.array(ids)
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = new_labels
    nodes = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), labels.tolist())
    return [
        (vec_id, degree, component, vec_id == component)
        for vec_id, degree, component in nodes
    ]


@pytest.mark.parametrize("needed", [1, 4, 7, 9])
def test_collision_counts_match_pairwise_reference(needed):
    rng = np.random.default_rng(needed)
    queries = rng.integers(0, 8, (50, 9)) / 2
    candidates = rng.integers(0, 8, (131, 9)) / 2
    mask = np.unpackbits(
        CollisionFilter(9, 1.5, needed).passing(queries, candidates), 1, 131, "little"
    )
    assert np.array_equal(
        mask, (np.abs(queries[:, None] - candidates) <= 1.5).sum(axis=2) >= needed
    )


def test_collision_filter_keeps_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(0)
    collision_filter = CollisionFilter.calibrated(0.9, 32, 0.01)
    vectors = l2_normalize(rng.normal(size=(3_000, 64)))
    directions = rng.normal(size=(64, 32))
    mask = collision_filter.passing(
        vectors @ directions, rotate_vectors(vectors, 0.9, rng) @ directions
    )
    mask = np.unpackbits(mask, 1, 3_000, "little")
    assert mask.diagonal().mean() >= 0.99 and mask.mean() < 0.002


def test_lsh_bucket_count_scales_with_table_size_and_meets_recall_target():
    plans = [
        LshPartitioning.calibrated(0.9, num_vectors, 4096, 0.001)
        for num_vectors in (10**3, 10**6, 10**9)
    ]
    assert (
        plans[0] == (0, 1)
        and 0 < plans[1].signs < plans[2].signs
        and plans[2].deals < 150
    )
    assert all(
        (1 - (1 - math.acos(0.9) / math.pi) ** num_bits) ** num_tables <= 0.001
        for num_bits, num_tables in plans
    )


@pytest.mark.parametrize("tile_rows", [4096, 200, 24])
def test_degrees_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(250, EMBEDDING_DIM)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    cluster = rotate_vectors(np.tile(base_vectors[1], (150, 1)), 0.96, rng)
    duplicates = np.tile(base_vectors[2], (200, 1))
    near_threshold = [
        rotate_vectors(base_vectors[10:40], cosine, rng) for cosine in (0.8999, 0.9001)
    ]
    vectors = np.concatenate(
        [
            base_vectors,
            chain[1:],
            cluster,
            duplicates,
            *near_threshold,
            7 * base_vectors[3:6],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    actual = group_near_vectors(
        embeddings(spark, zip(ids, vectors.tolist())),
        recall=1 - 1e-5,
        tile_rows=tile_rows,
    )
    assert_rows_equal(actual, brute_force_components(ids, vectors))


def test_meets_recall_target_at_threshold_with_many_buckets(spark):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(1_500, 64)))
    df = embeddings(
        spark,
        enumerate(
            np.concatenate([vectors, rotate_vectors(vectors, 0.900001, rng)]).tolist()
        ),
    )
    assert (
        group_near_vectors(df, recall=0.95, tile_rows=100).where("NOT kept").count()
        >= 0.95 * 1_500
    )


def test_returns_one_row_per_edge_case_input(spark):
    isolated_rows = [
        *make_invalid_vector_rows(2),
        (1, [0.0, 0.0]),
        (2, [0.0, -0.0]),
        (3, []),
    ]
    collinear_rows = [
        (4, [1e200, 0.0]),
        (5, [1e-200]),
        (6, [2.0, 0.0, 0.0]),
        (6, [2.0, 0.0, 0.0]),
    ]
    other_rows = [
        (6, [0.0, 1.0]),
        (7, [0.0, 3.0]),
        (8, [0.0, -3.0]),
        (None, [1.0, 0.0]),
    ]
    assert_rows_equal(
        group_near_vectors(
            embeddings(spark, [*isolated_rows, *collinear_rows, *other_rows])
        ),
        [
            *((vec_id, 0, vec_id, True) for vec_id, _ in isolated_rows),
            *((vec_id, 3, 4, vec_id == 4) for vec_id, _ in collinear_rows),
            *[
                (6, 1, 4, False),
                (7, 1, 4, False),
                (8, 0, 8, True),
                (None, 0, None, True),
            ],
        ],
    )
