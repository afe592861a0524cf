from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_repeat, col, lit, nullif, when

from tests.llm.corpus import assert_rows_equal
from tests.llm.embeddings import embeddings, make_invalid_vector_rows
from tillhouse.llm import jobs
from tillhouse.llm.ball_tree import LEAF_SIZE, NO_CHILD, BallTree
from tillhouse.llm.vector_codes import compress, encode, fit_codebooks


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)


def reference_pq_codes(
    rows: list[tuple], num_subvectors: int, entries: int, num_iterations: int = 2
) -> tuple[list[tuple], np.ndarray]:
    """Run brute-force product quantisation, comparing every subvector with every entry in its codebook."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded_dim = (
        -(-max(len(vector) for _, vector in rows) // num_subvectors) * num_subvectors
    )
    quantised = np.floor(
        256
        * np.array([vector + [0] * (padded_dim - len(vector)) for _, vector in rows])
    ).astype(int)
    codes, errors, codebooks = [], 0, []
    for points in np.split(quantised, num_subvectors, axis=1):
        codebook = points[:entries].copy()
        for _ in range(num_iterations):
            assignments = nearest(points, codebook)
            for cluster in set(assignments):
                codebook[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codes.append(nearest(points, codebook))
        errors += ((points - codebook[codes[-1]]) ** 2).sum(axis=1)
        codebooks.append(codebook)
    encoded_rows = zip(rows, np.transpose(codes).tolist(), errors.tolist())
    return [
        (vec_id, bytes(code), error) for (vec_id, _), code, error in encoded_rows
    ], np.array(codebooks)


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 700),
    st.integers(1, 5),
    st.sampled_from([1, 3, 40, 2**28]),
)
def test_ball_tree_matches_brute_force(seed, num_points, dim, max_abs):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-max_abs, max_abs, (count, dim), endpoint=True)
        for count in (num_points, 12)
    )
    tree, point_indices = BallTree.build(points)
    assignments, (counts, sums) = nearest(points, centroids), BallTree.from_bytes(
        tree.to_bytes()
    ).totals(centroids)
    assert np.array_equal(tree.nearest(centroids)[point_indices], assignments)
    assert np.array_equal(counts, np.bincount(assignments, minlength=12))
    assert np.array_equal(
        sums, [points[assignments == cluster].sum(axis=0) for cluster in range(12)]
    )


def test_every_ball_encloses_its_points_and_caches_their_count_and_sum():
    tree, _ = BallTree.build(np.random.default_rng(0).integers(-30, 30, (3_000, 2)))
    assert (
        tree.counts[0] == 3_000
        and tree.sizes[tree.children[:, 0] == NO_CHILD].max() <= LEAF_SIZE
    )
    for start, size, count, total, radius in zip(
        tree.starts, tree.sizes, tree.counts, tree.sums, tree.radii
    ):
        points = np.repeat(
            tree.points[start : start + size], tree.copies[start : start + size], axis=0
        )
        assert len(points) == count and np.array_equal(points.sum(axis=0), total)
        assert np.linalg.norm(points - total / count, axis=1).max() <= radius + 1e-9


def test_clustered_points_are_assigned_in_bulk_via_few_tree_nodes():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-10_000, 10_000, (20, 4))
    tree, _ = BallTree.build(
        centroids[rng.integers(20, size=5_000)] + rng.integers(-50, 50, (5_000, 4))
    )
    assignments = tree.ownership(centroids)
    assert len(assignments.points) == 0 and len(assignments.balls) <= 40


@pytest.mark.parametrize("partitions", [1, 5])
def test_codes_match_reference_k_means_on_edge_case_rows(spark, partitions):
    rng = np.random.default_rng(1)
    rows = list(enumerate((rng.integers(-4, 4, (400, 8)) / 200).tolist()))
    rows += [(1_000 + i, rows[0][1]) for i in range(200)]
    rows += [
        rows[3],
        (5, [0.5] * 8),
        (None, [-0.0] * 8),
        (-1, [0.25]),
        (-2, []),
        (2**62, [100.0] * 9),
    ]
    df = embeddings(spark, rows + make_invalid_vector_rows(20), partitions)
    codebooks, (expected, expected_entries) = fit_codebooks(
        df, parts=4, entries=16
    ), reference_pq_codes(rows, 4, 16)
    assert np.array_equal(codebooks.entries, expected_entries)
    assert_rows_equal(encode(df, codebooks), expected)
    assert_rows_equal(compress(df, parts=4, entries=16)[1], expected)


def test_codes_stay_aligned_with_rows_when_long_vectors_fill_multiple_blocks(spark):
    rows = [(i, [i / 4] * (2**19 if i else 1)) for i in range(6)]
    vector = array_repeat(col("id") / 4, when(col("id") > 0, 2**19).otherwise(1))
    df = spark.range(6, numPartitions=1).select(
        col("id").alias("vec_id"), vector.alias("embedding")
    )
    _, encoded_df = compress(
        df.withColumn("name", col("vec_id").cast("string")),
        "name",
        parts=2**7,
        entries=2,
    )
    assert_rows_equal(
        encoded_df,
        [
            (vec_id, str(vec_id), *rest)
            for vec_id, *rest in reference_pq_codes(rows, 2**7, 2)[0]
        ],
    )


def test_round_trip_is_exact_with_fewer_vectors_than_codebook_entries(spark):
    rows = [(2, [0.5, -0.25]), (1, [-1.0, 2.0])]
    codebooks = fit_codebooks(embeddings(spark, rows), parts=2)
    encoded_rows = encode(embeddings(spark, rows), codebooks).collect()
    assert_rows_equal(
        [(row.vec_id, codebooks.decode(row.code).tolist()) for row in encoded_rows],
        rows,
    )
    assert codebooks.sha256() == hashlib.sha256(b"-256,128,512,-64").hexdigest()


def test_fit_codebooks_raises_on_distance_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        fit_codebooks(embeddings(spark, [(1, [1e30])]))


def test_job_sums_errors_by_label_with_nulls_as_one_group(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).normal(0, 0.2, (150, 32)).tolist()))
    df = embeddings(spark, rows + make_invalid_vector_rows(32)).withColumn(
        "label", nullif(col("vec_id") % 3, lit(0))
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    encoded_rows, _ = reference_pq_codes(rows, 16, 64)
    error_by_label = [
        sum(error for vec_id, _, error in encoded_rows if vec_id % 3 == label)
        for label in range(3)
    ]
    expected = [
        (vec_id, code.hex(), error, error_by_label[vec_id % 3])
        for vec_id, code, error in encoded_rows
    ]
    assert_rows_equal(
        jobs.vector_codes(spark, str(tmp_path)).drop("codebooks_sha256"), expected
    )
