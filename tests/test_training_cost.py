"""Tests that training shuffle size does not grow with block count, nor driver traffic with step count."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array, rand

from reelrank import runtime
from reelrank.kernels import ridge
from reelrank.operators import biases, sparse
from tests.support import assert_rows_equal, collect_sorted_rows
from tests.traffic import measured


def _compute_weighted_sums(vectors, weights, sizes):
    return np.add.reduceat((vectors * weights).T, np.cumsum(sizes) - sizes)


@pytest.fixture
def vectors(spark):
    return runtime.materialize(
        spark.range(2_000).withColumn("features", array(*map(rand, range(10))))
    )


def _measure_step_traffic(spark, vectors):
    """Sum all vectors for each of 40 matrix rows, verify the sums, and return the traffic metrics."""
    entries_df = spark.range(80_000).selectExpr("id % 40", "id div 40", "1d")
    with sparse.SparseMatrix(entries_df) as matrix, sparse.iterating(
        vectors, 10, 2_000
    ) as initial_vectors:
        sums_df = matrix.shuffled_sums(
            initial_vectors, _compute_weighted_sums, lambda row_sums: row_sums
        )
        with measured(spark) as metrics:
            actual = collect_sorted_rows(sums_df)
    expected_sum = np.sum(
        [features for _, features in collect_sorted_rows(vectors)], axis=0
    ).tolist()
    assert_rows_equal(actual, [(row_id, False, expected_sum) for row_id in range(40)])
    return metrics


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(sparse, "MAX_BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(sparse, "BLOCK_ENTRIES", 8_000)


def test_vectors_are_shuffled_once_per_block_group_not_per_block(
    spark, vectors, small_blocks
):
    assert 0 < _measure_step_traffic(spark, vectors).shuffled_bytes < 5 * 2_000 * 80


def test_vectors_are_routed_individually_above_block_group_limit(
    spark, vectors, small_blocks, monkeypatch
):
    monkeypatch.setattr(sparse, "LANE_VECTORS", 1_000)
    assert _measure_step_traffic(spark, vectors).shuffled_rows >= 2_000


def test_normal_equations_are_built_in_cache_sized_chunks():
    sizes = np.repeat([1, 7, 1_000], 500)
    rng = np.random.default_rng(0)
    vectors = rng.random((sizes.sum(), 4))
    weights = rng.random(sizes.sum())

    tracemalloc.start()
    equations = ridge.normal_equations(vectors.T, weights, weights, sizes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < weights.nbytes / 4
    for actual, indices in zip(
        equations, np.split(np.arange(len(weights)), np.cumsum(sizes))
    ):
        weighted = vectors[indices].T * weights[indices]
        assert np.allclose(
            actual,
            np.append(
                (weighted @ vectors[indices])[np.triu_indices(4)], weighted.sum(axis=1)
            ),
        )


def test_driver_collection_limit_applies_across_all_steps(spark, monkeypatch):
    ratings_df = spark.range(30).selectExpr(
        "id % 6 AS user_id", "id % 5 AS item_id", "double(1 + id % 4) AS rating"
    )
    expected = collect_sorted_rows(biases.fit_biases(ratings_df, iterations=2))
    monkeypatch.setattr(sparse, "MAX_BROADCAST_NUMBERS", 30)

    with mock.patch.object(
        sparse.SparseMatrix, "_step_by_broadcast", side_effect=AssertionError
    ):
        assert_rows_equal(biases.fit_biases(ratings_df, iterations=2), expected)


def test_vectors_within_per_core_memory_limit_are_not_shuffled_or_collected(
    spark, vectors, small_blocks
):
    entries_df = spark.range(80_000).selectExpr("id % 40", "id div 40", "1d")
    expected_sum = np.sum(
        [features for _, features in collect_sorted_rows(vectors)], axis=0
    ).tolist()

    with sparse.SparseMatrix(entries_df) as matrix, sparse.iterating(
        vectors, 10, 2_000
    ) as initial_vectors:
        with measured(spark) as metrics:
            sums = matrix.step(
                initial_vectors, _compute_weighted_sums, lambda row_sums: row_sums
            )
        assert_rows_equal(sums.rows(), [(row_id, expected_sum) for row_id in range(40)])

    assert metrics.shuffled_bytes < 2_000 and metrics.collected_bytes < 2_000 * 80
