"""Tests for Spark vector search: both exact indexes against brute force, and approximate search recall."""

import itertools

import numpy as np
import pytest

from reelrank.operators.ranking import explode_with_rank
from reelrank.operators.search import Ask, BroadcastIndex, CellIndex, exact_index
from reelrank.operators.search.approximate import approximate_top
from reelrank.plans import offline
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    write_inputs,
)

VECTORS_SCHEMA = "id bigint, features array<double>"


def _vectors_to_rows(vectors):
    return [(vector_id, list(vector)) for vector_id, vector in vectors.items()]


def _collect_ranked_matches(top_k_df):
    return explode_with_rank(top_k_df, match_id="match_ids", score="scores")


@pytest.fixture(scope="module")
def targets():
    """Return random target vectors keyed by ID, a third of which are identical."""
    vectors = np.random.default_rng(3).normal(size=(150, 4))
    vectors[::3] = [2, 1, 0, 1]
    return {2**40 - 7 * i: vector for i, vector in enumerate(vectors)}


def _build_small_cell_index(spark, targets, is_cosine):
    return CellIndex(
        create_df(spark, VECTORS_SCHEMA, _vectors_to_rows(targets)),
        is_cosine,
        len(targets),
        12,
        piece_rows=20,
        shard_rows=25,
    )


def test_exact_index_broadcasts_only_within_size_limit(spark, targets):
    targets_df = create_df(spark, VECTORS_SCHEMA, _vectors_to_rows(targets))
    assert isinstance(
        exact_index(targets_df, 4, max_broadcast_numbers=600), BroadcastIndex
    )
    assert isinstance(exact_index(targets_df, 4, max_broadcast_numbers=599), CellIndex)
    assert isinstance(
        exact_index(targets_df, 4, only_for=Ask(5), max_broadcast_numbers=4 * 106),
        BroadcastIndex,
    )


def test_cell_index_returns_top_dot_products_with_exclusions(spark, targets):
    queries = dict(enumerate(np.random.default_rng(4).normal(size=(60, 4)))) | {
        60: np.zeros(4)
    }
    ids = list(targets)
    excluded = (
        [(0, key) for key in ids]
        + [(1, key) for key in ids[2:]]
        + [(2, ids[0])] * 3
        + [(3, -1), (None, None)]
    )
    request = Ask(7, excluded=create_df(spark, "id bigint, match_id bigint", excluded))

    top_k_df = _build_small_cell_index(spark, targets, False).top(
        create_df(spark, VECTORS_SCHEMA, _vectors_to_rows(queries)), request
    )

    assert_rows_equal(
        _collect_ranked_matches(top_k_df),
        brute_force.search(queries, targets, 7, excluded=excluded),
    )


@pytest.mark.parametrize("cell_rows", [None, 12, 1000])
def test_each_unordered_pair_is_returned_once(spark, targets, cell_rows):
    targets_df = create_df(spark, VECTORS_SCHEMA, _vectors_to_rows(targets))
    index = (
        CellIndex(targets_df, True, len(targets), cell_rows)
        if cell_rows
        else BroadcastIndex(targets_df, True)
    )

    actual_pairs = [
        tuple(sorted(row[:2])) for row in collect_sorted_rows(index.pairs_above(-1))
    ]

    assert sorted(actual_pairs) == list(itertools.combinations(sorted(targets), 2))


@pytest.fixture(scope="module")
def large_model(tmp_path_factory):
    """Write a model with enough movies to span many index cells. Each vector's ID is its row index."""
    rng = np.random.default_rng(5)
    user_factors = rng.normal(0.5, 1, (400, 10))
    item_factors = rng.normal(size=(2500, 10))
    user_factors[0] = 0
    model_dir = write_inputs(
        tmp_path_factory.mktemp("model"),
        user_factors=[*enumerate(user_factors.tolist()), (-1, [np.nan] * 10)],
        item_factors=[*enumerate(item_factors.tolist()), (-1, [1.0])],
    )
    return model_dir, user_factors, item_factors


def _assert_top_k_recall(rows, true_scores, k):
    query_ids, ranks, match_ids, scores = map(np.array, zip(*sorted(rows)))
    assert ranks.tolist() == list(range(1, k + 1)) * len(true_scores)
    assert len(set(zip(query_ids, match_ids))) == len(rows)
    assert np.allclose(scores, true_scores[query_ids, match_ids])
    assert np.all(np.diff(scores.reshape(-1, k)) < 1e-6)
    assert np.mean(scores >= np.sort(true_scores)[query_ids, -k] - 1e-6) >= 0.93


def _compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        np.eye(len(vectors), dtype=bool), -np.inf, unit_vectors @ unit_vectors.T
    )


def test_approximate_user_top_n_returns_full_lists_with_high_recall(spark, large_model):
    model_dir, user_factors, item_factors = large_model
    _assert_top_k_recall(
        collect_sorted_rows(offline.approx_user_top_n(spark, model_dir)),
        user_factors @ item_factors.T,
        20,
    )


def test_approximate_search_breaks_ties_by_lowest_id(spark, targets):
    targets_df = create_df(spark, VECTORS_SCHEMA, _vectors_to_rows(targets))
    duplicates = {
        vector_id: vector
        for vector_id, vector in targets.items()
        if list(vector) == [2, 1, 0, 1]
    }

    top_k_df = approximate_top(
        targets_df, targets_df, Ask(5, skip_self=True), is_cosine=True, recall=0.9
    )

    expected = brute_force.search(
        duplicates, targets, 5, True, excluded=zip(targets, targets)
    )
    assert_rows_equal(
        [
            row
            for row in collect_sorted_rows(_collect_ranked_matches(top_k_df))
            if row[0] in duplicates
        ],
        expected,
    )
