"""The NumPy kernels against brute force, on inputs full of ties."""

from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.kernels import matching
from reelrank.kernels.matching import Vectors
from tests import brute_force
from tests.support import assert_rows_equal

seeds = st.integers(0, 2**32 - 1)
property_test_settings = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)
patch_small_tile_sizes = mock.patch.multiple(
    matching, CONE_SIZE=4, MIN_SEEDS=2, PATCH_SIZE=3, TILE_WIDTH=3, STRIPE_WIDTH=8
)


def _make_random_vectors(random, n, is_cosine):
    raw = random.integers(-2, 3, (n, 3)) + random.choice(
        [0, 0, 1e-8, 0.3], (n, 1)
    ) * random.normal(size=(n, 3))
    raw[~raw.any(axis=1)] = float(is_cosine)
    return Vectors.of(np.arange(n), raw, is_cosine), dict(enumerate(raw))


@pytest.mark.parametrize("match", [matching.best_matches, matching.best_matches_above])
@property_test_settings
@given(
    seeds,
    st.integers(1, 70),
    st.integers(1, 6),
    st.booleans(),
    st.sampled_from([-np.inf, 0.61]),
)
def test_best_matches_are_exact(match, seed, n_targets, k, is_cosine, floor):
    random = np.random.default_rng(seed)
    (queries, by_query), (targets, by_target) = _make_random_vectors(
        random, 17, is_cosine
    ), _make_random_vectors(random, n_targets, is_cosine)
    banned = [
        np.flatnonzero(random.random(n_targets) < random.choice([0, 0.3, 1]))
        for _ in by_query
    ]

    with patch_small_tile_sizes:
        groups = list(match(queries, targets, k, np.full(17, floor), banned, 6))

    found = [
        (
            int(members[row]),
            int(np.sum(rows[:at] == row)) + 1,
            int(columns[at]),
            float(scores[at]),
        )
        for members, (rows, columns, scores) in groups
        for at, row in enumerate(rows)
    ]
    excluded = [
        (query, int(target)) for query, ban in enumerate(banned) for target in ban
    ]
    assert_rows_equal(
        found, brute_force.search(by_query, by_target, k, is_cosine, floor, excluded)
    )


@property_test_settings
@given(seeds, st.sampled_from([1e-200, 3.0, 1e200]))
def test_cosine_pairs_are_complete_symmetric_and_blind_to_scale(seed, scale):
    vectors, by_id = _make_random_vectors(np.random.default_rng(seed), 30, True)
    scaled = Vectors.of(vectors.ids, np.array(list(by_id.values())) * scale, True)

    with patch_small_tile_sizes:
        pairs = {
            (a, b): sim
            for found in matching.find_matches_above_threshold(scaled, scaled, 0.61)
            for a, b, sim in zip(*found)
        }

    assert pairs.keys() == {
        (row[0], row[2]) for row in brute_force.search(by_id, by_id, None, True, 0.61)
    }
    assert all(sim == pairs[b, a] <= 1 for (a, b), sim in pairs.items())


def test_a_narrow_cone_of_queries_skips_most_targets():
    random = np.random.default_rng(1)
    queries = Vectors.of(np.arange(200), 3 + random.normal(0, 0.2, (200, 10)), False)
    targets = Vectors.of(np.arange(20_000), random.normal(size=(20_000, 10)), False)

    with mock.patch.object(matching, "_beats", wraps=matching._beats) as beats:
        list(
            matching.best_matches(queries, targets, 20, np.full(200, -np.inf), None, 6)
        )

    assert sum(len(call.args[1]) for call in beats.call_args_list) < 2_000


def test_high_floors_spare_most_cosines_even_among_evenly_spread_vectors():
    random = np.random.default_rng(2)
    queries, targets = (
        Vectors.of(np.arange(n), random.normal(size=(n, 10)), True)
        for n in (500, 32_768)
    )

    with mock.patch.object(matching, "_beats", wraps=matching._beats) as beats:
        list(
            matching.best_matches_above(
                queries, targets, 100, np.full(500, 0.9), None, 6
            )
        )

    assert (
        sum(len(call.args[1]) * len(call.args[2]) for call in beats.call_args_list)
        < 500 * 32_768 / 3
    )
