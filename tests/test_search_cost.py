"""Tests that ranking movies above the broadcast limit shuffles each query once, not once per candidate cell."""

import numpy as np
import pytest

from reelrank.model import FactorModel
from reelrank.operators import recommend, search
from tests import brute_force
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tests.traffic import measured

USER_VECTORS = dict(enumerate(np.random.default_rng(0).normal(size=(200, 4)))) | {
    200: np.zeros(4)
}
# Every third movie has the same vector, to exercise tie-breaking by lowest ID.
MOVIE_VECTORS = {
    2**40 - i: np.random.default_rng(i if i % 3 else 0).normal(size=4)
    for i in range(90)
}


@pytest.fixture
def model(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(search, "EXACT_CELL_ROWS", 10)
    users, items = (
        [(key, list(vector)) for key, vector in vectors.items()]
        for vectors in (USER_VECTORS, MOVIE_VECTORS)
    )
    return FactorModel(
        create_df(spark, "user_factors", users),
        create_df(spark, "item_factors", items),
        4,
    )


def test_shuffles_each_user_once_without_shuffling_recommendations(spark, model):
    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            recommend.explode_recommendations(recommend.recommend_movies(model, 5))
        )

    assert_rows_equal(actual, brute_force.search(USER_VECTORS, MOVIE_VECTORS, 5))
    assert 0 < metrics.shuffled_rows < 2 * len(USER_VECTORS)


def test_excludes_rated_movies(spark, model):
    ids = list(MOVIE_VECTORS)
    rated_pairs = (
        [(0, key) for key in ids]
        + [(1, key) for key in ids[2:]]
        + [(2, ids[0])] * 3
        + [(3, -1), (None, None)]
    )

    recommendations_df = recommend.recommend_movies(
        model, 5, create_df(spark, "user_id bigint, item_id bigint", rated_pairs)
    )

    assert_rows_equal(
        recommend.explode_recommendations(recommendations_df),
        brute_force.search(USER_VECTORS, MOVIE_VECTORS, 5, excluded=rated_pairs),
    )


def test_empty_user_input_returns_no_recommendations(model):
    assert (
        collect_sorted_rows(
            recommend.MovieRanker(model.items, model.rank).best(model.users.limit(0), 5)
        )
        == []
    )


@pytest.mark.parametrize(
    "max_numbers, kind", [(360, search.SharedIndex), (359, search.CellIndex)]
)
def test_uses_cell_index_only_above_shared_index_limit(
    model, monkeypatch, max_numbers, kind
):
    monkeypatch.setattr(search, "MAX_SHARED_NUMBERS", max_numbers)
    assert isinstance(
        search.ranking_index(
            recommend.to_search_vectors(model.items, "item_id"), model.rank
        ),
        kind,
    )
