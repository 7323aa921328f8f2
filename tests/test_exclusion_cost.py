"""Test that exclusions are shuffled once, and reshuffled only for queries left with too few matches."""

import numpy as np

from reelrank.operators.ranking import explode_with_rank
from reelrank.operators.search import Ask, CellIndex
from tests import brute_force
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tests.traffic import measured


def test_exclusions_are_reshuffled_only_when_they_remove_top_matches(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(200, 3))))
    vectors_df = create_df(
        spark,
        "id bigint, features array<double>",
        [(vector_id, list(vector)) for vector_id, vector in vectors.items()],
    )
    # Exclude the best matches for query 0, all matches for query 1, and the worst matches for the rest.
    excluded_pairs = [
        (a, b)
        for a in vectors
        for b in vectors
        if a == 1 or (vectors[a] @ vectors[b] > 0) == (a == 0)
    ]
    index = CellIndex(vectors_df, False, 200, 100)
    request = Ask(
        2, excluded=create_df(spark, "id long, match_id long", excluded_pairs)
    )

    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            explode_with_rank(
                index.top(vectors_df, request), match_id="match_ids", score="scores"
            )
        )

    assert_rows_equal(
        actual, brute_force.search(vectors, vectors, 2, False, -np.inf, excluded_pairs)
    )
    assert 0 < metrics.shuffled_rows < 1.5 * len(excluded_pairs)
