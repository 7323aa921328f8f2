"""Test nearline scoring with a hand-computed example, highly active users and large indexes."""

import random

import pytest

from reelrank.operators import nearline
from reelrank.operators.nearline import ScoringConfig
from reelrank.operators.neighbors import NeighborIndex
from reelrank.operators.recommend import explode_recommendations
from reelrank.runtime import materialize
from tests import brute_force
from tests.support import assert_rows_equal, create_df

EVENTS_SCHEMA = "event_id bigint, user_id bigint, item_id bigint, rating double"
RECOMMENDATIONS_SCHEMA = "user_id bigint, item_ids array<bigint>, scores array<double>"

ITEM_VECTORS = {
    1: [1, 0],
    2: [4, 3],
    3: [3, 4],
    4: [0, 1],
    5: [2, 0],
    6: [-1, 0],
    7: [0, 0],
}
RATING_EVENTS = [
    (1, 1, 5),
    (1, 3, 4),
    (1, 5, 3),
    (2, 1, 2),
    (2, 5, 1),
    (3, 2, 4),
    (3, 6, 5),
    (4, 1, 4),
    (4, 1, 5),
    (5, 99, 4),
]
EXPECTED_UNRATED_SCORES = {
    1: {5: 5.0, 2: 4.0},
    2: {5: 5.0, 2: 4.92, 4: 3.2},
    3: {2: 4.998296},
    4: {5: 2.0, 2: 1.6},
    5: {2: 0.2},
    6: {3: 3.84, 1: 3.2, 5: 3.2},
    8: {5: 4.0, 2: 3.2},
    9: {5: 5.5, 2: 4.6},
}
EXPECTED_ALL_SCORES = EXPECTED_UNRATED_SCORES | {
    3: {2: 4.998296, 1: 3.0},
    5: {1: 1.0, 2: 0.2},
}
EXPECTED_FEEDBACK_SCORES = {
    1: {1: 4.963629, 3: 4.6416, 2: 4.598296},
    2: {3: 1.536, 2: 0.2, 1: -0.158296},
    3: {3: 3.84, 1: 3.2, 5: 3.2},
    4: {5: 4.78, 2: 4.6, 3: 3.072},
}


@pytest.fixture(scope="module")
def busy_log(spark):
    """Build a skewed log where one user has about half the events, and an index treated as too large to broadcast."""
    rng = random.Random(11)
    edges = [
        (a, b) for a in range(30) for b in range(34) if a != b and rng.random() < 0.25
    ]
    pairs = [
        (a, b, rng.choice([0.6, 0.7, rng.uniform(0.6, 1), rng.uniform(0.6, 1)]))
        for a, b in edges
    ]
    events = [
        (
            3 * i,
            rng.choice([1, rng.randrange(2, 20)]),
            rng.randrange(32),
            rng.randrange(1, 11) / 2,
        )
        for i in range(140)
    ]
    neighbor_lists_df = NeighborIndex.from_pairs(
        create_df(spark, "item_similarities", pairs), k=6
    ).lists
    index = NeighborIndex.of(neighbor_lists_df, max_broadcast_entries=10)
    assert not index.is_small
    return events, brute_force.neighbor_lists(pairs, 6), index


def _compute_expected_scores_per_event(events, neighbor_lists, exclude_rated=True):
    for event_id, user_id, _, _ in events:
        history = [
            event[2:]
            for event in events
            if event[1] == user_id and event[0] <= event_id
        ]
        yield event_id, user_id, brute_force.compute_nearline_scores(
            neighbor_lists, history, exclude_rated
        )


@pytest.mark.parametrize("exclude_rated", [True, False])
def test_last_scoring_events_account_for_prior_history(spark, busy_log, exclude_rated):
    events, neighbor_lists, index = busy_log
    history_df = nearline.build_history(create_df(spark, EVENTS_SCHEMA, events[:90]))
    new_events_df = create_df(spark, EVENTS_SCHEMA, events[90:])

    filtered_index = index.narrowed_to(create_df(spark, EVENTS_SCHEMA, events))
    result_df = nearline.get_last_scoring_events(
        new_events_df,
        history_df,
        filtered_index,
        ScoringConfig(exclude_rated=exclude_rated),
    )

    expected_scores = list(
        _compute_expected_scores_per_event(events, neighbor_lists, exclude_rated)
    )[90:]
    assert_rows_equal(
        result_df.select("user_id", "event_id"),
        {
            user_id: event_id for event_id, user_id, scores in expected_scores if scores
        }.items(),
    )
