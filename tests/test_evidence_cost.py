"""Test that wide rows are neither sorted nor shuffled twice when the index is too large to broadcast."""

import re

import pytest

from reelrank.operators import nearline
from reelrank.operators.neighbors import NeighborIndex
from reelrank.plans.nearline import nearline_backfill
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tests.traffic import measured


def test_signed_history_is_not_sorted_and_evidence_is_shuffled_by_user_only(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    neighbor_lists_df = NeighborIndex.from_pairs(
        create_df(spark, "item_similarities", [(1, 2, 0.75)])
    ).lists
    ratings_df = create_df(spark, "ratings", [(7, 1, 4.0, 1)])
    history_df = nearline.build_history(ratings_df)
    triggers_df = nearline.get_latest_ratings(ratings_df)

    scored_df = nearline.score_candidates(
        history_df, triggers_df, NeighborIndex(neighbor_lists_df, is_small=False)
    )

    scored_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 1
    assert not re.search(r"hashpartitioning\([^)]*candidate_id", plan)
    assert_rows_equal(scored_df.select("user_id", "item_id", "score"), [(7, 2, 3.0)])


def test_full_lists_are_searched_only_for_users_who_rated_nearest_neighbors(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    index = NeighborIndex.from_pairs(
        create_df(
            spark, "item_similarities", [(0, item, 0.9) for item in range(1, 101)]
        )
    )
    events_df = spark.range(500).selectExpr(
        "id AS event_id", "id AS user_id", "0L AS item_id"
    )
    # User 0 has rated every neighbour; user 1 has rated all but the last.
    rated_pairs = [(user, item) for user in (0, 1) for item in range(1, 101 - user)]
    history_df = create_df(spark, "user_id bigint, item_id bigint", rated_pairs)

    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            nearline.get_last_scoring_events(
                events_df, history_df, index, nearline.DEFAULT_SCORING_CONFIG
            )
        )

    assert_rows_equal(actual, [(user, 0, user) for user in range(1, 500)])
    assert metrics.shuffled_rows < 500 * 25
