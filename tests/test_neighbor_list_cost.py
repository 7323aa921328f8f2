"""Test that building full neighbour lists shuffles each pair once, unless a movie has too many to fit in one row."""

from reelrank.operators import neighbors
from tests import brute_force
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tests.traffic import measured


def test_each_pair_is_shuffled_once(spark):
    pairs = [
        (item, neighbor, (item + neighbor) % 7 / 10)
        for item in range(4)
        for neighbor in range(500)
    ]
    lower_score_duplicates = [
        (item, neighbor, sim - 1) for item, neighbor, sim in pairs[::50]
    ]
    similarities_df = create_df(
        spark,
        "item_similarities",
        pairs + lower_score_duplicates + pairs[:10] + [(None, 1, 0.5)],
    )

    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            neighbors.full_lists_to_edges(
                neighbors.build_full_neighbor_lists(similarities_df)
            )
        )

    expected_lists = brute_force.neighbor_lists(pairs, len(pairs))
    assert_rows_equal(
        actual,
        [
            (item_id, rank, *entry, 500)
            for item_id in expected_lists
            for rank, entry in enumerate(expected_lists[item_id].items(), 1)
        ],
    )
    assert len(pairs) <= metrics.shuffled_rows < 1.2 * len(pairs)
