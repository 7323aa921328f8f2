"""Test neighbour lists and graphs with high-degree nodes, popular movies and long chains."""

import random

from pyspark.sql.functions import size

from reelrank.operators import graph, neighbors
from tests import brute_force
from tests.support import assert_rows_equal, create_df


def test_long_neighbor_list_is_split_across_rows(spark):
    pairs = [(1, neighbor, neighbor % 7 / 10) for neighbor in range(100)] + [
        (2, 1, 0.5),
        (2, 1, 0.9),
    ]

    neighbor_lists_df = neighbors.build_full_neighbor_lists(
        create_df(spark, "item_similarities", pairs), max_row_entries=30
    )

    expected_sizes = [(1, 1, 30), (1, 31, 30), (1, 61, 30), (1, 91, 10), (2, 1, 1)]
    assert_rows_equal(
        neighbor_lists_df.select("item_id", "first_rank", size("neighbors")),
        expected_sizes,
    )
    ranked_neighbors = brute_force.neighbor_lists(pairs)[1].items()
    expected = [
        (1, rank, *entry, 100) for rank, entry in enumerate(ranked_neighbors, 1)
    ] + [(2, 1, 1, 0.9, 1)]
    assert_rows_equal(neighbors.full_lists_to_edges(neighbor_lists_df), expected)


def test_long_chain_with_random_ids_is_one_connected_component(spark):
    chain = random.Random(3).sample(range(10, 5000), 400)
    pairs = [(a, b, 0.9) for a, b in zip(chain, chain[1:])] + [
        (1, chain[0], 0.89),
        (3, 2, 1.0),
    ]

    components_df = graph.find_connected_components(
        create_df(spark, "item_similarities", pairs), 0.9
    )

    assert_rows_equal(
        components_df,
        [(item, min(chain), 400) for item in chain] + [(1, 1, 1), (2, 2, 2), (3, 2, 2)],
    )
