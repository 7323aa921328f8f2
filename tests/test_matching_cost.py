"""Test that a task keeps matches in memory for only a bounded number of queries at a time."""

import numpy as np

from reelrank.kernels import matching
from reelrank.kernels.matching import Vectors


def test_large_query_set_is_processed_in_batches():
    rng = np.random.default_rng(0)
    queries, targets = (
        Vectors.of(np.arange(n), rng.normal(size=(n, 4)), True) for n in (9_000, 120)
    )

    batches = list(
        matching.best_matches_above(
            queries, targets, 100, np.full(9_000, -1.0), None, 12
        )
    )

    assert max(len(scores) for _, (_, _, scores) in batches) <= 400_000
    actual_scores = np.empty((9_000, 100))
    for query_indices, (_, _, scores) in batches:
        actual_scores[query_indices] = scores.reshape(-1, 100)
    assert np.allclose(
        actual_scores, -np.sort(-queries.points @ targets.points.T)[:, :100]
    )
