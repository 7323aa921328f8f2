"""Batched solver for small regularized least-squares (ridge regression) problems."""

import numpy as np

from reelrank.kernels.arrays import run_starts

# A batch of this many vectors fits in the CPU cache.
_MAX_BATCH_COLUMNS = 4096


def normal_equations(
    vectors: np.ndarray, weights: np.ndarray, targets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the upper triangle of `sum(weight * v v')`, followed by `sum(target * v)`, per group of columns v.

    `sizes` splits `vectors` into consecutive groups. Adjacent groups of equal size share one batched matmul.
    """
    rank = len(vectors)
    starts = np.cumsum(sizes) - sizes
    rows, columns = np.triu_indices(rank)
    sums = np.empty((len(sizes), len(rows) + rank))
    batch_starts = np.union1d(
        run_starts(sizes), run_starts(starts // _MAX_BATCH_COLUMNS)
    )
    for first, end in zip(batch_starts, np.append(batch_starts[1:], len(sizes))):
        span = slice(starts[first], starts[end - 1] + sizes[first])
        shape = (end - first, sizes[first], -1)
        batch = vectors.T[span].reshape(shape)
        sums[first:end, :-rank] = (
            batch.swapaxes(1, 2) @ (batch * weights[span].reshape(shape))
        )[:, rows, columns]
        sums[first:end, -rank:] = (batch.swapaxes(1, 2) @ targets[span].reshape(shape))[
            :, :, 0
        ]
    return sums


def solve(
    upper_grams: np.ndarray, moments: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve `(gram + penalty * I) x = moments` for each row."""
    n, rank = moments.shape
    rows, columns = np.triu_indices(rank)
    grams = np.empty((n, rank, rank))
    grams[:, rows, columns] = grams[:, columns, rows] = upper_grams
    return np.linalg.solve(
        grams + penalties[:, None, None] * np.eye(rank), moments[:, :, None]
    )[:, :, 0]
