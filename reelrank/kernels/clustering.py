"""k-means clustering for partitioning a vector space."""

import numpy as np

_LLOYD_ITERATIONS = 8
_CHUNK_SIZE = 2048


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(points, range(_CHUNK_SIZE, len(points), _CHUNK_SIZE))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def fit_centres(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit k-means centroids on a randomly ordered sample. Centroid quality affects performance, not correctness."""
    centroids = sample[:n_clusters].copy()
    for _ in range(_LLOYD_ITERATIONS):
        labels = nearest_centres(sample, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
