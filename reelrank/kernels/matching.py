"""Similarity search for one batch of query vectors against one block of target vectors.

Matrix products are only used to select candidate pairs. Each candidate is then scored individually, so scores are
symmetric and independent of batching. A `cone` is a cluster of queries with similar directions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelrank.kernels.arrays import top_k_per_row, find, rank_key, run_starts
from reelrank.kernels.clustering import fit_centres, nearest_centres

CONE_SIZE = 256
MIN_SEEDS = 512
PATCH_SIZE = 96
# A tile of dot products fits in the CPU cache; candidates are selected one stripe (several tiles) at a time.
TILE_WIDTH = 256
STRIPE_WIDTH = 2048
# Queries are processed in groups whose top-k lists total about this many matches.
GROUP_MATCHES = 400_000
_ROUNDOFF = 16 * np.finfo(float).eps

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors. A pair's score is `raw . raw / (divisor * divisor)`, approximated by `points . points`."""

    ids: np.ndarray
    raw: np.ndarray
    divisors: np.ndarray
    points: np.ndarray
    norms: np.ndarray
    is_cosine: bool

    @classmethod
    def of(cls, ids: np.ndarray, raw: np.ndarray, is_cosine: bool) -> "Vectors":
        """Prepare vectors for dot product or cosine scoring. Cosine scoring requires nonzero vectors."""
        ones = np.ones(len(ids))
        if not is_cosine:
            return cls(ids, raw, ones, raw, np.linalg.norm(raw, axis=1), False)
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        raw = np.ldexp(raw, -np.frexp(np.abs(raw).max(axis=1, initial=0))[1][:, None])
        divisors = np.linalg.norm(raw, axis=1)
        return cls(ids, raw, divisors, raw / divisors[:, None], ones, True)

    def take(self, at: np.ndarray) -> "Vectors":
        """Select the vectors at the given indices."""
        return Vectors(
            self.ids[at],
            self.raw[at],
            self.divisors[at],
            self.points[at],
            self.norms[at],
            self.is_cosine,
        )

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors stay zero."""
        return self.points / np.where(self.norms > 0, self.norms, 1)[:, None]


def find_matches_above_threshold(
    queries: Vectors, targets: Vectors, floor: float, offsets: np.ndarray | None = None
) -> Iterator[Matches]:
    """Yield query indices, target indices and scores for all pairs scoring at least `floor`, one stripe at a time.

    `offsets` gives the first target index to consider for each query; earlier targets are skipped.
    """
    offsets = np.zeros(len(queries.ids), np.int64) if offsets is None else offsets
    for members in _cluster_by_direction(queries.directions()):
        cone = queries.take(members)
        cutoffs = floor - _rounding_error_bound(cone, targets)
        for columns in _iter_stripes(_find_candidate_targets(cone, targets, cutoffs)):
            col_idx, rows = _nonzero_indices(
                _beats(cone, targets.points[columns], cutoffs)
                & (columns[:, None] >= offsets[members])
            )
            scores = _compute_pair_scores(cone, targets, rows, columns[col_idx])
            is_match = scores >= floor
            yield members[rows[is_match]], columns[col_idx[is_match]], scores[is_match]


def best_matches(
    queries: Vectors,
    targets: Vectors,
    k: int,
    floors: np.ndarray,
    banned: list[np.ndarray] | None,
    decimals: int,
) -> Iterator[tuple[np.ndarray, Matches]]:
    """Find the top `k` targets per query by rounded score, breaking ties by lowest target index.

    `floors` holds each query's minimum score (inclusive) and `banned` its excluded target indices. Yields groups of
    query indices with their matches as (row within the group, target index, score), sorted by row, then rank.
    """
    for members in _cluster_by_direction(queries.directions()):
        exclusions = (
            [banned[member] for member in members] if banned is not None else []
        )
        yield members, _scan(
            queries.take(members), targets, k, floors[members], exclusions, decimals
        )


def best_matches_above(
    queries: Vectors,
    targets: Vectors,
    k: int,
    floors: np.ndarray,
    banned: list[np.ndarray] | None,
    decimals: int,
) -> Iterator[tuple[np.ndarray, Matches]]:
    """Find the same matches as `best_matches`, but faster when thresholds are high and query directions vary widely.

    Targets are clustered by direction, and each cluster is compared only with queries that pass its angular bound.
    """
    clusters = list(_cluster_targets(targets.directions()))
    for members in _cluster_by_direction(
        queries.directions(), max(CONE_SIZE, GROUP_MATCHES // max(k, 1))
    ):
        exclusions = (
            [banned[member] for member in members] if banned is not None else []
        )
        yield members, _scan_target_clusters(
            queries.take(members),
            targets,
            clusters,
            k,
            floors[members],
            exclusions,
            decimals,
        )


def _scan_target_clusters(
    queries: Vectors,
    targets: Vectors,
    clusters: list[np.ndarray],
    k: int,
    floors: np.ndarray,
    banned: list[np.ndarray],
    decimals: int,
) -> Matches:
    cutoffs = floors - _rounding_error_bound(queries, targets)
    directions = queries.directions()
    excluded_keys = [
        row * len(targets.ids) + excluded[excluded >= 0]
        for row, excluded in enumerate(banned)
    ]
    excluded_keys = np.unique(np.concatenate([np.empty(0, np.int64), *excluded_keys]))
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    n_matches = 0
    for columns in clusters:
        cluster = targets.take(columns)
        candidate_queries = np.flatnonzero(
            queries.norms * _score_upper_bounds(directions, cluster) >= cutoffs
        )
        for members in np.split(
            candidate_queries, range(STRIPE_WIDTH, len(candidate_queries), STRIPE_WIDTH)
        ):
            col_idx, rows = _nonzero_indices(
                _beats(queries.take(members), cluster.points, cutoffs[members])
            )
            rows, col_idx = members[rows], columns[col_idx]
            is_allowed = find(excluded_keys, rows * len(targets.ids) + col_idx) < 0
            rows = rows[is_allowed]
            col_idx = col_idx[is_allowed]
            matches.append(
                (rows, col_idx, _compute_pair_scores(queries, targets, rows, col_idx))
            )
            n_matches += len(rows)
            if n_matches > k * len(floors):
                matches = [_keep_top_k(_sort_by_target(matches), k, floors, decimals)]
                n_matches = 0
    return _keep_top_k(_sort_by_target(matches), k, floors, decimals)


def _cluster_targets(directions: np.ndarray) -> Iterator[np.ndarray]:
    """Cluster targets by direction into groups of about `PATCH_SIZE`, capped at `TILE_WIDTH`."""
    n_clusters = -(-len(directions) // PATCH_SIZE)
    sample = np.random.default_rng(0).permutation(directions)[: 24 * n_clusters]
    labels = nearest_centres(directions, fit_centres(sample, n_clusters))
    order = np.argsort(labels)
    for members in np.split(order, run_starts(labels[order])[1:]):
        yield from np.split(members, range(TILE_WIDTH, len(members), TILE_WIDTH))


def _score_upper_bounds(directions: np.ndarray, cluster: Vectors) -> np.ndarray:
    """Return an upper bound on each unit vector's dot product with any target in the cluster."""
    axis = _mean_direction(cluster)
    min_cosine = np.clip((cluster.directions() @ axis).min(), -1, 1)
    parallel = directions @ axis
    boundary_cosine = parallel * min_cosine + np.sqrt(
        np.maximum(1 - parallel**2, 0) * (1 - min_cosine**2)
    )
    return cluster.norms.max() * (
        np.where(parallel >= min_cosine, 1, np.maximum(boundary_cosine, 0)) + 1e-6
    )


def _sort_by_target(matches: list[Matches]) -> list[Matches]:
    rows, columns, scores = map(np.concatenate, zip(*matches))
    order = np.argsort(columns, kind="stable")
    return [(rows[order], columns[order], scores[order])]


def _scan(
    cone: Vectors,
    targets: Vectors,
    k: int,
    floors: np.ndarray,
    exclusions: list[np.ndarray],
    decimals: int,
) -> Matches:
    """Scan the targets in order, raising each query's cutoff to its k-th best score so far."""
    step = 10.0**-decimals
    tolerance = _rounding_error_bound(cone, targets)
    excluded_rows = np.repeat(
        np.arange(len(exclusions)), [len(excluded) for excluded in exclusions]
    )
    excluded_columns = np.concatenate([np.empty(0, np.int64), *exclusions])
    column_order = np.argsort(excluded_columns)
    excluded_rows, excluded_columns = (
        excluded_rows[column_order],
        excluded_columns[column_order],
    )

    def get_excluded_indices(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        span = slice(*np.searchsorted(excluded_columns, [columns[0], columns[-1] + 1]))
        col_idx = find(columns, excluded_columns[span])
        return col_idx[col_idx >= 0], excluded_rows[span][col_idx >= 0]

    cutoffs = floors - tolerance
    if len(targets.ids) >= k:
        # Initialize each query's cutoff from the targets that score highest against the cone's mean direction.
        n_seeds = min(len(targets.ids), max(8 * k, MIN_SEEDS))
        seeds = np.sort(
            np.argpartition(targets.points @ _mean_direction(cone), -n_seeds)[-n_seeds:]
        )
        products = cone.points @ targets.points[seeds].T
        products.T[get_excluded_indices(seeds)] = -np.inf
        products.partition(-k, axis=1)
        cutoffs = np.maximum(cutoffs, products[:, -k] - step - 2 * tolerance)

    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    n_matches = 0
    for columns in _iter_stripes(_find_candidate_targets(cone, targets, cutoffs)):
        candidate_mask = _beats(cone, targets.points[columns], cutoffs)
        candidate_mask[get_excluded_indices(columns)] = False
        col_idx, rows = _nonzero_indices(candidate_mask)
        matches.append(
            (
                rows,
                columns[col_idx],
                _compute_pair_scores(cone, targets, rows, columns[col_idx]),
            )
        )
        n_matches += len(rows)
        if n_matches > 2 * k * len(floors):
            matches = [_keep_top_k(matches, k, floors, decimals)]
            n_matches = 0
            rows, _, scores = matches[0]
            sizes = np.bincount(rows, minlength=len(floors))
            # Ties go to earlier targets, so a query with k matches only accepts strictly higher rounded scores.
            kth_keys = rank_key(scores[np.cumsum(sizes)[sizes == k] - 1], decimals)
            cutoffs[sizes == k] = np.maximum(
                cutoffs[sizes == k], (kth_keys + 0.5) * step - tolerance[sizes == k]
            )
    return _keep_top_k(matches, k, floors, decimals)


def _keep_top_k(
    matches: list[Matches], k: int, floors: np.ndarray, decimals: int
) -> Matches:
    rows, columns, scores = map(np.concatenate, zip(*matches))
    eligible_idx = np.flatnonzero(scores >= floors[rows])
    top_idx = eligible_idx[
        top_k_per_row(rows[eligible_idx], rank_key(scores[eligible_idx], decimals), k)
    ]
    return rows[top_idx], columns[top_idx], scores[top_idx]


def _cluster_by_direction(
    directions: np.ndarray, size: int | None = None
) -> Iterator[np.ndarray]:
    """Cluster queries by direction by repeatedly bisecting along the dimension with the highest variance."""
    pending = [np.arange(len(directions))] if len(directions) else []
    while pending:
        members = pending.pop()
        if len(members) <= (size or CONE_SIZE):
            yield members
        else:
            split_dim = directions[members].var(axis=0).argmax()
            pending += np.array_split(
                members[np.argsort(directions[members, split_dim])], 2
            )


def _mean_direction(cone: Vectors) -> np.ndarray:
    total = cone.directions().sum(axis=0)
    return total / (np.linalg.norm(total) or 1)


def _find_candidate_targets(
    cone: Vectors, targets: Vectors, cutoffs: np.ndarray
) -> np.ndarray:
    """Return the indices of targets whose score upper bound over the cone meets at least one query's cutoff."""
    if not cone.norms.all():
        return np.arange(len(targets.ids))
    axis = _mean_direction(cone)
    min_cosine = np.clip((cone.directions() @ axis).min(), -1, 1)
    parallel = targets.points @ axis
    orthogonal = np.sqrt(np.maximum(targets.norms**2 - parallel**2, 0))
    upper_bounds = np.where(
        parallel >= min_cosine * targets.norms,
        targets.norms,
        parallel * min_cosine + orthogonal * np.sqrt(1 - min_cosine**2),
    )
    return np.flatnonzero(
        ~(upper_bounds + 1e-6 * targets.norms < (cutoffs / cone.norms).min())
    )


def _iter_stripes(columns: np.ndarray) -> Iterator[np.ndarray]:
    """Yield consecutive slices of increasing width, so cutoffs can rise before many candidates are selected."""
    start, width = 0, TILE_WIDTH
    while start < len(columns):
        yield columns[start : start + width]
        start = start + width
        width = min(2 * width, STRIPE_WIDTH)


def _beats(cone: Vectors, points: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Return a point-by-query mask of dot products above the cutoff, which is subtracted via an extra dimension."""
    left = np.column_stack([points, np.ones(len(points))])
    right = np.ascontiguousarray(
        np.vstack([cone.points.T, np.minimum(-cutoffs, np.finfo(float).max / 2)])
    )
    mask = np.empty((len(points), len(cutoffs)), bool)
    for start in range(0, len(points), TILE_WIDTH):
        np.greater(
            left[start : start + TILE_WIDTH] @ right,
            0,
            out=mask[start : start + TILE_WIDTH],
        )
    return mask


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _rounding_error_bound(cone: Vectors, targets: Vectors) -> np.ndarray:
    """Return an upper bound on the difference between a matrix product and the individually computed pair score."""
    return (
        _ROUNDOFF * np.sqrt(cone.raw.shape[1]) * cone.norms * targets.norms.max()
        + np.finfo(float).tiny
    )


def _compute_pair_scores(
    cone: Vectors, targets: Vectors, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    dots = np.einsum(
        "ij,ij->i", cone.raw.take(rows, axis=0), targets.raw.take(columns, axis=0)
    )
    return (
        np.clip(dots / (cone.divisors[rows] * targets.divisors[columns]), -1, 1)
        if cone.is_cosine
        else dots
    )
