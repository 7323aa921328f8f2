"""Brute-force reference implementations that compute expected test results."""

import math
from collections import defaultdict

import numpy as np


def valid_ratings(rows):
    """Return (user, item, rating) for each valid row."""
    return [row[:3] for row in rows if None not in row[:3] and 0.5 <= row[2] <= 5]


def valid_events(rows):
    """Return sorted, deduplicated (event_id, user, item, rating) tuples for the valid events."""
    return sorted(
        {
            (row[0], *row[2:])
            for row in rows
            if None not in row and math.isfinite(row[4])
        }
    )


def usable_vectors(rows):
    """Return the vectors of length 10 with no null or non-finite values, keyed by id."""
    valid_rows = [
        row
        for row in rows
        if len(row[1]) == 10 and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    return {key: np.array(features) for key, features in valid_rows}


def cosine(left, right):
    return float(np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right)))


def best(scores, k=None):
    """Return the top k (id, score) pairs by score rounded to six decimals, breaking ties by lowest id."""
    return sorted(scores.items(), key=lambda entry: (-round(entry[1], 6), entry[0]))[:k]


def search(queries, targets, k, is_cosine=False, floor=-math.inf, excluded=()):
    """Return (query, rank, target, score) for each query's top k targets."""
    score_fn = cosine if is_cosine else np.dot
    excluded, rows = set(excluded), []
    for query, vector in queries.items():
        scores = {
            key: float(score_fn(vector, target))
            for key, target in targets.items()
            if (query, key) not in excluded
        }
        candidates = {key: score for key, score in scores.items() if score >= floor}
        rows += [
            (query, rank, *entry) for rank, entry in enumerate(best(candidates, k), 1)
        ]
    return rows


def neighbor_lists(pairs, k=100):
    """Return each movie's top k neighbours with their similarities."""
    neighbors = defaultdict(dict)
    for item, neighbor, sim in sorted(pairs, key=lambda pair: (-pair[2], pair[1])):
        if len(neighbors[item]) < k:
            neighbors[item][neighbor] = sim
    return neighbors


def compute_nearline_scores(neighbors, history, exclude_rated):
    """Score the neighbours of the last item in a history of (item, rating) pairs."""
    scores = {}
    for candidate in neighbors[history[-1][0]].keys() - (
        {item for item, _ in history} if exclude_rated else set()
    ):
        sim_rating_pairs = np.array(
            [(neighbors[item].get(candidate, 0), rating) for item, rating in history]
        )
        sims, ratings = sim_rating_pairs[sim_rating_pairs[:, 0] > 0.7].T
        if len(sims):
            odds = max(np.sum(ratings >= 3), 1) / max(np.sum(ratings < 3), 1)
            scores[candidate] = float(np.mean(sims * ratings) + np.log2(odds))
    return scores


def replay_feedback(neighbors, events, initial_state=()):
    """Replay the events and return (user, item, score, n_updates, event_id) rows for every updated list."""
    state = defaultdict(list, initial_state)
    updates = defaultdict(list)
    for event_id, user, item, rating in events:
        if scores := compute_nearline_scores(
            neighbors, [*state[user], (item, rating)], exclude_rated=False
        ):
            state[user] = list(scores.items())
            updates[user].append(event_id)
    return [
        (user, *entry, len(event_ids), event_ids[-1])
        for user, event_ids in updates.items()
        for entry in state[user]
    ]


def fit_ridge(ratings, fixed_factors, regularization=0.01):
    """Fit a regularized least-squares vector for each id in (id, other id, rating) rows."""
    samples_by_key = defaultdict(list)
    for key, other_id, rating in ratings:
        if other_id in fixed_factors:
            samples_by_key[key].append([*fixed_factors[other_id], rating])
    fitted_factors = {}
    for key, samples in samples_by_key.items():
        design = np.array(samples)[:, :-1]
        targets = np.array(samples)[:, -1]
        penalty = math.sqrt(regularization * len(samples)) * np.eye(design.shape[1])
        fitted_factors[key] = np.linalg.lstsq(
            np.vstack([design, penalty]), np.append(targets, 0 * penalty[0]), rcond=None
        )[0]
    return fitted_factors


def compute_corating_neighbors(ratings, k, min_common):
    """Compute (item, rank, neighbor, sim, n_common) rows from the dense rating matrix."""
    cells = defaultdict(list)
    for user, item, rating in ratings:
        cells[item, user].append(rating)
    users = sorted({user for _, user in cells})
    item_vectors = {
        item: np.array([np.mean(cells.get((item, user), 0)) for user in users])
        for item in dict(cells.keys())
    }
    rows = []
    for item, vector in item_vectors.items():
        n_common = {
            other: int(np.sum(vector * values > 0))
            for other, values in item_vectors.items()
            if other != item
        }
        sims = {
            other: cosine(vector, item_vectors[other])
            for other, n in n_common.items()
            if n >= min_common
        }
        rows += [
            (item, rank, other, sim, n_common[other])
            for rank, (other, sim) in enumerate(best(sims, k), 1)
        ]
    return rows
