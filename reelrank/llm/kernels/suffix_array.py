"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Ranks are precomputed only for a sample of suffixes: those whose position modulo `PERIOD` is in `DIFFERENCE_COVER`.
For any two positions, a common shift smaller than `PERIOD` maps both to sampled positions. Comparing two suffixes
therefore needs only their first `PERIOD` bytes and two ranks, however long their common prefix is. This allows the
remaining suffixes to be sorted one small bucket at a time.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PERIOD = 64
# A minimum-size set of residues whose pairwise differences cover every residue modulo 64.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
SUFFIXES_PER_BUCKET = 1 << 16

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
# For each distance, a residue r in the cover such that (r + distance) % PERIOD is also in the cover.
_COVER_RESIDUE_BY_DISTANCE = np.array(
    [
        DIFFERENCE_COVER[
            np.isin((DIFFERENCE_COVER + distance) % PERIOD, DIFFERENCE_COVER)
        ][0]
        for distance in range(PERIOD)
    ]
)
_CHUNK_BYTES = 1 << 20


class SuffixSorter:
    """Sorts the suffixes of a byte array, holding the data, the sample ranks and one bucket in memory."""

    def __init__(self, data: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET):
        self._data, self._bucket_size = data, bucket_size
        self._heads = np.ndarray(
            len(data), f"S{PERIOD}", np.pad(data, (0, PERIOD)), strides=1
        )
        self._ranks = self._rank_sample()

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the given start positions in suffix order, as consecutive blocks of the suffix array."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) > self._bucket_size:
                pivot_candidates = self._sort(bucket[:: max(1, len(bucket) // 31)])
                is_lower = self._precede(
                    bucket, pivot_candidates[len(pivot_candidates) // 2]
                )
                stack += [bucket[~is_lower], bucket[is_lower]]
            elif len(bucket):
                yield self._sort(bucket)

    def repeats(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes sharing a `length`-byte prefix with another. All must be at least that long."""
        is_repeat = np.zeros(len(self._data), bool)
        previous = suffixes[:0]
        for bucket in self.sorted_buckets(suffixes):
            prefixes = sliding_window_view(self._data, length)
            for chunk in np.array_split(
                bucket, min(len(bucket), 1 + len(bucket) * length // _CHUNK_BYTES)
            ):
                chunk = np.concatenate([previous, chunk])
                chunk_prefixes = prefixes[chunk]
                match_indices = np.flatnonzero(
                    (chunk_prefixes[1:] == chunk_prefixes[:-1]).all(axis=1)
                )
                is_repeat[chunk[match_indices]] = is_repeat[
                    chunk[match_indices + 1]
                ] = True
                previous = chunk[-1:]
        return is_repeat[suffixes]

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, starting from their first `PERIOD` bytes.

        This works because a sampled position plus a multiple of `PERIOD` is also a sampled position.
        """
        positions = (
            np.arange(0, len(self._data), PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        positions = positions[positions < len(self._data)]
        unique_keys, ranks = np.unique(self._heads[positions], return_inverse=True)
        n, step = len(positions), len(DIFFERENCE_COVER)
        while len(unique_keys) < n:
            # Past the end of the data, break ties so that the shorter suffix sorts first.
            next_ranks = np.concatenate(
                [ranks[step:] + n, np.arange(min(step, n))[::-1]]
            )
            unique_keys, ranks = np.unique(
                ranks * 2 * n + next_ranks, return_inverse=True
            )
            step *= 2
        return ranks.astype(np.int32)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        ranks = self._ranks.take(
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD],
            mode="clip",
        )
        return np.where(positions < len(self._data), ranks, -positions)

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1 for each pair."""
        shift = (_COVER_RESIDUE_BY_DISTANCE[(right - left) % PERIOD] - left) % PERIOD
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _precede(self, suffixes: np.ndarray, pivot: np.integer) -> np.ndarray:
        masks = []
        for chunk in np.array_split(
            suffixes, 1 + len(suffixes) * PERIOD // _CHUNK_BYTES
        ):
            prefixes = self._heads[chunk]
            is_lower = prefixes < self._heads[pivot]
            is_tied = prefixes == self._heads[pivot]
            is_lower[is_tied] = self._compare_tied(chunk[is_tied], pivot) < 0
            masks.append(is_lower)
        return np.concatenate(masks)

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then break all ties with a vectorised quicksort on the sample ranks."""
        suffixes = suffixes[np.argsort(self._heads[suffixes], kind="stable")]
        prefixes = self._heads[suffixes]
        indices = np.arange(len(suffixes))
        is_run_start = np.append(True, prefixes[1:] != prefixes[:-1])
        while not is_run_start.all():
            is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            tied = suffixes[indices]
            run_ids = np.cumsum(is_run_start) - 1
            run_offsets = np.flatnonzero(is_run_start)
            pivots = tied[run_offsets + np.diff(run_offsets, append=len(tied)) // 2]
            sort_keys = 3 * run_ids + self._compare_tied(tied, pivots[run_ids])
            order = np.argsort(sort_keys, kind="stable")
            suffixes[indices], is_run_start = tied[order], np.append(
                True, np.diff(sort_keys[order]) != 0
            )
        return suffixes
