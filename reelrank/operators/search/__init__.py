"""Search factor vectors by dot product or cosine similarity, without materializing a cross join.

Targets and queries are `id, features` tables. An `exact_index` supports both operations, a `ranking_index` the first:

* `top(queries, request)` returns `id, match_ids, scores`, best first, for each query that has a match.
* `pairs_above(floor)` returns `id, match_id, score` for target pairs scoring at least `floor`, in one direction only.
"""

from pyspark.sql import DataFrame

from reelrank.operators.search.blocks import Ask
from reelrank.operators.search.broadcast import BroadcastIndex
from reelrank.operators.search.cells import CellIndex, drop_excess_duplicate_vectors
from reelrank.operators.search.shared import SharedIndex

__all__ = [
    "Ask",
    "BroadcastIndex",
    "CellIndex",
    "SharedIndex",
    "VectorIndex",
    "exact_index",
    "ranking_index",
]

# 32 MB of doubles.
MAX_BROADCAST_NUMBERS = 4_000_000
# 240 MB of doubles per core, or twice that for cosine. The target ids are broadcast to filter exclusions.
MAX_SHARED_NUMBERS = 30_000_000
MAX_SHARED_TARGETS = 3_000_000
EXACT_CELL_ROWS = 32_768

VectorIndex = BroadcastIndex | SharedIndex | CellIndex


def exact_index(
    targets: DataFrame,
    rank: int,
    is_cosine: bool = False,
    only_for: Ask | None = None,
    max_broadcast_numbers: int = MAX_BROADCAST_NUMBERS,
    max_shared_targets: int = 0,
) -> VectorIndex:
    """Count the targets and build an exact index: broadcast if small enough, otherwise partitioned into cells.

    With at most `max_shared_targets` targets, every core loads them all instead of partitioning; only `top` is supported.
    If `only_for` is set, the index may omit targets that cannot appear in that request's results.
    """
    n_targets = targets.count()
    if n_targets * rank <= max_broadcast_numbers:
        return BroadcastIndex(targets, is_cosine)
    if only_for is not None:
        pruned_targets = drop_excess_duplicate_vectors(targets, only_for)
        return exact_index(
            pruned_targets,
            rank,
            is_cosine,
            None,
            max_broadcast_numbers,
            max_shared_targets,
        )
    if n_targets <= max_shared_targets:
        return SharedIndex(targets, is_cosine)
    return CellIndex(targets, is_cosine, n_targets, EXACT_CELL_ROWS)


def ranking_index(
    targets: DataFrame, rank: int, is_cosine: bool = False, only_for: Ask | None = None
) -> VectorIndex:
    """Build an exact index for `top` that routes queries to cells only if the targets do not fit in per-core memory."""
    max_shared_targets = min(MAX_SHARED_TARGETS, MAX_SHARED_NUMBERS // rank)
    return exact_index(
        targets, rank, is_cosine, only_for, MAX_BROADCAST_NUMBERS, max_shared_targets
    )
