"""Search request parameters and per-task search over a single block of targets."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank import defaults
from reelrank.kernels import arrays
from reelrank.kernels.matching import (
    Vectors,
    best_matches,
    find_matches_above_threshold,
)

LISTS_SCHEMA = "id bigint, match_ids array<bigint>, scores array<double>"
PAIRS_SCHEMA = "id bigint, match_id bigint, score double"

ArrowRows = pa.Table | pa.RecordBatch


@dataclass(frozen=True)
class Ask:
    """A request for the top `k` targets scoring at least `floor`, ranked by score rounded to `decimals`, then lowest id.

    `skip_self` excludes the target with the query's own id. `excluded` holds additional `id, match_id` pairs
    to exclude; it may contain duplicates and unknown ids. Both apply before truncating to `k`.
    """

    k: int
    floor: float = -math.inf
    skip_self: bool = False
    excluded: DataFrame | None = None
    decimals: int = defaults.RANK_DECIMALS


def extract_vectors(rows: ArrowRows, is_cosine: bool) -> Vectors:
    """Convert the `id, features` columns of Arrow rows to `Vectors`."""
    return Vectors.of(
        np.asarray(rows["id"]), arrays.to_matrix(rows["features"]), is_cosine
    )


def build_target_block(rows: ArrowRows, is_cosine: bool) -> Vectors:
    """Build a block of target vectors sorted by id, which is the tie-breaking order."""
    return extract_vectors(rows.sort_by("id"), is_cosine)


def top_in_block(
    rows: ArrowRows,
    block: Vectors,
    k: int,
    skip_self: bool,
    decimals: int,
    match_fn: Callable = best_matches,
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` matches for queries given as `id, features, floor` and an optional `excluded` array of target ids."""
    if not (rows.num_rows and len(block.ids)):
        return
    queries = extract_vectors(rows, block.is_cosine)
    exclusions = None
    if "excluded" in rows.schema.names:
        positions = arrays.find(block.ids, arrays.values(rows["excluded"]))
        exclusions = np.split(
            positions, np.cumsum(arrays.lengths(rows["excluded"]))[:-1]
        )
    if skip_self:
        self_positions = arrays.find(block.ids, queries.ids)[:, None]
        exclusions = (
            list(self_positions)
            if exclusions is None
            else list(map(np.append, exclusions, self_positions))
        )
    for query_indices, (row, column, score) in match_fn(
        queries, block, k, np.asarray(rows["floor"]), exclusions, decimals
    ):
        matched_rows, sizes = np.unique(row, return_counts=True)
        yield _build_lists_batch(
            queries.ids[query_indices[matched_rows]], block.ids[column], score, sizes
        )


def sort_and_truncate_lists(
    rows: pa.RecordBatch, k: int, decimals: int
) -> pa.RecordBatch:
    """Sort match lists concatenated from several blocks and keep the top `k` of each."""
    sizes = arrays.lengths(rows["match_ids"])
    match_ids = arrays.values(rows["match_ids"])
    scores = arrays.values(rows["scores"])
    id_order = np.argsort(match_ids)
    row = np.repeat(np.arange(rows.num_rows), sizes)[id_order]
    top_indices = id_order[
        arrays.top_k_per_row(row, arrays.rank_key(scores[id_order], decimals), k)
    ]
    sizes = np.minimum(sizes, k)
    return _build_lists_batch(
        rows["id"], match_ids[top_indices], scores[top_indices], sizes
    )


def pairs_in_block(
    rows: ArrowRows, block: Vectors, floor: float, only_higher_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Yield query-target pairs scoring at least `floor`, optionally only those where the target has the higher id."""
    if not (rows.num_rows and len(block.ids)):
        return
    queries = extract_vectors(rows, block.is_cosine)
    start_positions = (
        np.searchsorted(block.ids, queries.ids, "right") if only_higher_ids else None
    )
    for row, column, score in find_matches_above_threshold(
        queries, block, floor, start_positions
    ):
        yield pa.record_batch(
            [queries.ids[row], block.ids[column], score], ["id", "match_id", "score"]
        )


def _build_lists_batch(
    ids: np.ndarray | pa.Array,
    match_ids: np.ndarray,
    scores: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    lists = {
        "match_ids": arrays.to_list_array(match_ids, sizes),
        "scores": arrays.to_list_array(scores, sizes),
    }
    return pa.record_batch({"id": ids, **lists})
