"""Approximate nearest neighbour search with a probe count calibrated on the input data."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from reelrank.functions.vectors import is_nonzero_vector
from reelrank.kernels import arrays
from reelrank.operators.ranking import score_order, explode_with_rank, top_k
from reelrank.operators.search.blocks import (
    LISTS_SCHEMA,
    Ask,
    build_target_block,
    top_in_block,
    extract_vectors,
)
from reelrank.operators.search.broadcast import BroadcastIndex
from reelrank.operators.search.cells import (
    CellIndex,
    hash_sample,
    drop_excess_duplicate_vectors,
)
from reelrank.runtime import run_concurrently

RECALL = 0.97
MIN_CELL_ROWS = 128
CALIBRATION_QUERIES = 512


def approximate_top(
    queries: DataFrame, targets: DataFrame, request: Ask, is_cosine: bool, recall: float
) -> DataFrame:
    """Approximate an index's `top`, probing only as many cells per query as needed to reach the target `recall`.

    Lists are full-length and scores are exact; only the choice of matches is approximate. Results are deterministic.
    """
    targets = drop_excess_duplicate_vectors(targets, request)
    n_targets = targets.count()
    if n_targets <= MIN_CELL_ROWS:
        return BroadcastIndex(targets, is_cosine).top(queries, request)
    nonzero_queries = queries.where(is_nonzero_vector(col("features"))).withColumn(
        "floor", lit(float(request.floor))
    )
    index, sample = run_concurrently(
        targets.sparkSession,
        lambda: CellIndex(
            targets, is_cosine, n_targets, max(MIN_CELL_ROWS, 4 * math.isqrt(n_targets))
        ),
        lambda: hash_sample(
            nonzero_queries, nonzero_queries.count(), CALIBRATION_QUERIES
        )
        .toArrow()
        .sort_by("id"),
    )
    return index.top(
        queries,
        request,
        _calibrate_probe_count(index, sample, request, is_cosine, recall),
    )


def _calibrate_probe_count(
    index: CellIndex, sample: pa.Table, request: Ask, is_cosine: bool, recall: float
) -> int:
    """Return the probe count that reaches `recall` on the sample, computing ground truth in one pass over the targets."""
    k = request.k
    skip_self = request.skip_self
    decimals = request.decimals

    def search_partition(batches):
        for batch in batches:
            yield from top_in_block(
                sample, build_target_block(batch, is_cosine), k, skip_self, decimals
            )

    matches = explode_with_rank(
        index.members.mapInArrow(search_partition, LISTS_SCHEMA),
        match_id="match_ids",
        score="scores",
    )
    ground_truth = top_k(
        matches, ["id"], score_order("score", "match_id", decimals), k
    ).select("id", "match_id")
    # Safe to broadcast: the ground truth has at most CALIBRATION_QUERIES * k rows.
    match_cells = (
        index.members.select(col("id").alias("match_id"), "cell")
        .join(broadcast(ground_truth), "match_id")
        .toArrow()
    )
    if not match_cells.num_rows:
        return 1
    cell_ranks = np.argsort(
        index.cells.by_promise(extract_vectors(sample, is_cosine)), axis=1
    )
    query_indices = arrays.find(np.asarray(sample["id"]), np.asarray(match_cells["id"]))
    match_cell_ranks = cell_ranks[query_indices, np.asarray(match_cells["cell"])]
    return int(np.quantile(match_cell_ranks, recall, method="higher")) + 1
