"""Vector search for target sets of any size: cluster targets into cells and route queries only to candidate cells.

Scores within a cell are bounded above by `query . centre + |query| * radius`. A query first probes its top-ranked
cells. The k-th best score found there becomes its score floor, and the query then probes only the remaining cells
whose upper bound meets that floor. This search is exact. Limiting probes to the top-ranked cells makes it approximate.

Cells are sized to fill a task, so that bound is too loose to prune many cosine comparisons. Two more bounds help: a
cell is skipped if its boundary is farther away than the floor allows, and within a cell only narrow regions are compared.

To handle skew, the targets of a large cell are split into pieces and the queries of a hot cell into shards, so both
inputs of a task are bounded regardless of the vector distribution.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelrank.kernels import arrays
from reelrank.kernels.clustering import fit_centres, nearest_centres
from reelrank.kernels.matching import Vectors, best_matches, best_matches_above
from reelrank.operators.joins import skew_join, filter_by_batch_keys
from reelrank.operators.ranking import to_lists, explode_with_rank, top_k
from reelrank.operators.search import blocks
from reelrank.operators.search.blocks import (
    LISTS_SCHEMA,
    PAIRS_SCHEMA,
    Ask,
    build_target_block,
    extract_vectors,
)
from reelrank.runtime import materialize, repartition_across_cores, task_count

MAX_CELLS = 4096
SAMPLE_ROWS_PER_CELL = 48
CELL_SPLIT_ROWS = 131_072
SHARD_ROWS = 32_768
_SLICE_ROWS = 512
_TASK_KEY = ["cell", "piece", "shard"]


@dataclass(frozen=True)
class Cells:
    """The centre, radius and size of each of at most `MAX_CELLS` cells."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def by_promise(self, queries: Vectors) -> np.ndarray:
        """Return each query's cell indices sorted by descending dot product with the centre, empty cells last."""
        centre_scores = queries.points @ self.centres.T
        return np.argsort(
            -np.where(self.sizes > 0, centre_scores, -np.inf), axis=1, kind="stable"
        )

    def home(self, queries: Vectors, n_targets: int) -> np.ndarray:
        """Return a query-by-cell mask of the top-ranked cells needed to cover `n_targets` targets."""
        order = self.by_promise(queries)
        mask = np.zeros(order.shape, bool)
        np.put_along_axis(
            mask,
            order,
            np.cumsum(self.sizes[order], axis=1) - self.sizes[order] < n_targets,
            axis=1,
        )
        return mask & (self.sizes > 0)

    def in_reach(
        self, queries: Vectors, floors: np.ndarray, probes: int | None = None
    ) -> np.ndarray:
        """Return a query-by-cell mask of the cells that may meet a query's floor, among its top `probes` cells."""
        padded_radii = self.radii + 1e-9 * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        mask = (
            queries.points @ self.centres.T + np.outer(queries.norms, padded_radii)
            >= floors[:, None]
        )
        if queries.is_cosine:
            mask &= self._borders_within(
                queries, np.sqrt(2 - 2 * np.clip(floors, -1, 1))
            )
        if probes is not None:
            np.put_along_axis(mask, self.by_promise(queries)[:, probes:], False, axis=1)
        return mask & (self.sizes > 0)

    def _borders_within(self, queries: Vectors, distances: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask of the cells whose boundary may be within `distances` of the query.

        A target is closer to its own centre than to the query's, so it lies beyond the hyperplane bisecting the two.
        """
        squared_norms = (self.centres**2).sum(axis=1)
        closeness = queries.points @ self.centres.T - squared_norms / 2
        nearest = closeness.argmax(axis=1)
        centre_distances = np.sqrt(
            np.maximum(
                squared_norms[nearest, None]
                + squared_norms
                - 2 * self.centres[nearest] @ self.centres.T,
                0,
            )
        )
        return (
            closeness.max(axis=1, keepdims=True) - closeness
            <= distances[:, None] * centre_distances + 1e-6
        )


def hash_sample(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` of the `n_rows` rows in a deterministic pseudorandom order."""
    id_hash = pmod(xxhash64("id"), lit(2**52))
    return (
        df.where(id_hash < 2.0**52 * 2 * sample_size / max(n_rows, 1))
        .orderBy(id_hash, "id")
        .limit(sample_size)
    )


def drop_excess_duplicate_vectors(targets: DataFrame, params: Ask) -> DataFrame:
    """Keep only the k + 1 lowest ids for each distinct vector, unless the search has exclusions.

    Identical vectors tie and ties go to the lower id, so without exclusions the rest can never be matches.
    """
    if params.excluded is not None:
        return targets
    return materialize(
        top_k(targets, ["features"], [col("id")], params.k + 1).drop("rank")
    )


class CellIndex:
    """Index that stores targets by cell in shared storage. The driver collects only a bounded sample and cell stats."""

    def __init__(
        self,
        targets: DataFrame,
        is_cosine: bool,
        n_targets: int,
        cell_rows: int,
        piece_rows: int = CELL_SPLIT_ROWS,
        shard_rows: int = SHARD_ROWS,
    ):
        self._spark = targets.sparkSession
        self._is_cosine = is_cosine
        self._piece_rows = piece_rows
        self._shard_rows = shard_rows
        n_cells = min(MAX_CELLS, math.ceil(n_targets / cell_rows))
        sample = hash_sample(
            targets, n_targets, n_cells * SAMPLE_ROWS_PER_CELL
        ).toArrow()
        centres = fit_centres(extract_vectors(sample, is_cosine).points, n_cells)

        def assign_cells(batches):
            for batch in batches:
                points = extract_vectors(batch, is_cosine).points
                cell = nearest_centres(points, centres)
                distance = np.linalg.norm(points - centres[cell], axis=1)
                yield batch.append_column("cell", pa.array(cell)).append_column(
                    "distance", pa.array(distance)
                )

        self.members = materialize(
            targets.select("id", "features").mapInArrow(
                assign_cells,
                "id bigint, features array<double>, cell bigint, distance double",
            )
        )
        radii = np.zeros(len(centres))
        sizes = np.zeros(len(centres), np.int64)
        for cell, radius, size in (
            self.members.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
        ):
            radii[cell], sizes[cell] = radius, size
        self.cells = Cells(centres, radii, sizes)

    def top(
        self, queries: DataFrame, params: Ask, probes: int | None = None
    ) -> DataFrame:
        """Return each query's top-k targets as `id, match_ids, scores`; exact unless `probes` limits the cells searched.

        Excluded pairs rarely rank in the top k, so the search first fetches 2k matches and post-filters them.
        Only queries left with too few matches are retried with their exclusions pushed down to the cells.
        """
        if params.excluded is None:
            return self._top(queries, params, probes)
        overfetched = self._top(
            queries, replace(params, k=2 * params.k, excluded=None), probes
        )
        overfetched = overfetched.withColumn(
            "is_all", F.size("match_ids") < 2 * params.k
        )
        matches = explode_with_rank(overfetched, match_id="match_ids", score="scores")
        allowed = matches.join(
            params.excluded.distinct(), ["id", "match_id"], "left_anti"
        )
        lists = to_lists(
            allowed, ["id", "is_all"], match_ids="match_id", scores="score"
        )
        top_k_cols = (
            F.slice(name, 1, params.k).alias(name) for name in ("match_ids", "scores")
        )
        completed = materialize(
            lists.where(col("is_all") | (F.size("match_ids") >= params.k)).select(
                "id", *top_k_cols
            )
        )
        retry_queries = materialize(queries.join(completed, "id", "left_anti"))
        if retry_queries.isEmpty():
            return completed
        excluded = materialize(
            filter_by_batch_keys(params.excluded, retry_queries, "id")
        )
        return completed.union(
            self._top(retry_queries, replace(params, excluded=excluded), probes)
        )

    def _top(self, queries: DataFrame, params: Ask, probes: int | None) -> DataFrame:
        cells = self.cells
        k = params.k
        skip_self = params.skip_self
        decimals = params.decimals

        def search_near(batch, block):
            return blocks.top_in_block(batch, block, k, skip_self, decimals)

        far_match_fn = best_matches_above if self._is_cosine else best_matches

        def search_far(batch, block):
            return blocks.top_in_block(
                batch, block, k, skip_self, decimals, far_match_fn
            )

        def select_far_cells(batch, vectors):
            mask = cells.in_reach(vectors, np.asarray(batch["floor"]), probes)
            mask[
                np.repeat(np.arange(len(mask)), arrays.lengths(batch["cells"])),
                arrays.values(batch["cells"]),
            ] = False
            return mask

        floor = lit(float(params.floor))
        near_queries = self._route(
            queries.withColumn("floor", floor),
            lambda batch, vectors: cells.home(vectors, 2 * k + 1),
        )
        near_matches = materialize(
            _merge_top_k_lists(
                self._visit(near_queries, search_near, LISTS_SCHEMA, params.excluded),
                k,
                decimals,
            )
        )
        # Ties go to the lower id, so the floor needs a margin that admits every score tied with the k-th.
        kth_floors = near_matches.select(
            "id", (get("scores", k - 1) - 2 * 10.0**-decimals).alias("reached")
        )
        far_queries = near_queries.join(kth_floors, "id", "left").withColumn(
            "floor", greatest(floor, "reached")
        )
        far_matches = self._visit(
            self._route(far_queries, select_far_cells),
            search_far,
            LISTS_SCHEMA,
            params.excluded,
        )
        return _merge_top_k_lists(near_matches.union(far_matches), k, decimals)

    def pairs_above(self, floor: float) -> DataFrame:
        """Return each unordered pair of targets scoring at least `floor` as `id, match_id, score`.

        Each target is compared with the higher ids in its own cell, then routed only to cells with a higher index.
        """
        cells = self.cells
        queries = self.members.withColumn("floor", lit(float(floor)))

        def select_higher_cells(batch, vectors):
            is_higher = np.arange(len(cells.sizes)) > np.asarray(batch["cell"])[:, None]
            return is_higher & cells.in_reach(vectors, np.asarray(batch["floor"]))

        find_pairs = partial(blocks.pairs_in_block, floor=floor)
        same_cell_pairs = self._visit(
            queries.withColumn("cells", array("cell")),
            partial(find_pairs, only_higher_ids=True),
            PAIRS_SCHEMA,
        )
        return same_cell_pairs.union(
            self._visit(
                self._route(queries, select_higher_cells),
                partial(find_pairs, only_higher_ids=False),
                PAIRS_SCHEMA,
            )
        )

    def _route(
        self,
        queries: DataFrame,
        select_cells: Callable[[pa.RecordBatch, Vectors], np.ndarray],
    ) -> DataFrame:
        """Materialize each query with the array of cells chosen for it by `select_cells`."""
        is_cosine = self._is_cosine

        def route_partition(batches):
            for batch in _slice_batches(batches):
                mask = select_cells(batch, extract_vectors(batch, is_cosine))
                cell_ids = arrays.to_list_array(np.nonzero(mask)[1], mask.sum(axis=1))
                yield batch.select(["id", "features", "floor"]).append_column(
                    "cells", cell_ids
                )

        schema = "id bigint, features array<double>, floor double, cells array<bigint>"
        return materialize(
            repartition_across_cores(queries, "id").mapInArrow(route_partition, schema)
        )

    def _visit(
        self,
        routed_queries: DataFrame,
        search_fn: Callable,
        schema: str,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `search_fn` to every combination of query shard and target piece within each cell."""
        is_cosine = self._is_cosine
        queries = routed_queries.select(
            "id", "features", "floor", explode("cells").alias("cell")
        )
        layout, n_groups = self._layout(queries)

        def add_salt(df: DataFrame, salt_col: str) -> DataFrame:
            return df.join(broadcast(layout), "cell").withColumn(
                salt_col, pmod(xxhash64("id"), col(f"n_{salt_col}s"))
            )

        def replicate(df: DataFrame, salt_col: str) -> DataFrame:
            return df.withColumn(
                salt_col,
                explode(sequence(lit(0).cast("bigint"), col(f"n_{salt_col}s") - 1)),
            )

        queries = replicate(add_salt(queries, "shard"), "piece")
        targets = add_salt(self.members.drop("distance"), "piece")
        if excluded is not None:
            routed_exclusions = skew_join(
                excluded,
                targets.select(col("id").alias("match_id"), "cell", "piece"),
                "match_id",
            )
            piece_exclusions = routed_exclusions.groupBy("id", "cell", "piece").agg(
                collect_set("match_id").alias("excluded")
            )
            queries = queries.join(piece_exclusions, ["id", "cell", "piece"], "left")

        def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            block = build_target_block(
                table.filter(table["floor"].is_null()), is_cosine
            )
            yield from search_fn(table.filter(table["floor"].is_valid()), block)

        # Union both sides into one group because a cogroup cannot stream its output. Target rows have a null floor.
        combined = queries.unionByName(
            replicate(targets, "shard"), allowMissingColumns=True
        ).drop("n_pieces", "n_shards")
        return (
            combined.repartition(task_count(self._spark, n_groups, 16), *_TASK_KEY)
            .groupBy(_TASK_KEY)
            .applyInArrow(search_group, schema)
        )

    def _layout(self, queries: DataFrame) -> tuple[DataFrame, int]:
        """Return the number of target pieces and query shards per queried cell, and the total number of groups."""
        query_counts = np.zeros(len(self.cells.sizes), np.int64)
        for cell, count in queries.groupBy("cell").count().collect():
            query_counts[cell] = count
        n_pieces = -(-self.cells.sizes // self._piece_rows)
        n_shards = -(-query_counts // self._shard_rows)
        layout = pa.table(
            {
                "cell": np.arange(len(query_counts)),
                "n_pieces": n_pieces,
                "n_shards": n_shards,
            }
        )
        return self._spark.createDataFrame(layout).where("n_shards > 0"), int(
            n_pieces @ n_shards
        )


def _merge_top_k_lists(lists: DataFrame, k: int, decimals: int) -> DataFrame:
    """Merge the per-piece results into one top-k list per query."""
    grouped = lists.groupBy("id").agg(
        collect_list(struct("match_ids", "scores")).alias("parts")
    )
    flattened = grouped.select(
        "id",
        *(flatten(f"parts.{name}").alias(name) for name in ("match_ids", "scores")),
    )
    return flattened.mapInArrow(
        lambda batches: (
            blocks.sort_and_truncate_lists(batch, k, decimals)
            for batch in _slice_batches(batches)
        ),
        LISTS_SCHEMA,
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices, for operations whose memory per query grows with the number of cells."""
    return (
        batch.slice(start, _SLICE_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, _SLICE_ROWS)
    )
