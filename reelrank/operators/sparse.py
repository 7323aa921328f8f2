"""A block-partitioned sparse matrix for iterative algorithms, partitioned once and reused in every step.

Entries are hash-partitioned into row blocks. Oversized rows are split into parts whose partial sums are merged later,
so a skewed id affects neither task size nor the result. Each step transfers only the vectors: by broadcast if their
count is known to be small, through shared storage if they fit in memory on every core, and otherwise by shuffle.

A block needs almost as many vectors as it has entries, and transferring a vector costs far more than using it. Blocks
are therefore assigned to partition groups (the `lane` column), and each vector is read or shuffled once per group.
A task decompresses its group's blocks one at a time.
"""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reelrank.kernels import arrays
from reelrank.kernels.compact import decompress_and_concat, deflated, decompress_array
from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.lanes import Batches, PartitionGroups
from reelrank.runtime import MAX_TASKS, freeing_shuffles, materialize, rolling_scratch

BLOCK_ENTRIES = 500_000
# 32 MB of doubles, summed over all steps of an iterative computation.
MAX_BROADCAST_NUMBERS = 4_000_000
# 640 MB of doubles, held in memory by every core during a step.
MAX_READ_VALUES = 80_000_000
# Size limits per partition group. A compressed entry takes about four bytes.
ENTRIES_PER_PARTITION_GROUP = 100_000_000
LANE_VECTORS = 8_000_000

_MIN_BLOCK_ENTRIES = 50_000
_MIN_PARTITION_GROUPS = 4
_PARTS_PER_BLOCK = 4
_ENTRIES_PER_CHUNK = 500_000
_VECTORS_PER_CHUNK = 20_000
_ARRAY_DTYPES = {
    "ids": "i8",
    "sizes": "i8",
    "is_part": "?",
    "columns": "i8",
    "codes": "i4",
    "weights": "f8",
}
_SUMS_SCHEMA = "id bigint, is_part boolean, features array<double>"
_VECTOR_CHUNK_SCHEMA = "target int, vector_ids binary, features binary"
_STORED_CHUNK_SCHEMA = "is_part boolean, vector_ids binary, features binary"

# Maps (vectors, weights, row sizes) to per-row sums. Vectors and weights both have one column per entry.
AggregateFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Maps fully aggregated row sums to the rows' new vectors.
FinalizeFn = Callable[[np.ndarray], np.ndarray]
# Sorted ids, each id's row index in the vector matrix, and the vector matrix.
_VectorLookup = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _VectorChunks:
    """Stored vectors, serialized as one chunk per row."""

    rows: DataFrame
    n_vectors: int


@dataclass(frozen=True)
class Vectors:
    """Rows of `id, features`: an Arrow table to broadcast, chunks in shared storage or a DataFrame to shuffle."""

    spark: SparkSession
    held: pa.Table | _VectorChunks | DataFrame
    width: int
    store: Callable[[DataFrame], DataFrame]

    def rows(self) -> DataFrame:
        if isinstance(self.held, _VectorChunks):
            return self.held.rows.mapInArrow(
                _deserialize_vectors, "id bigint, features array<double>"
            )
        return (
            self.held
            if isinstance(self.held, DataFrame)
            else self.spark.createDataFrame(self.held)
        )

    def total(self, summary_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum a 1-D summary, such as the column sums, across batches of vectors. Requires at least one vector."""
        if isinstance(self.held, pa.Table):
            return summary_fn(arrays.to_matrix(self.held["features"]))

        def compute_summaries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                summary = summary_fn(arrays.to_matrix(batch["features"]))
                yield pa.record_batch({"at": np.arange(len(summary)), "term": summary})

        df, decode = (
            (self.held.rows, _deserialize_vectors)
            if isinstance(self.held, _VectorChunks)
            else (self.held, iter)
        )
        terms = df.mapInArrow(
            lambda batches: compute_summaries(decode(batches)), "at bigint, term double"
        )
        return np.array(
            [term for _, term in sorted(terms.groupBy("at").sum("term").collect())]
        )


@contextmanager
def iterating(
    first: DataFrame, width: int, n_vectors: int, per_step: int | None = None
) -> Iterator[Vectors]:
    """Start an iterative computation from a DataFrame of ids and initial vectors of length `width`.

    `n_vectors` is the total number of vectors produced by all steps, and `per_step` is the maximum per step, if known.
    Only the last two steps' vectors are readable, and only inside the `with` block; older files are deleted.
    """
    spark = first.sparkSession
    first = first.toDF("id", "features")
    with rolling_scratch(spark, keep=2) as store:
        if width * n_vectors <= MAX_BROADCAST_NUMBERS:
            data = first.toArrow()
        elif (per_step or n_vectors) <= min(LANE_VECTORS, MAX_READ_VALUES // width):
            data = _VectorChunks(
                store(first.mapInArrow(_serialize_vectors, _STORED_CHUNK_SCHEMA)),
                first.count(),
            )
        else:
            data = first
        yield Vectors(spark, data, width, store)


class SparseMatrix(ExitStack):
    """A sparse matrix of (row id, column id, weights...) entries, stored in blocks. Use it as a context manager.

    The weights of duplicate entries are summed.
    Blocks are written to shared storage, so losing an executor only requires recomputing its share of one step.
    """

    def __init__(self, entries: DataFrame):
        super().__init__()
        self._spark = spark = entries.sparkSession
        weight_cols = [f"weight_{i}" for i in range(len(entries.columns) - 2)]
        entries = entries.toDF("id", "column", *weight_cols)
        sizes = entries.groupBy("id").count()
        self.n_rows, n_entries, max_row_size = (
            sizes.agg(count("*"), F.sum("count"), F.max("count")).fillna(0).first()
        )

        parallelism = min(
            spark.sparkContext.defaultParallelism, n_entries // _MIN_BLOCK_ENTRIES + 1
        )
        n_blocks = max(parallelism, math.ceil(n_entries / BLOCK_ENTRIES))
        part_size = BLOCK_ENTRIES // _PARTS_PER_BLOCK
        self._n_blocks = n_blocks
        self._n_entries = n_entries
        self._has_parts = max_row_size > part_size
        if self._has_parts:
            skewed_rows = sizes.select(
                "id", ceil(col("count") / part_size).alias("n_parts")
            ).where("n_parts > 1")
            salted = entries.join(
                broadcast_if_small(materialize(skewed_rows)), "id", "left"
            )
            salted = salted.withColumn("part", pmod(xxhash64("column"), "n_parts"))
        else:
            salted = entries.withColumn("part", lit(None).cast("bigint"))
        block = (pmod(xxhash64("id"), n_blocks) + zeroifnull("part")) % n_blocks
        salted = salted.select(
            block.alias("block"),
            "id",
            "column",
            isnotnull("part").alias("is_part"),
            *weight_cols,
        )
        chunks = salted.mapInArrow(
            _serialize_entry_chunks, "block int, cells array<binary>"
        )
        blocks = chunks.repartitionById(min(n_blocks, MAX_TASKS), "block").groupBy(
            "block"
        )

        schema = ", ".join(["block int", *(f"{name} binary" for name in _ARRAY_DTYPES)])
        self._stored = PartitionGroups(blocks.applyInArrow(_pack_block, schema))
        self._blocks = self._stored.rows
        self._placed: dict[bool, tuple[int, DataFrame, DataFrame | None]] = {}
        self._placing = threading.Lock()

    def step(
        self, vectors: Vectors, aggregate: AggregateFn, finalize: FinalizeFn
    ) -> Vectors:
        """Compute each row's vector from the column vectors. Missing column vectors are treated as zeros."""
        if isinstance(vectors.held, pa.Table):
            return replace(
                vectors, held=self._step_by_broadcast(vectors.held, aggregate, finalize)
            )
        if isinstance(vectors.held, _VectorChunks):
            return replace(
                vectors, held=self._step_by_reading(vectors, aggregate, finalize)
            )
        with freeing_shuffles(self._spark):
            return replace(
                vectors, held=self._step_by_shuffle(vectors, aggregate, finalize)
            )

    def _step_by_broadcast(
        self, vectors: pa.Table, aggregate: AggregateFn, finalize: FinalizeFn
    ) -> pa.Table:
        lookup = _build_vector_lookup(
            np.asarray(vectors["id"]), arrays.to_matrix(vectors["features"])
        )
        broadcast_lookup = self._spark.sparkContext.broadcast(lookup)

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield _visit(
                        batch.slice(i, 1), broadcast_lookup.value, aggregate, finalize
                    )

        sums = self._blocks.mapInArrow(process_blocks, _SUMS_SCHEMA).toArrow()
        broadcast_lookup.destroy()
        partials = sums.filter(sums["is_part"]).sort_by("id")
        complete = sums.filter(~np.asarray(sums["is_part"])).select(["id", "features"])
        if not partials.num_rows:
            return complete
        starts = arrays.run_starts(np.asarray(partials["id"]))
        merged = finalize(
            np.add.reduceat(arrays.to_matrix(partials["features"]), starts)
        )
        return pa.concat_tables(
            [
                complete,
                pa.table(
                    [partials["id"].take(starts), _matrix_to_list_array(merged)],
                    schema=complete.schema,
                ),
            ]
        )

    def _step_by_reading(
        self, vectors: Vectors, aggregate: AggregateFn, finalize: FinalizeFn
    ) -> _VectorChunks:
        shape = vectors.held.n_vectors, vectors.width

        def process_group(block_batches: Batches, parcels: Batches) -> Batches:
            lookup = _load_stored_vectors(parcels, *shape)
            for block in (
                batch.slice(i, 1)
                for batch in block_batches
                for i in range(batch.num_rows)
            ):
                sums = _visit(block, lookup, aggregate, finalize)
                n_complete = sums["is_part"].false_count
                if n_complete:
                    yield _serialize_vector_chunk(sums.slice(0, n_complete))
                yield from (
                    _serialize_vector_chunk(sums.slice(i, 1), is_part=True)
                    for i in range(n_complete, sums.num_rows)
                )

        def merge_partial_sums(parcels: pa.Table) -> pa.Table:
            partials = pa.Table.from_batches(_deserialize_vectors(parcels.to_batches()))
            vector = finalize(
                arrays.to_matrix(partials["features"]).sum(axis=0, keepdims=True)
            )
            return pa.Table.from_batches(
                [
                    _serialize_vector_chunk(
                        pa.table(
                            {
                                "id": partials["id"][:1],
                                "features": _matrix_to_list_array(vector),
                            }
                        )
                    )
                ]
            )

        stored = vectors.store(
            self._stored.map(process_group, [vectors.held.rows], _STORED_CHUNK_SCHEMA)
        )
        if self._has_parts:
            merged = (
                stored.where("is_part")
                .groupBy("vector_ids")
                .applyInArrow(merge_partial_sums, _STORED_CHUNK_SCHEMA)
            )
            stored = stored.where("NOT is_part").union(materialize(merged))
        return _VectorChunks(stored, self.n_rows)

    def _step_by_shuffle(
        self, vectors: Vectors, aggregate: AggregateFn, finalize: FinalizeFn
    ) -> DataFrame:
        sums = vectors.store(self.shuffled_sums(vectors, aggregate, finalize))
        complete = sums.where("NOT is_part").drop("is_part")
        if not self._has_parts:
            return complete

        def finalize_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "features": _matrix_to_list_array(
                            finalize(arrays.to_matrix(batch["sums"]))
                        ),
                    }
                )

        terms = sums.where("is_part").select(
            "id", posexplode("features").alias("at", "term")
        )
        terms = terms.groupBy("id", "at").agg(F.sum("term").alias("term"))
        merged = terms.groupBy("id").agg(
            sort_array(collect_list(struct("at", "term")))["term"].alias("sums")
        )
        return complete.union(merged.mapInArrow(finalize_rows, complete.schema))

    def shuffled_sums(
        self, vectors: Vectors, aggregate: AggregateFn, finalize: FinalizeFn
    ) -> DataFrame:
        """Build the query plan for a shuffle-based step, used for large numbers of vectors.

        If all vectors fit in one partition group, the groups are large enough that each needs nearly every vector,
        so the vectors are replicated to all groups instead of routed.
        """
        vectors_df, width = vectors.rows(), vectors.width
        n_groups, blocks, routes = self._lanes(
            is_routed=vectors_df.count() > LANE_VECTORS
        )

        def process_group(group_blocks: pa.Table, vector_chunks: pa.Table) -> pa.Table:
            lookup = _load_shuffled_vectors(vector_chunks, width)
            sums = [
                _visit(group_blocks.slice(i, 1), lookup, aggregate, finalize)
                for i in range(group_blocks.num_rows)
            ]
            return pa.Table.from_batches(
                sums,
                _build_sums_batch(
                    np.empty(0, "i8"), np.empty(0, "?"), np.empty((0, 0))
                ).schema,
            )

        if routes is None:
            chunks = vectors_df.withColumn("target", lit(0)).mapInArrow(
                _serialize_vectors_by_target, _VECTOR_CHUNK_SCHEMA
            )
            chunks = chunks.withColumn(
                "target", explode(sequence(lit(0), lit(n_groups - 1)))
            )
        else:
            routed = routes.join(
                vectors_df.repartition(n_groups, "id").hint("merge"), "id"
            )
            routed = routed.select(explode("targets").alias("target"), "id", "features")
            chunks = routed.mapInArrow(
                _serialize_vectors_by_target, _VECTOR_CHUNK_SCHEMA
            )
        grouped_chunks = chunks.repartitionById(n_groups, "target").groupBy("target")
        return (
            blocks.groupBy("lane")
            .cogroup(grouped_chunks)
            .applyInArrow(process_group, _SUMS_SCHEMA)
        )

    def _lanes(self, is_routed: bool) -> tuple[int, DataFrame, DataFrame | None]:
        """Return the partition group count, the groups' blocks and, if routed, the groups that need each column.

        Both DataFrames are cached after partitioning, so no step has to shuffle them.
        """
        with self._placing:
            if is_routed not in self._placed:
                n_required = math.ceil(
                    self._n_entries
                    / (LANE_VECTORS if is_routed else ENTRIES_PER_PARTITION_GROUP)
                )
                n_groups = min(
                    max(_MIN_PARTITION_GROUPS, n_required), self._n_blocks, MAX_TASKS
                )
                assigned_blocks, routes = (
                    self._blocks.withColumn("lane", col("block") % n_groups),
                    None,
                )
                blocks = self._cached(
                    assigned_blocks.repartitionById(
                        n_groups, "lane"
                    ).sortWithinPartitions("lane")
                )
                if is_routed:
                    required_ids = assigned_blocks.select("lane", "columns").mapInArrow(
                        _list_required_vectors, "id bigint, target int"
                    )
                    routes = (
                        required_ids.repartition(n_groups, "id")
                        .groupBy("id")
                        .agg(collect_set("target"))
                    )
                    routes = self._cached(
                        routes.toDF("id", "targets").sortWithinPartitions("id")
                    )
                self._placed[is_routed] = n_groups, blocks, routes
            return self._placed[is_routed]

    def _cached(self, rows: DataFrame) -> DataFrame:
        self.callback(rows.persist().unpersist)
        rows.count()
        return rows


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of about `n_rows` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _serialize_entry_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entries in _chunk_batches(batches, _ENTRIES_PER_CHUNK):
        blocks, ids, columns, is_part, *weights = map(np.asarray, entries.columns)
        weights, groups = np.column_stack(weights).astype(
            float
        ), arrays.positions_by_value(blocks)
        blobs = [
            list(
                map(
                    deflated,
                    _sum_duplicate_entries(
                        ids[idx], columns[idx], is_part[idx], weights[idx]
                    ),
                )
            )
            for idx in groups
        ]
        yield pa.record_batch(
            {
                "block": pa.array([blocks[idx[0]] for idx in groups], pa.int32()),
                "cells": blobs,
            }
        )


def _sum_duplicate_entries(
    ids: np.ndarray, columns: np.ndarray, is_part: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort entries by row and column, and merge duplicates by summing their weights."""
    order = np.lexsort((columns, ids))
    ids, columns = ids[order], columns[order]
    starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (columns[1:] != columns[:-1]))
    )
    return (
        ids[starts],
        columns[starts],
        is_part[order[starts]],
        np.add.reduceat(weights[order], starts),
    )


def _pack_block(parcels: pa.Table) -> pa.Table:
    """Pack a block's entries into one row of compressed arrays, sorted so that sums do not depend on input order.

    Matrix rows of equal size are stored contiguously to allow vectorized processing.
    """
    ids, columns, is_part, weights = decompress_and_concat(
        parcels["cells"].to_pylist(), "i8", "i8", "?", "f8"
    )
    ids, columns, is_part, weights = _sum_duplicate_entries(
        ids, columns, is_part, weights.reshape(len(ids), -1)
    )
    starts = arrays.run_starts(ids)
    sizes = np.diff(starts, append=len(ids))
    size_order = np.argsort(sizes, kind="stable")
    starts = starts[size_order]
    sizes = sizes[size_order]
    entry_idx = arrays.concat_ranges(starts, sizes)
    packed = (
        ids[starts],
        sizes,
        is_part[starts],
        *np.unique(columns[entry_idx], return_inverse=True),
        weights[entry_idx].T,
    )
    return pa.table(
        {
            "block": parcels["block"][:1],
            **{name: [deflated(array)] for name, array in zip(_ARRAY_DTYPES, packed)},
        }
    )


def _list_required_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        columns = decompress_array(block["columns"], "i8")
        yield pa.record_batch(
            {"id": columns, "target": np.full(len(columns), block["lane"], np.int32)}
        )


def _serialize_vectors_by_target(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in _chunk_batches(batches, _VECTORS_PER_CHUNK):
        targets, ids, features = (
            np.asarray(rows["target"]),
            np.asarray(rows["id"]),
            arrays.to_matrix(rows["features"]),
        )
        groups = arrays.positions_by_value(targets)
        blobs = [deflated(ids[idx]) for idx in groups], [
            deflated(features[idx].T) for idx in groups
        ]
        yield pa.record_batch(
            [targets[[idx[0] for idx in groups]], *blobs],
            ["target", "vector_ids", "features"],
        )


def _load_shuffled_vectors(parcels: pa.Table, width: int) -> _VectorLookup:
    ids = [decompress_array(blob.as_py(), "i8") for blob in parcels["vector_ids"]]
    vectors = np.empty((sum(map(len, ids)), width))
    start = 0
    for chunk_ids, blob in zip(ids, parcels["features"]):
        vectors[start : start + len(chunk_ids)] = (
            decompress_array(blob.as_py(), "f8").reshape(width, -1).T
        )
        start += len(chunk_ids)
    return _build_vector_lookup(np.concatenate([np.empty(0, np.int64), *ids]), vectors)


def _serialize_vector_chunk(
    rows: pa.Table | pa.RecordBatch, is_part: bool = False
) -> pa.RecordBatch:
    ids = np.asarray(rows["id"], "<i8")
    features = np.asarray(arrays.values(rows["features"]), "<f8")
    return pa.record_batch(
        {
            "is_part": [is_part],
            "vector_ids": [ids.tobytes()],
            "features": [features.tobytes()],
        }
    )


def _serialize_vectors(batches: Batches) -> Batches:
    return map(_serialize_vector_chunk, _chunk_batches(batches, _VECTORS_PER_CHUNK))


def _deserialize_vectors(batches: Batches) -> Batches:
    for batch in batches:
        for ids_blob, features_blob in zip(batch["vector_ids"], batch["features"]):
            ids = np.frombuffer(ids_blob.as_py(), "<i8")
            features = np.frombuffer(features_blob.as_py(), "<f8")
            yield pa.record_batch(
                {
                    "id": ids,
                    "features": _matrix_to_list_array(features.reshape(len(ids), -1)),
                }
            )


def _load_stored_vectors(parcels: Batches, n_vectors: int, width: int) -> _VectorLookup:
    ids = np.empty(n_vectors, np.int64)
    vectors = np.empty((n_vectors, width))
    end = 0
    for batch in _deserialize_vectors(parcels):
        start, end = end, end + batch.num_rows
        ids[start:end], vectors[start:end] = batch["id"], arrays.to_matrix(
            batch["features"]
        )
    return _build_vector_lookup(ids[:end], vectors[:end])


def _visit(
    block: pa.Table | pa.RecordBatch,
    known: _VectorLookup,
    aggregate: AggregateFn,
    finalize: FinalizeFn,
) -> pa.RecordBatch:
    """Compute new vectors for a block's complete rows and partial sums for its split rows."""
    ids, sizes, is_part, columns, codes, weights = (
        decompress_array(block[name][0].as_py(), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    )
    vector_ids, positions, vectors = known
    match_idx = arrays.find(vector_ids, columns)
    column_vectors = (
        vectors.take(positions[match_idx], axis=0)
        if len(vectors)
        else np.empty((len(columns), vectors.shape[1]))
    )
    column_vectors[match_idx < 0] = 0
    sums = aggregate(
        column_vectors.take(codes, axis=0).T, weights.reshape(-1, len(codes)), sizes
    )
    order = np.argsort(is_part, kind="stable")
    return _build_sums_batch(
        ids[order], is_part[order], finalize(sums[~is_part]), sums[is_part]
    )


def _build_sums_batch(
    ids: np.ndarray, is_part: np.ndarray, *matrices: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": ids,
            "is_part": is_part,
            "features": pa.concat_arrays(map(_matrix_to_list_array, matrices)),
        }
    )


def _build_vector_lookup(ids: np.ndarray, vectors: np.ndarray) -> _VectorLookup:
    order = np.argsort(ids)
    return ids[order], order, vectors


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(matrix.ravel(), np.full(*matrix.shape))
