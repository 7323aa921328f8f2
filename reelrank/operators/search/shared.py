"""Vector search for target sets too large for the driver, but known by row count to fit in one core's memory.

Routing queries to cells shuffles a query and a result list per candidate cell, which scales with queries times targets.
Here the targets are written once to shared storage and read by every core, so each query is shuffled only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.kernels import arrays
from reelrank.kernels.matching import Vectors
from reelrank.operators.lanes import Batches, PartitionGroups
from reelrank.operators.search.blocks import LISTS_SCHEMA, Ask, top_in_block
from reelrank.operators.search.broadcast import prepare_single_block_queries
from reelrank.runtime import materialize

# Larger query chunks give tighter bounding cones, which prune more targets.
_CHUNK_BYTES = 32 * 2**20


class SharedIndex:
    """Index that keeps all targets in shared storage, where each group of query partitions reads them as one block."""

    def __init__(self, targets: DataFrame, is_cosine: bool):
        self._is_cosine = is_cosine
        self._target_ids = targets.select(col("id").alias("match_id"))
        self._parcels = materialize(
            targets.mapInArrow(_parcels, "ids binary, features binary")
        )

    def top(self, queries: DataFrame, params: Ask) -> DataFrame:
        """Return the top-k targets for each query as `id, match_ids, scores`."""
        is_cosine = self._is_cosine
        k = params.k
        skip_self = params.skip_self
        decimals = params.decimals

        def search_group(query_batches: Batches, target_batches: Batches) -> Batches:
            block = Vectors.of(*_load_sorted_vectors(target_batches), is_cosine)
            for chunk in _chunk_batches(query_batches):
                yield from top_in_block(chunk, block, k, skip_self, decimals)

        return PartitionGroups(
            prepare_single_block_queries(queries, params, self._target_ids)
        ).map(search_group, [self._parcels], LISTS_SCHEMA)


def _parcels(batches: Batches) -> Batches:
    for batch in batches:
        ids = np.asarray(batch["id"], "<i8")
        features = np.asarray(arrays.values(batch["features"]), "<f8")
        yield pa.record_batch(
            {"ids": [ids.tobytes()], "features": [features.tobytes()]}
        )


def _load_sorted_vectors(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    id_bytes, feature_bytes = bytearray(), bytearray()
    for row in (row for batch in batches for row in batch.to_pylist()):
        id_bytes += row["ids"]
        feature_bytes += row["features"]
    ids = np.frombuffer(id_bytes, "<i8")
    order = np.argsort(ids, kind="stable")
    return (
        ids[order],
        np.frombuffer(feature_bytes, "<f8").reshape(len(ids), -1 if len(ids) else 0)[
            order
        ],
    )


def _chunk_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
