"""Vector search for target sets whose row count is known to be small enough to broadcast to every executor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, lit

from reelrank.kernels.matching import Vectors
from reelrank.operators.search.blocks import (
    LISTS_SCHEMA,
    PAIRS_SCHEMA,
    Ask,
    build_target_block,
    pairs_in_block,
    top_in_block,
)
from reelrank.runtime import repartition_across_cores


def prepare_single_block_queries(
    queries: DataFrame, params: Ask, target_ids: DataFrame
) -> DataFrame:
    """Add the score floor and exclusions to the queries and repartition across all cores. `target_ids` is broadcast."""
    if params.excluded is not None:
        # Filter to existing targets so that each exclusion set is bounded by the block size.
        valid_exclusions = params.excluded.join(
            broadcast(target_ids), "match_id", "left_semi"
        )
        queries = queries.join(
            valid_exclusions.groupBy("id").agg(
                collect_set("match_id").alias("excluded")
            ),
            "id",
            "left",
        )
    return repartition_across_cores(queries, "id").withColumn(
        "floor", lit(float(params.floor))
    )


class BroadcastIndex:
    """Index that broadcasts all targets as one block. Queries are searched map-side, so results need no shuffle."""

    def __init__(self, targets: DataFrame, is_cosine: bool):
        self._targets = targets
        self._target_ids = targets.select(col("id").alias("match_id"))
        self._block = targets.sparkSession.sparkContext.broadcast(
            vars(build_target_block(targets.toArrow(), is_cosine))
        )

    def top(self, queries: DataFrame, params: Ask) -> DataFrame:
        """Return the top-k targets for each query as `id, match_ids, scores`."""
        block = self._block
        k = params.k
        skip_self = params.skip_self
        decimals = params.decimals

        def search_partition(batches):
            for batch in batches:
                yield from top_in_block(
                    batch, Vectors(**block.value), k, skip_self, decimals
                )

        return prepare_single_block_queries(
            queries, params, self._target_ids
        ).mapInArrow(search_partition, LISTS_SCHEMA)

    def pairs_above(self, floor: float) -> DataFrame:
        """Return each unordered pair of targets scoring at least `floor` as `id, match_id, score`."""
        block = self._block

        def search_partition(batches):
            for batch in batches:
                yield from pairs_in_block(
                    batch, Vectors(**block.value), floor, only_higher_ids=True
                )

        return repartition_across_cores(self._targets, "id").mapInArrow(
            search_partition, PAIRS_SCHEMA
        )
