"""Broadcast side tables through shared storage instead of the driver.

A large table is split into one partition group per core. Each group's task reads the materialized side tables and then
streams its own rows. A side table is written once however many groups use it, and nothing is shuffled or collected.
As with any broadcast, the caller must first check that the side data a task retains fits in memory.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from reelrank.kernels import arrays
from reelrank.runtime import scratch_path
from reelrank.sources import files

# Each partition group adds a branch to the query plan.
MAX_PARTITION_GROUPS = 64

Batches = Iterator[pa.RecordBatch]


class PartitionGroups:
    """A DataFrame written once to shared storage. Groups consist of whole partitions, which should be evenly sized."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        path = scratch_path(spark, "lanes")
        df.write.parquet(path)
        part_files = list(files.glob_backwards(spark, f"{path}/part-*"))
        n_groups = min(
            len(part_files), spark.sparkContext.defaultParallelism, MAX_PARTITION_GROUPS
        )
        read_parquet = spark.read.schema(df.schema).parquet
        self.rows = read_parquet(path)
        self._lanes = [
            _tag_with_source(read_parquet(*part_files[i::n_groups]), 0)
            for i in range(n_groups)
        ]

    def map(
        self,
        func: Callable[..., Batches],
        side_tables: Sequence[DataFrame],
        schema: StructType | str,
    ) -> DataFrame:
        """Call `func` with each group's batches and those of each materialized side table, which it should read first.

        A side table should consist of a few rows of binary values. Each row is padded with nulls for the other tables'
        columns, and long runs of null arrays are very slow to convert to Arrow.
        """
        row_counts = [math.inf, *(table.count() for table in side_tables)]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        side_rows = reduce(
            union_by_name,
            (
                _tag_with_source(table, source)
                for source, table in enumerate(side_tables, 1)
            ),
        )

        def process_group(batches: Batches) -> Batches:
            yield from func(*_split_batches_by_source(batches, row_counts))

        results = [
            union_by_name(side_rows, group)
            .coalesce(1)
            .mapInArrow(process_group, schema)
            for group in self._lanes
        ]
        # Spark runs a union of single partitions as one task, unless one branch has a different partitioning.
        return reduce(
            DataFrame.union,
            results,
            self.rows.limit(0).mapInArrow(lambda batches: iter(()), schema),
        )


def _tag_with_source(df: DataFrame, source: int) -> DataFrame:
    return df.select(lit(source).alias("source"), struct("*").alias(f"table_{source}"))


def _split_batches_by_source(
    batches: Batches, row_counts: Sequence[float]
) -> list[Batches]:
    """Return one batch iterator per source table, given its row count. Rows that arrive early are buffered."""
    buffers: list[deque[pa.RecordBatch]] = [deque() for _ in row_counts]

    def iter_source_batches(source: int, n_remaining: float) -> Batches:
        while n_remaining:
            if buffers[source]:
                n_remaining -= buffers[source][0].num_rows
                yield buffers[source].popleft()
            elif (batch := next(batches, None)) is None:
                return
            else:
                sources = np.asarray(batch["source"])
                starts = arrays.run_starts(sources)
                for start, size in zip(starts, np.diff(starts, append=len(sources))):
                    rows = batch[f"table_{sources[start]}"].slice(start, size)
                    buffers[sources[start]].append(
                        pa.RecordBatch.from_struct_array(rows)
                    )

    return [
        iter_source_batches(source, count) for source, count in enumerate(row_counts)
    ]
