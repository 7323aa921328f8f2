"""Test that each partition group (lane) runs as a separate task with its own rows and a full copy of each side table."""

import math

import pyarrow as pa

from reelrank.operators import lanes
from reelrank.runtime import materialize
from tests.support import collect_sorted_rows


def _count_lane_rows(lane, *sides):
    counts = [sum(batch.num_rows for batch in batches) for batches in (*sides, lane)]
    yield pa.record_batch([[count] for count in counts], ["first", "second", "own"])


def test_partition_groups_run_as_separate_tasks(spark):
    side_dfs = [materialize(spark.range(size)) for size in (30, 0)]
    counts_df = lanes.PartitionGroups(spark.range(100, numPartitions=2)).map(
        _count_lane_rows, side_dfs, "first long, second long, own long"
    )

    actual = collect_sorted_rows(counts_df.selectExpr("spark_partition_id()", "*"))

    assert len({row[0] for row in actual}) == min(
        2, spark.sparkContext.defaultParallelism
    )
    assert {row[1:3] for row in actual} == {(30, 0)} and sum(
        row[3] for row in actual
    ) == 100


def test_rows_arriving_before_side_table_are_buffered():
    rows = [
        {"source": i % 2, "table_0": None, "table_1": None, f"table_{i % 2}": {"id": i}}
        for i in range(5)
    ]

    lane, side = lanes._split_batches_by_source(
        iter(pa.Table.from_pylist(rows).to_batches(3)), [math.inf, 2]
    )

    assert pa.Table.from_batches(side)["id"].to_pylist() == [1, 3]
    assert pa.Table.from_batches(lane)["id"].to_pylist() == [0, 2, 4]
