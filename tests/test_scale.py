"""Test the safeguards that only matter at cluster scale."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from reelrank import runtime
from reelrank.jobs import JOBS
from reelrank.operators import sparse
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import number_rows, top_k
from tests.support import assert_matches_definition, assert_rows_equal


def _get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, capsys, key_type
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).cast(key_type)
    skewed_df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    counts_df = skewed_df.groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))

    assert "skew=true" not in _get_final_plan(
        aggregate_by_key(skewed_df.join(counts_df, "key")), capsys
    )
    assert "skew=true" in _get_final_plan(
        aggregate_by_key(skew_join(skewed_df, counts_df, "key")), capsys
    )


def test_skew_join_never_broadcasts_left_side(spark, capsys):
    exploded_df = spark.range(3).select(
        explode(array("id", lit(None), lit(-1))).alias("id")
    )
    joined_df = skew_join(
        exploded_df, spark.range(1000).withColumn("twice", col("id") * 2), "id"
    )

    assert "BuildLeft" not in _get_final_plan(joined_df, capsys)
    assert_rows_equal(joined_df, [(0, 0), (1, 2), (2, 4)])


def test_number_rows_splits_large_group_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(900).withColumn("key", greatest(col("id") % 4, lit(2)))

    numbered_df = number_rows(df, "key", [desc("id")], max_group_rows=100)

    ids_by_key = {
        key: [row_id for row_id in reversed(range(900)) if max(row_id % 4, 2) == key]
        for key in (2, 3)
    }
    assert_rows_equal(
        numbered_df,
        [
            (row_id, key, pos)
            for key, ids in ids_by_key.items()
            for pos, row_id in enumerate(ids, 1)
        ],
    )
    assert (
        numbered_df.withColumn("task", spark_partition_id())
        .where("key = 2")
        .groupBy("task")
        .max("pos")
        .count()
        > 1
    )


def test_large_top_k_prefilters_within_hash_buckets(spark, capsys):
    top_df = top_k(
        spark.range(5_000).withColumn("key", lit(1)), ["key"], [desc("id")], 1_500
    )

    assert "xxhash64" in _get_final_plan(top_df, capsys)
    assert_rows_equal(top_df, [(5_000 - rank, 1, rank) for rank in range(1, 1_501)])


@pytest.mark.parametrize("name", ["user_top_n_unseen", "nearline_replay"])
def test_plan_avoids_cross_joins_and_row_wise_python_udfs(
    spark, data_dir, capsys, name
):
    JOBS[name](spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Disable size-based broadcasts to force the code paths used for large inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("reelrank.operators.neighbors.MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(sparse, "MAX_BROADCAST_NUMBERS", 0)


def test_replay_does_not_shuffle_after_exploding_lists(
    spark, data_dir, nothing_is_small, capsys
):
    result_df = JOBS["nearline_replay"](spark, data_dir)

    downstream_plan, _, upstream_plan = _get_final_plan(result_df, capsys).partition(
        "Generate"
    )

    assert "Exchange" not in downstream_plan and "SortMergeJoin" in upstream_plan
    assert_matches_definition(JOBS["nearline_replay"], result_df, data_dir)


def test_sparse_matrix_multiplication_shuffles_only_vectors(spark, nothing_is_small):
    entries_df = spark.range(120_000).selectExpr("id % 400", "id div 400", "1d")
    ones_df = runtime.materialize(spark.range(300).withColumn("features", lit([1.0])))

    def compute_weighted_sums(vectors, weights, sizes):
        return (vectors * weights).reshape(len(sizes), -1).sum(axis=1, keepdims=True)

    def get_shuffle_outputs(node):
        node_outputs = [str(node.output())] if node.nodeName() == "Exchange" else []
        return node_outputs + [
            output
            for i in range(node.children().size())
            for output in get_shuffle_outputs(node.children().apply(i))
        ]

    with sparse.SparseMatrix(entries_df) as matrix, sparse.iterating(
        ones_df, 1, 400
    ) as vectors:
        sums_df = matrix.shuffled_sums(
            vectors, compute_weighted_sums, lambda totals: totals
        )
        shuffle_outputs = get_shuffle_outputs(
            sums_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        assert len(shuffle_outputs) == 1 and all(
            "features" in columns for columns in shuffle_outputs
        )
        assert_rows_equal(sums_df, [(row, False, [300.0]) for row in range(400)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert runtime.get_shared_folder(mock_spark) == "hdfs:///shared"


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_storage_dir(runtime.materialize(spark.range(3)))
    with runtime.scratch_scope(spark):
        (scoped_dir,) = runtime.run_concurrently(
            spark, lambda: get_storage_dir(runtime.materialize(spark.range(3)))
        )
        assert scoped_dir.exists()

    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
