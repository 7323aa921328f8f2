"""Spark runtime utilities: shared scratch space, lineage truncation, task sizing and concurrent jobs."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, xxhash64
from pyspark.sql.types import StructType

from reelrank.sources import files

MAX_TASKS = 200_000
MAX_CONCURRENT_JOBS = 6

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A single-machine session without one gets its own until exit."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelrank-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_scratch_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit so that streaming jobs do not fill the disk."""
    with files.TemporaryFolder(spark, scratch_path(spark, "scope")) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise the files remain until garbage collection, so disk usage accumulates across the steps of a job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the actual
    data size instead of an estimate.
    """
    spark = read_session or df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rolling_scratch(
    spark: SparkSession, keep: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for loops that retains only the last `keep` results and deletes them on exit."""
    cleanup_stacks: deque[ExitStack] = deque()

    def materialize_step(df: DataFrame) -> DataFrame:
        cleanup_stacks.append(ExitStack())
        path = (
            cleanup_stacks[-1].enter_context(
                files.TemporaryFolder(spark, scratch_path(spark, "step"))
            )
            + "/rows"
        )
        df.write.parquet(path)
        while len(cleanup_stacks) > keep:
            cleanup_stacks.popleft().close()
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_step
    finally:
        for stack in cleanup_stacks:
            stack.close()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with the named aggregates computed over the written rows."""
    materialized = materialize(df)
    return (
        materialized,
        materialized.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


def task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a task count targeting `rows_per_task`, with at least one task per core and at most `MAX_TASKS`."""
    return min(
        MAX_TASKS,
        max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task)),
    )


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition evenly across all cores for a compute-heavy step with a small input.

    AQE would coalesce such small partitions, and Spark optimizes away a repartition on the columns that
    the data is already partitioned by. Partitioning by a hash of the columns avoids both.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if _is_local_mode(spark):
        # A cluster may scale out, but in local mode extra tasks only add overhead.
        n_partitions = min(n_partitions, 2 * n_cores)
    return df.repartition(n_partitions, xxhash64(*columns))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)


def create_report_df(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from precomputed metrics, ignoring keys that are not in the schema."""
    fields = StructType.fromDDL(schema)
    rows = [
        [
            lit(record[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        ]
        for record in records
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*map(struct, rows))))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(null_columns).limit(0)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
