"""Measure shuffle writes and driver result sizes using Spark's metrics for completed stages."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TrafficMetrics:
    """Shuffle write and driver result metrics, summed over all stages."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    collected_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TrafficMetrics]:
    """Yield traffic metrics for the Spark jobs run in the `with` block. The metrics are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = TrafficMetrics()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.collected_bytes += stage.resultSize()
