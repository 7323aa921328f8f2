"""Streaming jobs that ingest live traffic into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reelrank import defaults
from reelrank.functions.ratings import is_valid_event
from reelrank.runtime import run_concurrently
from reelrank.sources import schemas, wire
from reelrank.sources.inputs import stream_input
from reelrank.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    invalid_events,
    start_event_stream,
    start_stream,
)
from reelrank.workspace import Workspace

WIRE_REJECTS = schemas.rejected_lines_spec("wire_ingest")


def start_wire_ingest(
    workspace: Workspace, lines: DataFrame, *, trigger: str = defaults.TRIGGER
) -> StreamingQuery:
    """Route each line to the ratings, refresh requests or quarantine table."""

    def process_batch(batch: MicroBatch) -> None:
        classified = wire.classify(batch.rows)
        kind = col("kind")
        rejected = classified.where(~kind.isin(wire.RATING, wire.REFRESH)).withColumn(
            "reason", kind
        )
        run_concurrently(
            workspace.spark,
            lambda: workspace.table(schemas.WIRE_RATINGS).append(
                classified.where(kind == wire.RATING), batch.label
            ),
            lambda: workspace.table(schemas.WIRE_REFRESHES).append(
                classified.where(kind == wire.REFRESH), batch.label
            ),
            lambda: workspace.table(WIRE_REJECTS).append(rejected, batch.label),
        )

    return start_stream(workspace, "wire_ingest", lines, process_batch, trigger)


def start_latest_ratings(
    workspace: Workspace,
    events: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_lateness: str | None = None
) -> StreamingQuery:
    """Upsert the latest rating per user and movie by event time, regardless of arrival order."""
    table = workspace.table(schemas.LATEST_RATINGS)
    rejects_table = workspace.table(schemas.rejected_events_spec("latest_ratings"))

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.rows.where(is_valid_event()).withColumn("n_events", lit(1))
        combined = table.read(
            matching=updates.select(table.key).distinct(), before=batch.label
        ).unionByName(updates)
        merged = combined.groupBy(table.key).agg(
            F.max(struct("ts", "event_id", "rating")).alias("last"),
            F.sum("n_events").alias("n_events"),
        )
        run_concurrently(
            workspace.spark,
            lambda: table.upsert(merged.select("*", "last.*"), batch.label),
            lambda: rejects_table.append(invalid_events(batch.rows), batch.label),
        )

    return start_event_stream(
        workspace, "latest_ratings", events, process_batch, trigger, max_lateness
    )


def stream_wire_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged lines into their three tables and return every line with its kind and typed fields."""
    workspace = Workspace(spark, data_dir, out_dir)
    lines = stream_input(spark, data_dir, "wire_lines")
    start_wire_ingest(workspace, lines, trigger=AVAILABLE_NOW).awaitTermination()
    ratings = (
        workspace.table(schemas.WIRE_RATINGS)
        .read()
        .withColumn("kind", lit(wire.RATING))
    )
    refreshes = (
        workspace.table(schemas.WIRE_REFRESHES)
        .read()
        .withColumn("kind", lit(wire.REFRESH))
    )
    rejected = workspace.table(WIRE_REJECTS).read().withColumnRenamed("reason", "kind")
    combined = ratings.unionByName(refreshes, allowMissingColumns=True).unionByName(
        rejected, allowMissingColumns=True
    )
    return combined.select("line_id", "kind", "user_id", "item_id", "rating")


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged events and return the latest rating per user and movie."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = stream_input(spark, data_dir, "rating_events")
    start_latest_ratings(workspace, events, trigger=AVAILABLE_NOW).awaitTermination()
    return workspace.table(schemas.LATEST_RATINGS).read()
