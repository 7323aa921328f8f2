"""Attribute each live rating to the most recent page request that recommended its movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, floor, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from reelrank import defaults
from reelrank.functions.ratings import is_valid_event
from reelrank.operators import exposure
from reelrank.operators.ranking import top_k
from reelrank.operators.serving import prepare_requests
from reelrank.runtime import run_concurrently, materialize
from reelrank.sources import schemas
from reelrank.sources.inputs import stream_input
from reelrank.streaming.batches import AVAILABLE_NOW, MicroBatch, start_stream
from reelrank.workspace import Workspace

MAX_GAP_SECONDS = 30 * 60


def start_attribution(
    workspace: Workspace,
    requests: DataFrame,
    events: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> StreamingQuery:
    """Join requests and ratings as they arrive, updating an attribution when a late request is a better match.

    Spark's stream-stream join would pair every request of a busy user with every rating in the same half hour
    and could not retract an attribution. Instead, both streams are persisted, and each micro-batch recomputes the
    as-of join for only the affected lists and time slots. Each slot is `max_gap_seconds` long.
    """
    store_entries = workspace.store_entries()
    request_log, event_log, attributions = map(
        workspace.table, (schemas.SHOWN_LISTS, schemas.LISTED_EVENTS, schemas.CREDITS)
    )

    def with_time_slot(df: DataFrame) -> DataFrame:
        return df.withColumn("slot", floor(unix_seconds("ts") / max_gap_seconds))

    def get_slot_keys(df: DataFrame, *offsets: int) -> DataFrame:
        return df.select(
            explode(array(*(col("slot") + offset for offset in offsets))).alias("slot"),
            "cache_key",
        )

    def process_batch(batch: MicroBatch) -> None:
        valid_requests = prepare_requests(
            batch.rows.where("request_id IS NOT NULL")
        ).where("cache_key IS NOT NULL")
        matched_events = exposure.match_events_to_lists(
            batch.rows.where(is_valid_event()).distinct(), store_entries
        )
        new_requests, new_events = run_concurrently(
            workspace.spark,
            lambda: request_log.upsert(with_time_slot(valid_requests), batch.label),
            lambda: event_log.upsert(with_time_slot(matched_events), batch.label),
        )
        affected_keys = (
            get_slot_keys(new_events, 0)
            .union(get_slot_keys(new_requests, 0, 1))
            .distinct()
        )
        affected = materialize(event_log.read(matching=affected_keys))
        updates = exposure.with_last_impression(
            affected,
            request_log.read(matching=get_slot_keys(affected, -1, 0).distinct()),
            max_gap_seconds,
        )
        existing = attributions.read(
            matching=affected.select("event_id").distinct(), before=batch.label
        )
        candidates = existing.union(updates.select(existing.columns))
        attributions.upsert(
            top_k(candidates, ["event_id"], [desc("shown_at"), desc("request_id")], 1),
            batch.label,
        )

    traffic = requests.unionByName(events, allowMissingColumns=True)
    return start_stream(workspace, "attribution", traffic, process_batch, trigger)


def stream_shown_then_rated(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged requests and events and return every rating that followed a recommendation."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests, events = (
        stream_input(spark, data_dir, name)
        for name in ("page_requests", "rating_events")
    )
    start_attribution(
        workspace, requests, events, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return workspace.table(schemas.CREDITS).read().drop("shown_at")
