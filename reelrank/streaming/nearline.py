"""Nearline recommenders based on users' actual ratings, which are stored separately from their recommendations."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reelrank import defaults
from reelrank.functions.ratings import is_valid_event
from reelrank.operators import nearline, similarity
from reelrank.operators.joins import skew_join
from reelrank.operators.nearline import DEFAULT_SCORING_CONFIG, ScoringConfig
from reelrank.operators.neighbors import NeighborIndex
from reelrank.operators.ranking import collect_ordered, to_lists, top_k
from reelrank.operators.recommend import explode_recommendations
from reelrank.runtime import run_concurrently, materialize
from reelrank.sources import files, schemas, wire
from reelrank.sources.inputs import stream_input
from reelrank.sources.store import to_stream_entries
from reelrank.sources.versions import Versions
from reelrank.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    invalid_events,
    start_event_stream,
    start_stream,
)
from reelrank.streaming.playback import play, playing, slice_count
from reelrank.streaming.state import LiveIndex, RatingHistory
from reelrank.workspace import Workspace

STREAM_NAME = "nearline"
WIRE_STREAM_NAME = "wire_recommender"
MAX_RECENT_EVENTS = 20


def start_nearline_recommender(
    workspace: Workspace,
    events: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_lateness: str | None = None,
    serve: bool = False,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> StreamingQuery:
    """Maintain each user's rating history and publish recommendations for their latest event that yields scores.

    Neighbours stored or published in the workspace take effect in the next micro-batch. The history does not
    depend on them, so it is preserved. With `serve`, the lists are also upserted into the serving store.
    """
    index = LiveIndex(workspace, rule.neighbors)
    history = RatingHistory(workspace, STREAM_NAME, rule)
    lists_table = workspace.table(schemas.NEARLINE_LISTS)
    batches_table = workspace.table(schemas.NEARLINE_BATCHES)
    rejects_table = workspace.table(schemas.rejected_events_spec(STREAM_NAME))
    store = workspace.store() if serve else None

    def publish(recommendations: DataFrame, label: str) -> None:
        upserted = lists_table.upsert(recommendations, label)
        if store is not None:
            store.nearline.upsert(to_stream_entries(upserted), label)

    def process_batch(batch: MicroBatch) -> None:
        neighbors, version = index.current()
        metadata = {"batch_id": lit(batch.id), "index_version": lit(version)}
        is_valid = is_valid_event()
        counts = batch.rows.agg(
            count_if(is_valid).alias("n_events"),
            count_if(~is_valid).alias("n_rejected"),
        )
        valid_events = batch.rows.where(is_valid)
        prior_history = history.before(valid_events, batch.label)
        run_concurrently(
            workspace.spark,
            lambda: publish(
                _compute_latest_lists(
                    valid_events, prior_history, neighbors, rule
                ).withColumns(metadata),
                batch.label,
            ),
            lambda: history.record(valid_events, prior_history, batch.label),
            lambda: rejects_table.append(invalid_events(batch.rows), batch.label),
            lambda: batches_table.append(counts.withColumns(metadata), batch.label),
        )

    return start_event_stream(
        workspace, STREAM_NAME, events, process_batch, trigger, max_lateness
    )


def start_wire_recommender(
    workspace: Workspace,
    lines: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    send_times: bool = False,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> StreamingQuery:
    """Maintain each user's rating history from text lines and upsert their recommendations into the serving store.

    With `send_times`, a line may end in a send timestamp, which is stored with the list but does not affect ordering.
    """
    store, index = run_concurrently(
        workspace.spark, workspace.store, lambda: LiveIndex(workspace, rule.neighbors)
    )
    history = RatingHistory(workspace, WIRE_STREAM_NAME, rule)
    lists_table = workspace.table(schemas.WIRE_LISTS)
    rejects_table = workspace.table(schemas.rejected_lines_spec(WIRE_STREAM_NAME))

    def publish(events: DataFrame, prior_history: DataFrame, label: str) -> None:
        recommendations = _compute_latest_lists(
            events, prior_history, index.current()[0], rule
        )
        upserted = lists_table.upsert(
            recommendations.join(events.select("event_id", "sent_ms"), "event_id"),
            label,
        )
        store.nearline.upsert(to_stream_entries(upserted), label)

    def process_batch(batch: MicroBatch) -> None:
        classified = wire.classify(batch.rows, send_times)
        sent_ms_expr = "sent_ms" if send_times else "CAST(NULL AS bigint) AS sent_ms"
        columns = ["line_id AS event_id", "user_id", "item_id", "rating", sent_ms_expr]
        events = materialize(classified.where(is_valid_event()).selectExpr(columns))
        prior_history = history.before(events, batch.label)
        run_concurrently(
            workspace.spark,
            lambda: publish(events, prior_history, batch.label),
            lambda: history.record(events, prior_history, batch.label),
            lambda: rejects_table.append(wire.malformed(classified), batch.label),
        )

    return start_stream(workspace, WIRE_STREAM_NAME, lines, process_batch, trigger)


def start_recent_recommender(
    workspace: Workspace,
    events: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_history: int = MAX_RECENT_EVENTS,
    n: int = defaults.PAGE_SIZE,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> StreamingQuery:
    """Recommend from each user's latest `max_history` events by event time. An empty result clears the list.

    Those events are the only state needed: a redelivered event is either deduplicated against them or too old to keep.
    """
    index = LiveIndex(workspace, rule.neighbors)
    state_table = workspace.table(schemas.RECENT_LISTS)
    event_struct = struct("ts", "event_id", "item_id", "rating")

    def process_batch(batch: MicroBatch) -> None:
        existing = state_table.read(
            matching=batch.rows.select("user_id").distinct(), before=batch.label
        )
        combined = (
            existing.select("user_id", inline("events"))
            .unionByName(batch.rows)
            .distinct()
        )
        recent = materialize(
            top_k(combined, ["user_id"], [desc("ts"), desc("event_id")], max_history)
        )
        trigger_events = recent.where("rank = 1").select(
            "user_id", col("item_id").alias("trigger_item_id")
        )
        neighbors, _ = index.current()
        scored = nearline.score_candidates(
            nearline.build_history(recent, rule),
            trigger_events,
            neighbors.narrowed_to(recent),
            rule,
        )
        recommendations = to_lists(
            nearline.top_n_per_user(scored, n),
            ["user_id"],
            item_ids="item_id",
            scores="score",
        )
        histories = recent.groupBy("user_id").agg(
            collect_ordered("rank", event_struct).alias("events")
        )
        state_table.upsert(
            histories.join(recommendations, "user_id", "left"), batch.label
        )

    return start_stream(
        workspace, "recent", events.where(is_valid_event()), process_batch, trigger
    )


def stream_nearline_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_batches: int | None = None,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Replay the logged events through the nearline recommender and return each user's final list."""
    workspace = Workspace(spark, data_dir, out_dir)
    play(
        workspace,
        "rating_events",
        partial(start_nearline_recommender, rule=rule),
        n_batches,
    )
    return _read_published_lists(workspace).drop("index_version")


def stream_wire_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_batches: int | None = None,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Replay the logged lines, with optional send timestamps, through the recommender and return the final lists."""
    workspace = Workspace(spark, data_dir, out_dir)
    play(
        workspace,
        "wire_lines",
        partial(start_wire_recommender, send_times=True, rule=rule),
        n_batches,
    )
    ranked = explode_recommendations(workspace.table(schemas.WIRE_LISTS).read())
    return ranked.selectExpr(
        "user_id", "rank", "item_id", "score", "event_id AS line_id", "sent_ms"
    )


def stream_index_hot_swap(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_batches: int | None = None,
    swap_at_event_id: int | None = None,
) -> DataFrame:
    """Replay the logged events and hot-swap in the model's neighbour index while the stream is running.

    The new index scores events after `swap_at_event_id`, which defaults to the midpoint of the event id range.
    Returns each user's final list with the version of the index that produced it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model = workspace.model()
    index_table = workspace.table(schemas.NEIGHBOR_INDEX)
    swap_id = (
        _get_swap_event_id(workspace) if swap_at_event_id is None else swap_at_event_id
    )
    total_batches = n_batches or slice_count(workspace, "rating_events")
    with playing(
        workspace, "rating_events", start_nearline_recommender
    ) as replay_batches:
        replay_batches(math.ceil(total_batches / 2), up_to=swap_id)
        index_table.replace(
            similarity.nearest_lists(model.items, model.rank), label=f"swap.{swap_id}"
        )
        replay_batches(max(1, total_batches // 2))
    return _read_published_lists(workspace)


def stream_nearline_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_history: int = MAX_RECENT_EVENTS,
) -> DataFrame:
    """Stream the logged events through the recommender with bounded histories and return each user's final list."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = stream_input(spark, data_dir, "rating_events")
    start_recent_recommender(
        workspace, events, trigger=AVAILABLE_NOW, max_history=max_history
    ).awaitTermination()
    return explode_recommendations(
        workspace.table(schemas.RECENT_LISTS).read().drop("events")
    )


def _get_swap_event_id(workspace: Workspace) -> int:
    """Return the midpoint of the event id range, persisted on the first replay and reused on reruns."""

    def write_midpoint(path: str) -> None:
        min_id, max_id = (
            workspace.input("rating_events")
            .agg(F.min("event_id"), F.max("event_id"))
            .fillna(0)
            .first()
        )
        files.write_text(
            workspace.spark, f"{path}/event_id", str((min_id + max_id) // 2)
        )

    latest_version = Versions(
        workspace.spark, f"{workspace.out_dir}/playback/swap"
    ).latest()
    folder = (
        latest_version.path
        if latest_version
        else workspace.export("playback/swap", write_midpoint)
    )
    return int(files.read_text(workspace.spark, f"{folder}/event_id"))


def _compute_latest_lists(
    events: DataFrame,
    prior_history: DataFrame,
    index: NeighborIndex,
    rule: ScoringConfig,
) -> DataFrame:
    """Compute recommendations for each user's latest event that yields scores, using their history as of that event."""
    index = index.narrowed_to(
        events.select("item_id").union(prior_history.select("item_id"))
    )
    trigger_events = materialize(
        nearline.get_last_scoring_events(events, prior_history, index, rule)
    )
    cutoffs = trigger_events.select("user_id", col("event_id").alias("last_id"))
    history = nearline.build_history(
        skew_join(events, cutoffs, "user_id").where("event_id <= last_id"), rule
    ).union(prior_history)
    ranked = nearline.top_n_per_user(
        nearline.score_candidates(history, trigger_events, index, rule), rule.neighbors
    )
    return to_lists(ranked, ["user_id", "event_id"], item_ids="item_id", scores="score")


def _read_published_lists(workspace: Workspace) -> DataFrame:
    ranked = explode_recommendations(workspace.table(schemas.NEARLINE_LISTS).read())
    return ranked.select(
        "user_id", "rank", "item_id", "score", "event_id", "index_version"
    )
