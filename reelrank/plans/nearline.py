"""Batch jobs for the nearline tier. See `reelrank.operators.nearline` for the scoring logic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators import merges, nearline, replay, serving
from reelrank.operators.feedback import FEEDBACK_RULE, FeedbackScorer
from reelrank.operators.nearline import DEFAULT_SCORING_CONFIG, ScoringConfig
from reelrank.operators.neighbors import NeighborIndex
from reelrank.operators.recommend import explode_recommendations
from reelrank.operators.replay import Timeline
from reelrank.runtime import run_concurrently, materialize
from reelrank.sources import schemas
from reelrank.sources.store import to_batch_entries
from reelrank.workspace import Workspace

KEEP_RATED_CONFIG = ScoringConfig(exclude_rated=False)


def nearline_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Return the top `n` recommendations for each user, based on their latest event."""
    scored = _score_last_events(Workspace(spark, data_dir, out_dir), rule)
    return nearline.top_n_per_user(scored, n).select(
        "user_id", "rank", "item_id", "score"
    )


def nearline_keep_rated(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
) -> DataFrame:
    """Rank the top `n` neighbours of each user's latest movie, including already rated movies for rewatching."""
    return nearline_recommend(
        spark, data_dir, out_dir=out_dir, n=n, rule=KEEP_RATED_CONFIG
    )


def nearline_candidates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List the neighbours of each user's latest movie, excluding movies in their events or rating history."""
    workspace = Workspace(spark, data_dir, out_dir)
    events, index = _load_events_and_index(workspace)
    seen = events.select("user_id", "item_id").union(
        workspace.ratings().select("user_id", "item_id")
    )
    candidates = nearline.generate_candidates(
        nearline.get_last_events(events), index, seen
    )
    return candidates.select("user_id", "item_id", "event_id", "sim", "neighbor_rank")


def nearline_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rule: ScoringConfig = KEEP_RATED_CONFIG,
) -> DataFrame:
    """Return the score components and top contributing movie for each candidate of a user's latest event."""
    events, index = _load_events_and_index(
        Workspace(spark, data_dir, out_dir), rule.neighbors
    )
    return nearline.explain_candidate_scores(events, index, rule).select(
        "user_id",
        "item_id",
        "likes",
        "dislikes",
        "mean_weighted",
        "because_item_id",
        "already_rated",
    )


def nearline_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Backfill the nearline tier from the rating history, using each user's latest rating as the trigger."""
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = workspace.valid_ratings()
    triggers, index = run_concurrently(
        spark,
        lambda: materialize(nearline.get_latest_ratings(ratings)),
        lambda: workspace.neighbor_index(rule.neighbors),
    )
    history = nearline.filter_relevant_history(
        nearline.build_history(ratings, rule), triggers, index, rule
    )
    ranked = nearline.top_n_per_user(
        nearline.score_candidates(history, triggers, index, rule), n
    )
    return (
        workspace.table(schemas.tier_spec("nearline"))
        .replace(ranked)
        .join(triggers, "user_id")
    )


def nearline_cache_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Upsert the scored list for each user's latest event into the serving store, skipping empty results.

    Returns all store entries with the upsert outcome for each key.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store, scored = run_concurrently(
        spark, workspace.store, lambda: _score_last_events(workspace, rule)
    )
    previous_entries = store.entries()
    upserted = store.nearline.upsert(
        to_batch_entries(serving.serialize_nearline_lists(scored))
    )
    return merges.with_outcome(
        store.entries(), previous_entries, upserted, ["cache_key"], "replaced"
    )


def user_history_assemble(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build each active user's history by appending their events to their list from the serving store."""
    workspace = Workspace(spark, data_dir, out_dir)
    return serving.assemble_histories(workspace.events(), workspace.store_entries())


def nearline_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Reconstruct the top `n` recommendations as of each logged event."""
    timeline, index = load_timeline_and_index(
        Workspace(spark, data_dir, out_dir), rule.neighbors
    )
    return replay.recommendations(timeline, index, n, rule).select(
        "event_id", "rank", "user_id", "item_id", "score"
    )


def nearline_event_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Report each event's history size and candidate count after each stage, to find events with no recommendations."""
    return replay.stage_counts(
        *load_timeline_and_index(Workspace(spark, data_dir, out_dir), rule.neighbors),
        rule,
    )


def feedback_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rule: ScoringConfig = FEEDBACK_RULE,
) -> DataFrame:
    """Rebuild the feedback-mode lists by replaying the event log from empty state, and store them by user."""
    workspace = Workspace(spark, data_dir, out_dir)
    events, index = _load_events_and_index(workspace, rule.neighbors)
    state = workspace.table(schemas.FEEDBACK_STATE).replace(
        FeedbackScorer(index, rule).apply(events)
    )
    return explode_recommendations(state).select(
        "user_id", "item_id", "score", "n_updates"
    )


def replay_served_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    page_size: int = defaults.PAGE_SIZE,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Reconstruct and store the point-in-time nearline recommendations served for each page request.

    Events are ordered by send time, and each request is matched to the user's latest non-empty list at that time.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    timeline, index = load_timeline_and_index(
        workspace, rule.neighbors, first_by=["ts"]
    )
    lists = materialize(replay.lists_over_time(timeline, index, page_size, rule))
    pages = serving.render_point_in_time_pages(
        workspace.input("page_requests"), lists, workspace.movies()
    )
    return workspace.table(schemas.REPLAYED_PAGES).replace(pages)


def load_timeline_and_index(
    workspace: Workspace, k: int, first_by: Sequence[str] = ()
) -> tuple[Timeline, NeighborIndex]:
    """Concurrently load the event timeline and the neighbour index for a replay."""
    return run_concurrently(
        workspace.spark,
        lambda: Timeline.of(materialize(workspace.events()), first_by=first_by),
        lambda: workspace.neighbor_index(k),
    )


def _load_events_and_index(
    workspace: Workspace, k: int = defaults.NEIGHBORS
) -> tuple[DataFrame, NeighborIndex]:
    return run_concurrently(
        workspace.spark,
        lambda: materialize(workspace.events()),
        lambda: workspace.neighbor_index(k),
    )


def _score_last_events(workspace: Workspace, rule: ScoringConfig) -> DataFrame:
    events, index = _load_events_and_index(workspace, rule.neighbors)
    return nearline.score_candidates(
        nearline.build_history(events, rule),
        nearline.get_last_events(events),
        index,
        rule,
    )
