"""Streaming recommenders that use the factor model: on-demand refresh and online fold-in of live ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelrank import defaults
from reelrank.functions.packing import offline_key
from reelrank.functions.ratings import is_valid_event
from reelrank.operators.joins import filter_by_batch_keys
from reelrank.operators.least_squares import refit_factors
from reelrank.operators.nearline import build_history
from reelrank.operators.recommend import MovieRanker, explode_recommendations
from reelrank.operators.serving import serialize_offline_lists
from reelrank.runtime import run_concurrently, materialize
from reelrank.sources import schemas, wire
from reelrank.sources.inputs import stream_input
from reelrank.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    start_event_stream,
    start_stream,
)
from reelrank.streaming.state import RatingHistory
from reelrank.workspace import Workspace


def start_offline_refresh(
    workspace: Workspace,
    lines: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    n: int = defaults.OFFLINE_LIST_SIZE,
) -> StreamingQuery:
    """Upsert the top `n` movies into the serving store for each user who requests a refresh."""
    model = workspace.model()
    requests_table = workspace.table(schemas.REFRESH_REQUESTS)
    store, ranker = run_concurrently(
        workspace.spark, workspace.store, lambda: MovieRanker(model.items, model.rank)
    )

    def process_batch(batch: MicroBatch) -> None:
        requests = (
            wire.classify(batch.rows)
            .where(col("kind") == wire.REFRESH)
            .select("user_id", lit(1), "line_id")
        )
        combined = requests_table.read(
            matching=requests.select("user_id").distinct(), before=batch.label
        ).union(requests)
        totals = combined.groupBy("user_id").agg(
            F.sum("n_requests").alias("n_requests"),
            F.max("last_line_id").alias("last_line_id"),
        )
        users = requests_table.upsert(totals, batch.label).withColumnRenamed(
            "last_line_id", "line_id"
        )
        recommendations = ranker.best(
            model.users.join(users, "user_id", "left_semi"), n
        )
        store.offline.upsert(
            serialize_offline_lists(recommendations).join(users, "user_id"), batch.label
        )

    return start_stream(
        workspace,
        "offline_refresh",
        lines.where(col("raw_line").startswith("Q")),
        process_batch,
        trigger,
    )


def start_online_fold_in(
    workspace: Workspace,
    events: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_lateness: str | None = None,
    n: int = defaults.PAGE_SIZE,
    regularization: float = defaults.REGULARIZATION,
) -> StreamingQuery:
    """Refit each active user's factors to their live ratings with item factors fixed, and rank their unrated movies."""
    model = workspace.model()
    history = RatingHistory(workspace, "online")
    ranker = MovieRanker(model.items, model.rank)
    lists_table = workspace.table(schemas.ONLINE_LISTS)

    def publish(ratings: DataFrame, label: str) -> None:
        item_factors = filter_by_batch_keys(model.items, ratings, "item_id")
        user_factors = materialize(
            refit_factors(ratings, "user_id", item_factors, model.rank, regularization)
        )
        lists_table.upsert(
            user_factors.join(ranker.best(user_factors, n, ratings), "user_id", "left"),
            label,
        )

    def process_batch(batch: MicroBatch) -> None:
        prior_history = history.before(batch.rows, batch.label)
        run_concurrently(
            workspace.spark,
            lambda: publish(
                build_history(batch.rows).union(prior_history), batch.label
            ),
            lambda: history.record(batch.rows, prior_history, batch.label),
        )

    return start_event_stream(
        workspace,
        "online",
        events.where(is_valid_event()),
        process_batch,
        trigger,
        max_lateness,
    )


def stream_offline_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged lines and return each requesting user with the list published for them, if any."""
    workspace = Workspace(spark, data_dir, out_dir)
    lines = stream_input(spark, data_dir, "wire_lines")
    start_offline_refresh(workspace, lines, trigger=AVAILABLE_NOW).awaitTermination()
    requests = (
        workspace.table(schemas.REFRESH_REQUESTS)
        .read()
        .withColumn("cache_key", offline_key(col("user_id")))
    )
    published = workspace.store().offline.read().where("line_id IS NOT NULL")
    return requests.join(published, "cache_key", "left").select(
        *requests.columns, "cache_value"
    )


def stream_online_fold_in(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged events through the online tier and return each user's final list."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = stream_input(spark, data_dir, "rating_events")
    start_online_fold_in(workspace, events, trigger=AVAILABLE_NOW).awaitTermination()
    return explode_recommendations(
        workspace.table(schemas.ONLINE_LISTS).read().drop("features")
    )
