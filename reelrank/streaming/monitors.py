"""Streaming jobs that maintain windowed metrics. Late rows update their event-time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank import defaults
from reelrank.functions.ratings import is_like, is_valid_event, is_valid_rating
from reelrank.functions.times import window_start
from reelrank.operators.ranking import collect_ordered, top_k
from reelrank.operators.recommend import predict
from reelrank.sources import schemas, wire
from reelrank.sources.inputs import stream_input
from reelrank.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    first_deliveries,
    if_limited,
    start_event_stream,
    start_stream,
    thinned,
    with_lateness,
)
from reelrank.workspace import Workspace

_HOUR_SECONDS = 3600


def start_traffic_counts(
    workspace: Workspace,
    lines: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_lateness: str | None = None,
    window: str = "5 seconds",
) -> StreamingQuery:
    """Count lines, rating events and active users per window.

    Streaming aggregations do not support distinct counts, so users are deduplicated per window and then counted.
    """
    table = workspace.table(schemas.TRAFFIC_COUNTS)
    is_event = col("kind") == wire.RATING
    metric_cols = ["n_lines", "n_events", "n_users"]
    parsed = wire.classify(lines).select(
        "ts", is_event.cast("int").alias("n_events"), when(is_event, col("user_id"))
    )
    parsed = parsed.toDF("ts", "n_events", "user_id")
    traffic = with_lateness(parsed, max_lateness).select(
        F.window("ts", window), lit(1), "n_events", lit(0)
    )
    distinct_users = _deduplicate_per_window(
        parsed.drop("n_events"), window, window, max_lateness
    )
    distinct_users = distinct_users.select(
        "window", lit(0), lit(0), col("user_id").isNotNull().cast("int")
    )
    increments = traffic.union(distinct_users).toDF("window", *metric_cols)
    counts = increments.groupBy("window").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(
            batch.rows.withColumn("window_start", col("window.start")), batch.label
        )

    return start_stream(
        workspace,
        "traffic_counts",
        counts,
        process_batch,
        trigger,
        "update",
        if_limited(lines, max_lateness),
    )


def start_trending_movies(
    workspace: Workspace,
    events: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_lateness: str | None = None,
    window: str = "1 hour",
    slide: str = "15 minutes",
    n: int = 10,
) -> StreamingQuery:
    """Rank the top `n` movies per sliding window by the number of distinct users who liked them.

    Counts only increase, so each batch only needs to rerank a window's previous top `n` and the updated movies.
    """
    table = workspace.table(schemas.TRENDING)
    metric_cols = ["n_likers", "n_events"]
    valid_events = events.where(is_valid_event())
    ratings = first_deliveries(valid_events, max_lateness).select(
        F.window("ts", window, slide), "item_id", lit(0), lit(1)
    )
    likes = _deduplicate_per_window(
        valid_events.where(is_like()).select("ts", "item_id", "user_id"),
        window,
        slide,
        max_lateness,
    )
    increments = ratings.union(likes.select("window", "item_id", lit(1), lit(0))).toDF(
        "window", "item_id", *metric_cols
    )
    counts = increments.groupBy("window", "item_id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )

    def process_batch(batch: MicroBatch) -> None:
        start_col = col("window.start").alias("window_start")
        updates = batch.rows.where("n_likers > 0").select(
            start_col, "item_id", *metric_cols
        )
        existing = table.read(
            matching=updates.select("window_start").distinct(), before=batch.label
        )
        unchanged = existing.select("window_start", inline("movies")).join(
            updates, ["window_start", "item_id"], "left_anti"
        )
        ranked = top_k(
            unchanged.union(updates),
            ["window_start"],
            [desc("n_likers"), asc("item_id")],
            n,
        )
        movies = collect_ordered("rank", struct("item_id", *metric_cols))
        table.upsert(
            ranked.groupBy("window_start").agg(movies.alias("movies")), batch.label
        )

    return start_stream(
        workspace,
        "trending",
        counts,
        process_batch,
        trigger,
        "update",
        if_limited(valid_events, max_lateness),
    )


def start_prediction_error(
    workspace: Workspace,
    events: DataFrame,
    *,
    trigger: str = defaults.TRIGGER,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Aggregate the serving model's prediction errors on live ratings by hour."""
    model = workspace.model()
    table = workspace.table(schemas.HOURLY_ERROR)
    error = col("prediction") - col("rating")

    def process_batch(batch: MicroBatch) -> None:
        ratings = batch.rows.withColumn(
            "window_start", window_start(col("ts"), _HOUR_SECONDS)
        )
        existing = table.read(
            matching=ratings.select("window_start").distinct(), before=batch.label
        )
        increments = predict(ratings, model.narrowed_to(ratings)).select(
            "window_start", lit(1), error.isNotNull().cast("int"), error, error * error
        )
        sum_exprs = (F.sum(name).alias(name) for name in existing.columns[1:])
        table.upsert(
            existing.union(increments).groupBy("window_start").agg(*sum_exprs),
            batch.label,
        )

    valid_events = events.where(is_valid_rating())
    return start_event_stream(
        workspace,
        "prediction_error",
        valid_events,
        process_batch,
        trigger,
        max_lateness,
    )


def stream_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged lines and return line, rating event and active user counts per five-second window."""
    workspace = Workspace(spark, data_dir, out_dir)
    lines = stream_input(spark, data_dir, "wire_lines")
    start_traffic_counts(workspace, lines, trigger=AVAILABLE_NOW).awaitTermination()
    return workspace.table(schemas.TRAFFIC_COUNTS).read()


def stream_trending_movies(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged events and return the ten most liked movies per one-hour window, sliding every 15 minutes."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = stream_input(spark, data_dir, "rating_events")
    start_trending_movies(workspace, events, trigger=AVAILABLE_NOW).awaitTermination()
    ranked = (
        workspace.table(schemas.TRENDING)
        .read()
        .select("*", posexplode("movies").alias("at", "movie"))
    )
    return ranked.select("window_start", (col("at") + 1).alias("rank"), "movie.*")


def stream_prediction_error(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream the logged events and return the model's hourly error and the number of events it could not score."""
    workspace = Workspace(spark, data_dir, out_dir)
    events = stream_input(spark, data_dir, "rating_events")
    start_prediction_error(workspace, events, trigger=AVAILABLE_NOW).awaitTermination()
    hourly_errors = workspace.table(schemas.HOURLY_ERROR).read()
    return hourly_errors.select(
        "window_start",
        "n_events",
        (col("n_events") - col("n_scored")).alias("n_cold"),
        sqrt(try_divide("squared_error_sum", "n_scored")).alias("rmse"),
        try_divide("error_sum", "n_scored").alias("mean_error"),
    )


def _deduplicate_per_window(
    df: DataFrame, window: str, slide: str, max_lateness: str | None
) -> DataFrame:
    """Replace `ts` with each `window` that contains it and deduplicate the rows within each window."""
    key_cols = df.drop("ts").columns
    # Two rows belong to the same windows if the same windows have started and ended as of their timestamps.
    for name, time_col in (
        ("begun", col("ts")),
        ("ended", expr(f"ts - INTERVAL '{window}'")),
    ):
        df = df.withColumn(name, F.window(time_col, slide)["start"])
    reduced = thinned(df, "begun", "ended", *key_cols)
    return (
        with_lateness(reduced, max_lateness)
        .select(F.window("ts", window, slide), *key_cols)
        .dropDuplicates()
    )
