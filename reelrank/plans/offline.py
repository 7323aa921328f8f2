"""Offline-tier batch jobs that generate recommendations from the active model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, lit, when

from reelrank import defaults
from reelrank.functions.numbers import rank_key
from reelrank.operators import merges, recommend, serving
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import global_top_n
from reelrank.operators.recommend import (
    MovieRanker,
    recommend_movies,
    explode_recommendations,
)
from reelrank.operators.search.approximate import RECALL
from reelrank.runtime import run_concurrently, materialize
from reelrank.sources import schemas
from reelrank.sources.store import to_batch_entries
from reelrank.workspace import Workspace


def predict_ratings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict a rating for each holdout user-item pair, regardless of its actual rating, and flag cold starts."""
    workspace = Workspace(spark, data_dir, out_dir)
    pairs = (
        workspace.input("holdout_ratings")
        .select("user_id", "item_id")
        .dropna()
        .distinct()
    )
    has_user = col("has_user")
    has_item = col("has_item")
    status = (
        when(has_user & has_item, "ok")
        .when(has_item, "cold_user")
        .when(has_user, "cold_item")
    )
    return recommend.predict(pairs, workspace.model()).select(
        "user_id",
        "item_id",
        "prediction",
        status.otherwise("cold_both").alias("status"),
    )


def user_top_n(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
) -> DataFrame:
    """Overwrite the offline recommendation tier with each user's top `n` movies, including already rated ones."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.table(schemas.tier_spec("offline")).replace(
        explode_recommendations(recommend_movies(workspace.model(), n))
    )


def user_top_n_unseen(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
) -> DataFrame:
    """Return each user's top `n` catalog movies with titles, excluding movies they have already rated."""
    workspace = Workspace(spark, data_dir, out_dir)
    model = workspace.model()
    titles = workspace.movies().select("item_id", "title")
    recs = MovieRanker(serving.filter_in_catalog(model.items, titles), model.rank).best(
        model.users, n, workspace.seen()
    )
    return skew_join(explode_recommendations(recs), titles, "item_id").select(
        "user_id", "rank", "item_id", "score", "title"
    )


def approx_user_top_n(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
    recall: float = RECALL,
) -> DataFrame:
    """Return each user's approximate top `n` movies, scoring only a candidate subset of the catalog."""
    return explode_recommendations(
        recommend.recommend_movies_approx(
            Workspace(spark, data_dir, out_dir).model(), n, recall
        )
    )


def item_top_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
) -> DataFrame:
    """Return each movie's top `n` users by predicted rating, excluding users who have already rated it."""
    workspace = Workspace(spark, data_dir, out_dir)
    return recommend.recommend_users(workspace.model(), n, workspace.ratings())


def global_best_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n_lowest: int = 100,
    n_highest: int = 10,
) -> DataFrame:
    """Return the lowest- and highest-scoring top-1 recommendations across all users."""
    top_recs = materialize(
        explode_recommendations(
            recommend_movies(Workspace(spark, data_dir, out_dir).model(), 1)
        )
    )
    sort_key = rank_key(col("score"))
    lowest = global_top_n(
        top_recs, [sort_key.asc(), asc("user_id")], n_lowest
    ).withColumn("list_name", lit("lowest"))
    highest = global_top_n(
        top_recs, [sort_key.desc(), asc("user_id")], n_highest
    ).withColumn("list_name", lit("highest"))
    return lowest.union(highest).select(
        "list_name", "rank", "user_id", "item_id", "score"
    )


def publish_offline_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_user: int | None = None,
    last_user: int | None = None,
    n: int = defaults.OFFLINE_LIST_SIZE,
) -> DataFrame:
    """Upsert each user's top `n` movies into the serving store, optionally for a range of user IDs only.

    Returns all store entries with the upsert outcome for each key.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model = workspace.model()
    users = model.users
    if first_user is not None:
        users = users.where(col("user_id") >= first_user)
    if last_user is not None:
        users = users.where(col("user_id") <= last_user)
    store, ranker = run_concurrently(
        spark, workspace.store, lambda: MovieRanker(model.items, model.rank)
    )
    previous_entries = store.entries()
    upserted = store.offline.upsert(
        to_batch_entries(serving.serialize_offline_lists(ranker.best(users, n)))
    )
    return merges.with_outcome(
        store.entries(), previous_entries, upserted, ["cache_key"], "replaced"
    )


def fill_offline_cache_misses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.OFFLINE_LIST_SIZE,
) -> DataFrame:
    """Backfill offline recommendations for users whose requests missed the cache.

    Returns those users with their miss count and new cache value, which is null if they have no factor vector.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model = workspace.model()
    store, ranker = run_concurrently(
        spark, workspace.store, lambda: MovieRanker(model.items, model.rank)
    )
    cache_misses = materialize(
        serving.find_offline_cache_misses(
            workspace.input("page_requests"), store.offline.read()
        )
    )
    recs = ranker.best(model.users.join(cache_misses, "user_id", "left_semi"), n)
    upserted = store.offline.upsert(
        to_batch_entries(serving.serialize_offline_lists(recs))
    )
    return cache_misses.join(upserted, "cache_key", "left").select(
        "user_id", "n_misses", "cache_value"
    )
