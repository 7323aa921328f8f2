"""Popularity and audience aggregations by movie and genre. All functions expect validated ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from reelrank.functions.catalog import genre_groups
from reelrank.functions.ratings import is_like
from reelrank.functions.times import year_label
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import global_top_n, top_k

# Sketch sizes: a standard error of 0.6% on distinct users, and well under 0.5% on the median's rank.
USER_SKETCH_LG_K = 15
RATING_SKETCH_K = 2048


def aggregate_movie_likes(ratings: DataFrame) -> DataFrame:
    """For each movie with at least one like, compute `n_likers` and the `mean_rating` over all its ratings."""
    per_user = ratings.groupBy("item_id", "user_id").agg(
        bool_or(is_like()).alias("likes"),
        count("*").alias("n"),
        F.sum("rating").alias("total"),
    )
    per_movie = per_user.groupBy("item_id").agg(
        count_if("likes").alias("n_likers"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )
    return per_movie.where("n_likers > 0")


def rank_most_liked(ratings: DataFrame, n: int) -> DataFrame:
    """Return the top `n` movies, ranked by the number of users who like them."""
    return global_top_n(
        aggregate_movie_likes(ratings.where(is_like())), _popularity_order(), n
    )


def rank_most_liked_by_genre(
    ratings: DataFrame, movies: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` movies per genre, ranked by the number of users who like them."""
    liked = (
        aggregate_movie_likes(ratings)
        .join(movies, "item_id")
        .withColumn("genre", explode(genre_groups(col("genres"))))
    )
    return top_k(liked, ["genre"], _popularity_order(), n).select(
        "genre", "rank", "item_id", "n_likers", "mean_rating"
    )


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and build mergeable sketches of users (HLL) and rating values (KLL) per genre and year."""
    genres = movies.select("item_id", genre_groups(col("genres")).alias("genres"))
    default_genres = genre_groups(lit(None).cast("string"))
    enriched = skew_join(ratings, genres, "item_id", "left").withColumn(
        "time_span", year_label(col("epoch_s"))
    )
    enriched = enriched.withColumn("genre", explode(coalesce("genres", default_genres)))
    return enriched.groupBy("genre", "time_span").agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", USER_SKETCH_LG_K).alias("users"),
        kll_sketch_agg_double("rating", RATING_SKETCH_K).alias("ratings"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches and sum counts by genre and time span, for example across two batches."""
    return sketches.groupBy("genre", "time_span").agg(
        *(F.sum(name).alias(name) for name in _get_count_columns(sketches)),
        hll_union_agg("users").alias("users"),
        kll_merge_agg_double("ratings", RATING_SKETCH_K).alias("ratings"),
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and median rating per genre and year, with a per-genre rollup as time span 'all'."""
    return sketches.unionByName(
        merge_sketches(sketches.withColumn("time_span", lit("all")))
    ).select(
        "genre",
        "time_span",
        *_get_count_columns(sketches),
        hll_sketch_estimate("users").alias("est_users"),
        kll_sketch_get_quantile_double("ratings", lit(0.5)).alias("est_median"),
    )


def _get_count_columns(sketches: DataFrame) -> list[str]:
    return [name for name in sketches.columns if name.startswith("n_")]


def _popularity_order() -> list[Column]:
    return [desc("n_likers"), asc("item_id")]
