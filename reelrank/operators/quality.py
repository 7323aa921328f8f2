"""Data quality checks for the recommender's inputs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when, zeroifnull

from reelrank.functions.ratings import has_ids, is_rating_in_range
from reelrank.functions.times import is_plausible_epoch
from reelrank.operators.similarity import directed

RATING_STEP = 0.5


def count_rating_check_failures(ratings: DataFrame) -> DataFrame:
    """Count the raw ratings that fail each check in a single scan, returning `check_name, n_rows, share`."""
    rating = col("rating")
    row_count = col("copies")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count))

    checks = {
        "total": F.sum(row_count),
        "null_id": count_where(~has_ids()),
        "null_rating": count_where(rating.isNull()),
        "rating_range": count_where(rating.isNotNull() & ~is_rating_in_range()),
        "off_step": count_where(is_rating_in_range() & (rating % RATING_STEP != 0)),
        "bad_time": count_where(~is_plausible_epoch(col("epoch_s"))),
        "repeated_row": F.sum(row_count - 1),
        "repeated_pair": count_where(has_ids()) - 1,
    }
    distinct_rows = ratings.groupBy("user_id", "item_id", "rating", "epoch_s").agg(
        F.count("*").alias("copies")
    )
    per_pair = distinct_rows.groupBy("user_id", "item_id").agg(
        *(count.alias(name) for name, count in checks.items())
    )
    totals = per_pair.agg(
        F.sum("total").alias("n_all"),
        *(zeroifnull(F.sum(name)).alias(name) for name in checks)
    )
    return totals.unpivot("n_all", list(checks), "check_name", "n_rows").select(
        "check_name", "n_rows", try_divide("n_rows", "n_all").alias("share")
    )


def compute_movie_coverage(
    ratings: DataFrame,
    events: DataFrame,
    items: DataFrame,
    pairs: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Check whether each rated movie is in the model, similarity pairs and catalogue, using one shuffle and no joins."""
    sources = {
        "n_ratings": ratings,
        "n_events": events,
        "n_vectors": directed(items),
        "n_neighbors": pairs,
        "n_listings": movies,
    }
    tagged = [
        df.select("item_id", lit(source_id).alias("source"))
        for source_id, df in enumerate(sources.values())
    ]
    counts = (
        count_if(col("source") == source_id).alias(name)
        for source_id, name in enumerate(sources)
    )
    has_vector = col("n_vectors") > 0
    in_catalog = col("n_listings") > 0
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("item_id")
        .agg(*counts)
        .where("n_ratings + n_events > 0")
        .select(
            "item_id",
            "n_ratings",
            "n_events",
            has_vector.alias("has_vector"),
            "n_neighbors",
            in_catalog.alias("in_catalog"),
            (has_vector & in_catalog & (col("n_neighbors") > 0)).alias("covered"),
        )
    )
