"""Factor model inference: predicted ratings, top movies per user and top users per movie."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank import defaults
from reelrank.functions.vectors import dot
from reelrank.model import FactorModel
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import explode_with_rank
from reelrank.operators.search import Ask, ranking_index
from reelrank.operators.search.approximate import RECALL, approximate_top

# Ranking at this many decimals matches the unrounded scores, apart from floating-point noise.
FULL_PRECISION = 12

# 4 and 160 MB of doubles. Broadcasting the movies saves far more, as it avoids shuffling a vector with every pair.
MAX_BROADCAST_USER_VALUES = 500_000
MAX_BROADCAST_MOVIE_VALUES = 20_000_000


def predict(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add the unclipped `prediction` (null if a vector is missing) and the flags `has_user` and `has_item`.

    Both hash joins hold the vectors in memory and stream the pairs, so no task sorts the pairs of a hot key.
    """

    def join_features(
        df: DataFrame, vectors: DataFrame, entity: str, max_broadcast_values: int
    ) -> DataFrame:
        vectors = vectors.select(
            f"{entity}_id", col("features").alias(f"{entity}_features")
        )
        join_hint = (
            "broadcast"
            if vectors.count() * model.rank <= max_broadcast_values
            else "shuffle_hash"
        )
        return skew_join(df, vectors.hint(join_hint), f"{entity}_id", "left")

    with_features = join_features(pairs, model.users, "user", MAX_BROADCAST_USER_VALUES)
    with_features = join_features(
        with_features, model.items, "item", MAX_BROADCAST_MOVIE_VALUES
    )
    return with_features.select(
        *pairs.columns,
        dot("user_features", "item_features", model.rank).alias("prediction"),
        col("user_features").isNotNull().alias("has_user"),
        col("item_features").isNotNull().alias("has_item"),
    )


class MovieRanker:
    """Ranks movies using a vector index that is built once and reused across users and micro-batches."""

    def __init__(self, items: DataFrame, rank: int):
        self._index = ranking_index(to_search_vectors(items, "item_id"), rank)

    def best(
        self,
        users: DataFrame,
        n: int,
        seen: DataFrame | None = None,
        decimals: int = defaults.RANK_DECIMALS,
    ) -> DataFrame:
        """Return each user's top `n` movies as `user_id, item_ids, scores`, excluding the pairs in `seen`."""
        request = Ask(
            n, excluded=_to_exclusions(seen, "user_id", "item_id"), decimals=decimals
        )
        return self._index.top(to_search_vectors(users, "user_id"), request).toDF(
            "user_id", "item_ids", "scores"
        )


def recommend_movies(
    model: FactorModel,
    n: int,
    seen: DataFrame | None = None,
    decimals: int = defaults.RANK_DECIMALS,
) -> DataFrame:
    """Return the top `n` movies for every user in the model. See `MovieRanker.best`."""
    return MovieRanker(model.items, model.rank).best(model.users, n, seen, decimals)


def recommend_movies_approx(
    model: FactorModel, n: int, recall: float = RECALL
) -> DataFrame:
    """Approximate `recommend_movies`, targeting the given `recall` of the exact top `n`."""
    users = to_search_vectors(model.users, "user_id")
    items = to_search_vectors(model.items, "item_id")
    return approximate_top(users, items, Ask(n), False, recall).toDF(
        "user_id", "item_ids", "scores"
    )


def recommend_users(
    model: FactorModel, n: int, seen: DataFrame | None = None
) -> DataFrame:
    """Return each movie's top `n` users as `item_id, rank, user_id, score`, excluding the pairs in `seen`."""
    index = ranking_index(to_search_vectors(model.users, "user_id"), model.rank)
    lists = index.top(
        to_search_vectors(model.items, "item_id"),
        Ask(n, excluded=_to_exclusions(seen, "item_id", "user_id")),
    )
    return explode_with_rank(
        lists.withColumnRenamed("id", "item_id"), user_id="match_ids", score="scores"
    )


def explode_recommendations(lists: DataFrame) -> DataFrame:
    """Explode the `item_ids, scores` arrays into `rank, item_id, score` rows."""
    return explode_with_rank(lists, item_id="item_ids", score="scores")


def to_search_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    """Project a factor table to the `id, features` schema used by vector search."""
    return vectors.select(col(id_col).alias("id"), "features")


def _to_exclusions(
    seen: DataFrame | None, query_id_col: str, target_id_col: str
) -> DataFrame | None:
    return (
        None
        if seen is None
        else seen.select(query_id_col, target_id_col).toDF("id", "match_id")
    )
