"""Baseline predictor: the global mean plus user and movie biases."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelrank import defaults
from reelrank.model import union_users_and_items
from reelrank.operators import als
from reelrank.operators.metrics import mean_rating
from reelrank.operators.sparse import Vectors, iterating
from reelrank.runtime import materialize

# Shrinks each bias towards zero, equivalent to adding this many average ratings.
DAMPING = 10


def fit_biases(
    ratings: DataFrame, iterations: int = defaults.ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Alternately fit movie and user biases, starting at zero. Returns `side, entity_id, n_ratings, bias, global_mean`."""
    global_mean = mean_rating(ratings) or 0.0

    def sum_residuals(
        fixed_vectors: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        n, deviation = weights
        return np.add.reduceat(
            np.column_stack([n, deviation - n * fixed_vectors[1]]),
            np.cumsum(sizes) - sizes,
        )

    def compute_biases(sums: np.ndarray) -> np.ndarray:
        return np.column_stack([sums[:, 0], sums[:, 1] / (sums[:, 0] + damping)])

    def to_dataframe(vectors: Vectors, id_col: str) -> DataFrame:
        return vectors.rows().selectExpr(
            f"id AS {id_col}", "bigint(features[0]) AS n_ratings", "features[1] AS bias"
        )

    with als.trainer(
        ratings.withColumn("rating", col("rating") - global_mean)
    ) as trainer:
        initial_users = (
            trainer.totals.select("user_id")
            .distinct()
            .withColumn("features", lit([0.0, 0.0]))
        )
        with iterating(
            initial_users, 2, iterations * trainer.n_vectors, trainer.larger_side
        ) as users:
            for _ in range(iterations):
                items = trainer.by_item.step(users, sum_residuals, compute_biases)
                users = trainer.by_user.step(items, sum_residuals, compute_biases)
            biases = materialize(
                union_users_and_items(
                    to_dataframe(users, "user_id"), to_dataframe(items, "item_id")
                )
            )
    return biases.withColumn("global_mean", lit(global_mean))
