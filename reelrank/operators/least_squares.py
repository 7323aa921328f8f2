"""A single least-squares update of the user or item factors, with the other side held fixed."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from reelrank import defaults
from reelrank.kernels import arrays, ridge
from reelrank.operators.joins import skew_join

OTHER_SIDE = {"user_id": "item_id", "item_id": "user_id"}


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate repeated ratings into `user_id, item_id, n, total`, the sufficient statistics for a fit."""
    return ratings.groupBy("user_id", "item_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def refit_factors(
    totals: DataFrame,
    id_col: str,
    fixed_factors: DataFrame,
    rank: int,
    regularization: float = defaults.REGULARIZATION,
) -> DataFrame:
    """For each id in `id_col`, solve for the x that minimises `sum((rating - x.v)^2) + regularization * n * x.x`.

    The sum runs over the id's `n_ratings` ratings that have a matching vector v in `fixed_factors`. Ids with no such
    ratings are omitted.

    The normal equations are plain sums that Spark partially aggregates map-side, so hot keys do not cause task
    skew. Python only solves the resulting small linear systems.
    """
    gram_sql = ", ".join(
        f"sum(n * features[{i}] * features[{j}])"
        for i, j in zip(*np.triu_indices(rank))
    )
    moments = array(*(expr(f"sum(total * features[{i}])") for i in range(rank)))
    equations = (
        skew_join(
            totals,
            fixed_factors.select(OTHER_SIDE[id_col], "features"),
            OTHER_SIDE[id_col],
        )
        .groupBy(id_col)
        .agg(
            F.sum("n").alias("n_ratings"),
            expr(f"array({gram_sql})").alias("gram"),
            moments.alias("moments"),
        )
    )

    def solve(batches):
        for batch in batches:
            penalties = regularization * np.asarray(batch["n_ratings"])
            solutions = ridge.solve(
                arrays.to_matrix(batch["gram"]),
                arrays.to_matrix(batch["moments"]),
                penalties,
            )
            features = arrays.to_list_array(
                solutions.ravel(), np.full(*solutions.shape)
            )
            yield batch.select([id_col, "n_ratings"]).append_column(
                "features", features
            )

    return equations.mapInArrow(
        solve, f"{id_col} bigint, n_ratings bigint, features array<double>"
    )
