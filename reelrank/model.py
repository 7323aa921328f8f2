"""Latent factor model, stored as user and item factor tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelrank import defaults
from reelrank.functions.vectors import is_valid_vector
from reelrank.operators.joins import filter_by_batch_keys


@dataclass(frozen=True)
class FactorModel:
    """Factor tables `users(user_id, features)` and `items(item_id, features)`; vectors hold `rank` finite doubles."""

    users: DataFrame
    items: DataFrame
    rank: int = defaults.RANK

    def narrowed_to(self, batch: DataFrame) -> "FactorModel":
        """Filter to the vectors that a micro-batch needs, so a large model is scanned but not shuffled."""
        return FactorModel(
            filter_by_batch_keys(self.users, batch, "user_id"),
            filter_by_batch_keys(self.items, batch, "item_id"),
            self.rank,
        )

    def vectors(self) -> DataFrame:
        """Union the user and item factors, replacing their id columns with `side` and `entity_id`."""
        return union_users_and_items(self.users, self.items)


def filter_valid_vectors(factors: DataFrame, rank: int = defaults.RANK) -> DataFrame:
    """Keep the rows of a factor table that have a valid vector. Invalid vectors are treated as missing."""
    return factors.where(is_valid_vector(col("features"), rank))


def union_users_and_items(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a table keyed by `user_id` with one keyed by `item_id` that otherwise has the same schema."""

    def tag_with_side(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnRenamed(f"{side}_id", "entity_id").select(
            lit(side).alias("side"), "*"
        )

    return tag_with_side(users, "user").unionByName(tag_with_side(items, "item"))
