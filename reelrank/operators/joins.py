"""Join helpers for skewed keys, where a single key may account for a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    lit,
    unix_micros,
)
from pyspark.sql.types import LongType, StringType, TimestampType

MAX_BROADCAST_ROWS = 1_000_000

_JOIN_KEY_ENCODERS = {
    LongType: bitwise_not,
    StringType: lambda key: key.cast("binary"),
    TimestampType: unix_micros,
}


def skew_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a skewed `left` side to a `right` side that has a bounded number of rows per key.

    Adaptive query execution (AQE) broadcasts `right` if it is small at runtime, and otherwise splits skewed
    partitions. Splitting requires that both sides come directly from a shuffle and that nothing downstream relies
    on the join's partitioning, so an adjacent aggregation or window on the same key prevents it. Joining on a
    one-to-one encoding of the key gives the join its own partitioning.

    `left` is never broadcast, because Spark estimates exploded rows to be as small as their source file.

    `how` must be 'inner' or a left join type. The first key column must be a bigint, string or timestamp.
    """
    first_key, *other_keys = [key] if isinstance(key, str) else key
    encoded_key = _JOIN_KEY_ENCODERS[type(left.schema[first_key].dataType)](
        col(first_key)
    )
    keyed_right = right.withColumn("_key", encoded_key).withColumnRenamed(
        first_key, "_found"
    )
    joined = left.withColumn("_key", encoded_key).join(
        keyed_right, ["_key", *other_keys], "left" if how == "inner" else how
    )
    if how == "inner":
        # A plain null check would let the optimizer rewrite this back into an inner join.
        joined = joined.where(coalesce(col(first_key) == col("_found"), lit(False)))
    return joined.drop("_key", "_found")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count `df` and add a broadcast hint if it is small, to avoid a shuffle. Assumes only a few numeric columns."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose key appears in a micro-batch."""
    return table.join(
        broadcast_if_small(batch.select(key).distinct()), key, "left_semi"
    )
