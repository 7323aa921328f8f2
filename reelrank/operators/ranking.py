"""Skew-tolerant ranking and row numbering within groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from reelrank import defaults
from reelrank.functions.numbers import rank_key
from reelrank.runtime import materialize

MAX_GROUP_ROWS = 200_000

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024


def score_order(
    score_col: str, tie_break_col: str, decimals: int = defaults.RANK_DECIMALS
) -> list[Column]:
    """Return the standard sort order: rounded score descending, then id ascending."""
    return [rank_key(col(score_col), decimals).desc(), col(tie_break_col).asc()]


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `rank_col`.

    Spark's window group limit keeps `k` rows per group in each task before the shuffle, so group size does not
    matter. It only applies up to a threshold on `k`; above that, groups are salted and each bucket is truncated first.
    """
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted_window = Window.partitionBy(
            *group_cols, pmod(xxhash64(*df.columns), _SALT_BUCKETS)
        ).orderBy(*order)
        df = df.withColumn(rank_col, row_number().over(salted_window)).where(
            col(rank_col) <= k
        )
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= k)


def global_top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Return the top `n` rows overall with their `rank`. Each task emits at most `n` rows."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def collect_ordered(position_col: str, value: Column | str) -> Column:
    """Aggregate a group of bounded size into an array ordered by a unique position."""
    entry = struct(
        position_col, (col(value) if isinstance(value, str) else value).alias("value")
    )
    return sort_array(collect_list(entry))["value"]


def to_lists(ranked: DataFrame, group_cols: list[str], **arrays: str) -> DataFrame:
    """Collect the output of `top_k` into one row per group; `arrays` maps each new array to its source column."""
    return ranked.groupBy(group_cols).agg(
        *(
            collect_ordered("rank", column).alias(name)
            for name, column in arrays.items()
        )
    )


def explode_with_rank(lists: DataFrame, **columns: str) -> DataFrame:
    """Explode parallel arrays into rows with a `rank`; `columns` maps each new column to its source array."""
    (first_name, first_array), *others = columns.items()
    passthrough_cols = [name for name in lists.columns if name not in columns.values()]
    return lists.select("*", posexplode(first_array).alias("_at", first_name)).select(
        *passthrough_cols,
        (col("_at") + 1).alias("rank"),
        first_name,
        *(col(array)[col("_at")].alias(name) for name, array in others),
    )


def get_group_size_stats(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the total row count and the size of the largest group."""
    total, largest = df.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    return total or 0, largest or 0


def number_rows(
    df: DataFrame,
    key: str,
    order: list[Column],
    largest_group_size: int | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add `pos`, the 1-based row number within each group, without sorting a large group in a single task.

    When a group exceeds `max_group_rows`, the rows are range-partitioned on key and order, which splits large
    groups across consecutive partitions. Each partition is numbered independently and offset by the group's row
    count in the preceding ones. Pass `largest_group_size` if it is already known.
    """
    if largest_group_size is None:
        largest_group_size = get_group_size_stats(df, key)[1]
    if largest_group_size <= max_group_rows:
        return df.withColumn(
            "pos",
            row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint"),
        )

    # Range bounds are sampled, so materialize to give both downstream reads the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(key, *order).withColumn("_stretch", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(key, "_stretch")
        .count()
        .select(key, "_stretch", F.sum("count").over(preceding_window).alias("_shift"))
        .where(col("_shift").isNotNull())
    )
    local_row_number = row_number().over(
        Window.partitionBy(key, "_stretch").orderBy(*order)
    )
    # Only a partition's first group can continue from an earlier partition, so there is at most one offset per partition.
    return partitioned.join(broadcast(offsets), [key, "_stretch"], "left").select(
        *df.columns, (local_row_number + coalesce("_shift", lit(0))).alias("pos")
    )
