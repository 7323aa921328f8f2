"""As-of join: match each row to the latest record for its key at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from reelrank.functions.times import window_start
from reelrank.operators.joins import skew_join


def as_of_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Add a `latest` struct to each `left` row: the latest `right` row for its key at or before its `ts`, or null.

    The struct holds `ts` followed by the other non-key columns of `right`; ties go to the highest values. To avoid a
    range join, both sides are unioned into one timeline per key and bucketed by minute. The latest record is then
    forward-filled within each bucket and across buckets.
    """
    record = struct(
        "ts", *(name for name in right.columns if name not in (key, "ts"))
    ).alias("mark")
    timeline = (
        right.select(key, "ts", record)
        .unionByName(left.select(key, "ts"), allowMissingColumns=True)
        .groupBy(key, "ts")
        .agg(F.max("mark").alias("mark"))
        .withColumn("minute", window_start(col("ts"), 60))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_minute = timeline.groupBy(key, "minute").agg(F.max("mark").alias("mark"))
    forward_filled = latest_per_minute.select(
        key, "minute", F.max("mark").over(preceding_window).alias("carried")
    )
    latest_in_minute = F.max("mark").over(
        Window.partitionBy(key, "minute").orderBy("ts")
    )
    latest = timeline.join(forward_filled, [key, "minute"]).select(
        key, "ts", coalesce(latest_in_minute, "carried")
    )
    return skew_join(left, latest.toDF(key, "ts", "latest"), [key, "ts"], "left")
