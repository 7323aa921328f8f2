"""Key-value store of serialized recommendation lists, used to serve page requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.functions.packing import OFFLINE_SUFFIX, nearline_key, pack_scored
from reelrank.runtime import run_concurrently
from reelrank.sources import schemas
from reelrank.sources.table import Table


class ServingStore:
    """Two keyed tables, one for the offline keys and one for all others, so that each tier has its own writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.offline = Table(spark, folder, schemas.OFFLINE_STORE)
        self.nearline = Table(spark, folder, schemas.NEARLINE_STORE)

    def exists(self) -> bool:
        """Return whether both the offline and nearline tables exist."""
        return self.offline.exists() and self.nearline.exists()

    def entries(self) -> DataFrame:
        """Return every `cache_key` and its `cache_value` from both tables."""
        return (
            self.offline.read()
            .union(self.nearline.read())
            .select("cache_key", "cache_value")
        )

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the store with the given entries."""
        self._fill(entries, lambda table: True)

    def seed(self, entries: DataFrame) -> None:
        """Initialize the store from the given entries, skipping any table that already exists."""
        self._fill(entries, lambda table: not table.exists())

    def _fill(self, entries: DataFrame, should_write: Callable[[Table], bool]) -> None:
        is_offline = col("cache_key").endswith(OFFLINE_SUFFIX)

        def write_table(table: Table, df: DataFrame) -> None:
            if should_write(table):
                table.replace(to_batch_entries(df))

        run_concurrently(
            self.spark,
            lambda: write_table(self.offline, entries.where(is_offline)),
            lambda: write_table(self.nearline, entries.where(~is_offline)),
        )


def to_batch_entries(entries: DataFrame) -> DataFrame:
    """Convert batch output to store entries. `line_id` is null because there is no source stream line."""
    return entries.select("cache_key", "cache_value", lit(None).alias("line_id"))


def to_stream_entries(recs: DataFrame) -> DataFrame:
    """Serialize `user_id, item_ids, scores` rows as nearline store entries, with the source `event_id` as `line_id`."""
    return recs.select(
        nearline_key(col("user_id")).alias("cache_key"),
        pack_scored(col("item_ids"), col("scores")).alias("cache_value"),
        col("event_id").alias("line_id"),
    )
