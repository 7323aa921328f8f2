"""Versioned tables on plain Parquet with overwrite, append and upsert support."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import top_k
from reelrank.runtime import create_empty_df
from reelrank.sources import files
from reelrank.sources.versions import Version, Versions

COMPACTION_INTERVAL = 12
MAX_CHANGE_FOLDERS = 360
BUCKET_BYTES = 8 * 2**20
MAX_BUCKETS = 100_000

_N_BUCKETS_COLUMN = "_n_buckets"


@dataclass(frozen=True)
class TableSpec:
    """A table's folder name, schema and primary key. A table without a key accumulates rows without deduplication."""

    name: str
    schema: str
    key: tuple[str, ...] = ()


class Table:
    """A merge-on-read table stored as a full snapshot plus deltas. Reads return the latest row for each key.

    A write may have a label of the form `<writer>.<number>`, such as a stream ID and micro-batch ID.
    Repeating a writer's most recent label is a no-op, which makes retries idempotent.

    Compaction hash-partitions a large table into buckets by its first key column, adding buckets as it grows.
    Key lookups then scan only the matching buckets and recent deltas, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        compaction_interval: int = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(spec.schema)
        self.key = list(spec.key)
        self.versions = Versions(spark, f"{folder}/{spec.name}")
        self._compaction_interval = compaction_interval

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest() is not None

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table as of this call.

        `matching` contains the leading key columns and filters the read to those values before versions are
        merged. `before` reads the table as it was before the write with that label.
        """
        live_versions = self._live(self._written_as(before))
        if not live_versions:
            return create_empty_df(self.spark, self.schema.toDDL())

        def scan_versions(versions: list[Version]) -> DataFrame:
            if matching is None:
                return self._scan(*(version.path for version in versions))
            df = self._scan(
                *(
                    path
                    for version in versions
                    for path in self._folders_with(version, matching)
                )
            )
            return skew_join(df, matching, matching.columns, "left_semi")

        if len(live_versions) == 1 or not self.key:
            return scan_versions(live_versions).drop("_version")
        changed_rows = scan_versions(live_versions[1:])
        unchanged_rows = scan_versions(live_versions[:1]).join(
            changed_rows, self.key, "left_anti"
        )
        if len(live_versions) > 2:
            changed_rows = top_k(changed_rows, self.key, [desc("_version")], 1, "_age")
        return unchanged_rows.select(self.schema.names).union(
            changed_rows.select(self.schema.names)
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self._write(df, True, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append to the table and return the written rows."""
        return self._write(df, False, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert `df`, which must have at most one row per key, and return the written rows.

        Only a delta is written. Deltas are compacted once their total size is comparable to the last
        snapshot, which avoids rewriting a large table for a few small changes.
        """
        written_rows = self.append(df, label)
        snapshot, *deltas = self._live()
        if deltas and len(deltas) % self._compaction_interval == 0:
            snapshot_bytes, *delta_bytes = (
                files.size_in_bytes(self.spark, version.path)
                for version in (snapshot, *deltas)
            )
            needs_bucketing = (
                snapshot_bytes > 2 * BUCKET_BYTES and not self._bucket_count(snapshot)
            )
            if (
                needs_bucketing
                or 2 * sum(delta_bytes) >= snapshot_bytes
                or len(deltas) >= MAX_CHANGE_FOLDERS
            ):
                self.compact()
        return written_rows

    def compact(self) -> None:
        """Merge a keyed table's deltas into a new snapshot, in buckets of about `BUCKET_BYTES`."""
        n_bytes = sum(
            files.size_in_bytes(self.spark, version.path) for version in self._live()
        )
        self._write(
            self.read(), True, None, min(MAX_BUCKETS, math.ceil(n_bytes / BUCKET_BYTES))
        )

    def superseded(self) -> list[str]:
        """Return the version folders that new reads no longer use, so a storage retention policy can expire them."""
        return [version.path for version in self.versions.newest_first()][
            len(self._live()) :
        ]

    def _live(self, before: Version | None = None) -> list[Version]:
        """Return the latest snapshot and subsequent deltas, oldest first."""
        live_versions = []
        for version in self.versions.newest_first():
            if before is None or version.number < before.number:
                live_versions.append(version)
                if version.is_full:
                    break
        return live_versions[::-1]

    def _written_as(self, label: str | None) -> Version | None:
        """Return the writer's latest version if its label matches exactly, otherwise None."""
        if label is None:
            return None
        writer_prefix = label.rpartition(".")[0] + "."
        latest = next(
            (
                version
                for version in self.versions.newest_first()
                if version.label.startswith(writer_prefix)
            ),
            None,
        )
        return latest if latest and latest.label == label else None

    def _write(
        self, df: DataFrame, is_full: bool, label: str | None, n_buckets: int = 1
    ) -> DataFrame:
        version = self._written_as(label)
        if version is None:
            version = self.versions.begin(is_full, label)
            columns = [col(field.name).cast(field.dataType) for field in self.schema]
            df = df.select(*columns, lit(version.number).alias("_version"))
            if n_buckets > 1:
                df = df.withColumn("key_bucket", self._bucket(n_buckets)).hint(
                    "rebalance", "key_bucket"
                )
                df.write.partitionBy("key_bucket").parquet(version.path)
                files.write_text(
                    self.spark, f"{version.path}/{_N_BUCKETS_COLUMN}", str(n_buckets)
                )
            else:
                df.write.parquet(version.path)
            self.versions.commit(version)
        return self._scan(version.path).drop("_version")

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            xxhash64(col(self.key[0]).cast(self.schema[self.key[0]].dataType)),
            n_buckets,
        )

    def _bucket_count(self, version: Version) -> int | None:
        marker_path = f"{version.path}/{_N_BUCKETS_COLUMN}"
        has_buckets = version.is_full and files.exists(self.spark, marker_path)
        return int(files.read_text(self.spark, marker_path)) if has_buckets else None

    def _folders_with(self, version: Version, keys: DataFrame) -> list[str]:
        """Prune a version to the folders that may contain the keys. Collects at most `MAX_BUCKETS` bucket IDs."""
        n_buckets = self._bucket_count(version)
        if n_buckets is None:
            return [version.path]
        buckets = keys.select(self._bucket(n_buckets)).distinct().collect()
        if 2 * len(buckets) > n_buckets:
            return [version.path]
        folders = (f"{version.path}/key_bucket={bucket}" for (bucket,) in buckets)
        return [folder for folder in folders if files.exists(self.spark, folder)]

    def _scan(self, *folders: str) -> DataFrame:
        storage_schema = StructType(
            [*self.schema, StructField("_version", IntegerType())]
        )
        return (
            self.spark.read.schema(storage_schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
