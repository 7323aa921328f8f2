"""Audience summaries per genre and year, updated incrementally with each delivery."""

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelrank.functions.ratings import is_valid_rating
from reelrank.operators import popularity
from reelrank.sources import feeds, files
from reelrank.sources.versions import Versions
from reelrank.workspace import Workspace

FIRST_DELIVERY = "file_lines"

_FOLDER = "audience"
_SKETCH_SCHEMA = "genre string, time_span string, n_ratings bigint, n_delivered bigint, users binary, ratings binary"
_MERGED_DELIVERIES_FILE = "deliveries.json"

log = logging.getLogger(__name__)


class AudienceSummaries:
    """Stored audience sketches and the names of the deliveries merged into them, committed together atomically."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._versions = Versions(workspace.spark, f"{workspace.out_dir}/{_FOLDER}")
        if self._versions.latest() is None:
            history = workspace.starting_rows("ratings").where(is_valid_rating())
            sketches = popularity.build_audience_sketches(history, workspace.movies())
            self._store(sketches.withColumn("n_delivered", lit(0).cast("bigint")), [])

    def sketches(self) -> DataFrame:
        return self._workspace.spark.read.schema(_SKETCH_SCHEMA).parquet(
            f"{self._versions.latest().path}/sketches"
        )

    def deliveries(self) -> list[str]:
        return json.loads(
            files.read_text(
                self._workspace.spark,
                f"{self._versions.latest().path}/{_MERGED_DELIVERIES_FILE}",
            )
        )

    def merge(self, delivery: str, lines: DataFrame) -> None:
        """Merge a delivery's rating lines without rereading earlier ratings. Idempotent per delivery name."""
        workspace = self._workspace
        merged_deliveries = self.deliveries()
        if delivery in merged_deliveries:
            log.info("delivery %s has been merged before", delivery)
            return
        parsed = feeds.parse_ratings(lines)
        rejected = feeds.rejected(parsed).withColumn("delivery", lit(delivery))
        workspace.quarantine(
            f"{_FOLDER}/{hashlib.sha256(delivery.encode()).hexdigest()[:16]}", rejected
        )
        new_sketches = popularity.build_audience_sketches(
            feeds.accepted(parsed), workspace.movies()
        )
        all_sketches = self.sketches().unionByName(
            new_sketches.withColumn("n_delivered", col("n_ratings"))
        )
        self._store(
            popularity.merge_sketches(all_sketches), [*merged_deliveries, delivery]
        )

    def _store(self, sketches: DataFrame, deliveries: list[str]) -> None:
        def write(path: str) -> None:
            sketches.write.parquet(f"{path}/sketches")
            files.write_text(
                sketches.sparkSession,
                f"{path}/{_MERGED_DELIVERIES_FILE}",
                json.dumps(deliveries),
            )

        self._workspace.export(_FOLDER, write)


def genre_audience_update(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Merge each ratings delivery into the stored summaries exactly once, and return audience estimates.

    The summaries are initialized from the rating history. The files at `source` are merged under the name `delivery`.
    If both arguments are omitted, the first arrival of every logged delivery is merged.
    """
    if (source is None) != (delivery is None):
        raise ValueError("source and delivery go together")
    workspace = Workspace(spark, data_dir, out_dir)
    summaries = AudienceSummaries(workspace)
    summaries.merge(delivery or FIRST_DELIVERY, workspace.lines("ratings", source))
    if source is None:
        later_lines = workspace.starting_rows("later_file_lines")
        arrivals = (
            later_lines.groupBy("delivery")
            .agg(F.min("arrival_no").alias("arrival_no"))
            .orderBy("arrival_no")
        )
        for name, arrival_no in arrivals.collect():
            predicate = (
                (col("delivery") == name)
                & (col("arrival_no") == arrival_no)
                & (col("feed") == "ratings")
            )
            summaries.merge(name, later_lines.where(predicate))
    return popularity.estimate_audience(summaries.sketches())
