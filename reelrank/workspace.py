"""Access to a job's input tables and output storage."""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.functions.ratings import is_valid_event, is_valid_rating, rejection_reason
from reelrank.model import FactorModel, filter_valid_vectors
from reelrank.operators.neighbors import NeighborIndex, full_lists_to_edges
from reelrank.runtime import create_empty_df, scratch_path, get_shared_folder
from reelrank.sources import feeds, files, schemas
from reelrank.sources.inputs import SCHEMAS, input_path, read_input
from reelrank.sources.models import ModelRegistry
from reelrank.sources.store import ServingStore
from reelrank.sources.table import Table, TableSpec
from reelrank.sources.versions import SUCCESS_MARKER, Versions

_MIN_SPLIT_BYTES = 4 * 2**20
_NEIGHBOR_TABLES = (schemas.NEIGHBOR_INDEX, schemas.NEIGHBOR_LISTS)

log = logging.getLogger(__name__)


class _InputModel(FactorModel):
    """A model backed by the input factor tables. Each is loaded lazily, so a job only needs the table it reads."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    @cached_property
    def users(self) -> DataFrame:
        return filter_valid_vectors(self._read("user_factors"))

    @cached_property
    def items(self) -> DataFrame:
        return filter_valid_vectors(self._read("item_factors"))


class Workspace:
    """A read-only folder of raw input tables and a folder for all job outputs.

    Jobs that share `out_dir` build on each other: once one has stored ratings, a catalogue, a serving
    model, neighbours or a serving store there, the others use that instead of the raw input.
    Without `out_dir`, a job gets its own scratch folder under the cluster's shared folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        model_dir: str | None = None,
    ):
        get_shared_folder(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.out_dir = str(out_dir or scratch_path(spark, "workspace"))
        self.models = ModelRegistry(spark, str(model_dir or f"{self.out_dir}/models"))
        self._has_model_dir = model_dir is not None

    def input(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def starting_rows(self, name: str) -> DataFrame:
        """Read the raw input that seeds a stored table, or return an empty DataFrame if it is missing."""
        if files.exists(self.spark, input_path(self.data_dir, name)):
            return self.input(name)
        log.warning(
            "%s holds no table %s, so the stored one starts empty", self.data_dir, name
        )
        return create_empty_df(self.spark, SCHEMAS[name])

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a stored table, which may not exist yet."""
        return Table(self.spark, self.out_dir, spec)

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write the next version of an output with `write_fn`, commit it and return its path."""
        versions = Versions(self.spark, f"{self.out_dir}/{name}")
        version = versions.begin()
        write_fn(version.path)
        versions.commit(version)
        return version.path

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write an output like `export`, but directly under `out_dir/name` for external consumers.

        Files are staged and moved into place once complete. The previous output is archived under `superseded/`.
        """
        target_path = f"{self.out_dir}/{name}"
        archive_path = (
            Versions(self.spark, f"{self.out_dir}/superseded/{name}").begin().path
        )
        write_fn(f"{archive_path}/next")
        if files.exists(self.spark, target_path):
            files.move(self.spark, target_path, f"{archive_path}/previous")
        files.make_folder(self.spark, target_path.rpartition("/")[0])
        files.move(self.spark, f"{archive_path}/next", target_path)
        return target_path

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Write this run's rejected rows to quarantine and return the stored copy."""
        return self.spark.read.schema(df.schema).parquet(
            self.export(f"quarantine/{name}", df.write.parquet)
        )

    def lines(self, feed: str, source: str | None = None) -> DataFrame:
        """Read lines from the text files or latest export at `source`, defaulting to the input lines for `feed`."""
        if source is not None:
            latest_export = Versions(self.spark, source).latest()
            return feeds.read_lines(
                self.spark, latest_export.path if latest_export else source
            )
        file_lines = self.input("file_lines")
        return file_lines.where(file_lines["feed"] == feed).drop("feed")

    def ratings(self) -> DataFrame:
        """Return the rating history, including invalid rows."""
        return self._stored_or_input(schemas.RATINGS)

    def valid_ratings(self) -> DataFrame:
        """Return the ratings with both ids and a value on the star scale."""
        return self.ratings().where(is_valid_rating())

    def set_aside_invalid(self, ratings: DataFrame) -> int:
        """Quarantine invalid ratings with a rejection reason and return their count."""
        invalid_ratings = ratings.where(~is_valid_rating()).withColumn(
            "reason", rejection_reason()
        )
        return self.quarantine("ratings", invalid_ratings).count()

    def holdout(self) -> DataFrame:
        """Return the valid holdout ratings."""
        return self.input("holdout_ratings").where(is_valid_rating())

    def events(self) -> DataFrame:
        """Return the deduplicated logged events that have both ids and a finite rating."""
        return self.input("rating_events").where(is_valid_event()).distinct()

    def seen(self) -> DataFrame:
        """Return a `user_id, item_id` row for every rating and logged event, regardless of the rating value."""
        key_cols = ["user_id", "item_id"]
        return (
            self.ratings()
            .select(key_cols)
            .union(self.input("rating_events").select(key_cols))
        )

    def visitors(self) -> DataFrame:
        """Return each distinct `user_id` that requested a page."""
        return self.input("page_requests").select("user_id").dropna().distinct()

    def movies(self) -> DataFrame:
        """Return the catalogue's titles and genres."""
        return self._stored_or_input(schemas.MOVIES)

    def links(self) -> DataFrame:
        """Return the catalogue's external ids."""
        return self._stored_or_input(schemas.MOVIE_LINKS)

    def model(self, run_tag: str | None = None) -> FactorModel:
        """Load the model saved under `run_tag`, or the serving model if no tag is given.

        The serving model is the one most recently promoted. If there is none, fall back to the default tag when
        `model_dir` was set explicitly, and to the input factor tables otherwise.
        """
        if run_tag is None and (current := self.models.current()):
            return current.load()
        if run_tag is not None or self._has_model_dir:
            return self.models.load(run_tag or defaults.RUN_TAG)
        return _InputModel(self.input)

    def similar_pairs(self) -> DataFrame:
        """Return all `item_id, neighbor_id, sim` pairs of distinct, similar movies from the stored lists or the input."""
        lists_table = self.table(schemas.NEIGHBOR_LISTS)
        if not lists_table.exists():
            return self.input("item_similarities")
        pairs = full_lists_to_edges(lists_table.read()).select(
            "item_id", "neighbor_id", "sim"
        )
        return pairs.where("item_id != neighbor_id AND sim > 0")

    def neighbor_index(self, k: int = defaults.NEIGHBORS) -> NeighborIndex:
        """Return the published index if it is up to date, or build one from the top `k` similar pairs per movie."""
        if not self.has_current_index():
            return NeighborIndex.from_pairs(self.similar_pairs(), k)
        index = NeighborIndex.of(self.table(schemas.NEIGHBOR_INDEX).read())
        if k > defaults.NEIGHBORS:
            max_neighbors = (
                index.lists.selectExpr("max(size(neighbor_ids))").first()[0] or 0
            )
            if defaults.NEIGHBORS <= max_neighbors < k:
                raise ValueError(
                    f"the published index stops at {max_neighbors} neighbours; publish one with k={k} first"
                )
        return index

    def has_current_index(self) -> bool:
        """Return whether an index has been published and no neighbour lists have been stored since."""
        index, lists = (self.table(spec).versions.latest() for spec in _NEIGHBOR_TABLES)
        if index is None or lists is None:
            return index is not None
        index_mtime, lists_mtime = (
            files.modified_at(self.spark, f"{version.path}/{SUCCESS_MARKER}")
            for version in (index, lists)
        )
        return index_mtime >= lists_mtime

    def neighbors_version(self) -> int:
        """Return a version number that is 0 for the input pairs and increases with each index or neighbour list write."""
        return sum(
            latest.number
            for spec in _NEIGHBOR_TABLES
            if (latest := self.table(spec).versions.latest())
        )

    def store_entries(self) -> DataFrame:
        """Read the serving store's entries, falling back to the input dump."""
        store = ServingStore(self.spark, self.out_dir)
        if store.exists():
            return store.entries()
        # Repartition small dumps: Spark reads a small file in one task, but each of these rows explodes into many.
        dump = self.input("cache_entries")
        parallelism = self.spark.sparkContext.defaultParallelism
        n_bytes = files.size_in_bytes(
            self.spark, input_path(self.data_dir, "cache_entries")
        )
        return (
            dump.repartition(parallelism, "cache_key")
            if n_bytes < parallelism * _MIN_SPLIT_BYTES
            else dump
        )

    def store(self, from_dump: bool = True) -> ServingStore:
        """Open the serving store for writing. With `from_dump`, a new store is seeded from the input dump, if any."""
        store = ServingStore(self.spark, self.out_dir)
        if not store.exists():
            empty_df = create_empty_df(self.spark, SCHEMAS["cache_entries"])
            store.seed(self.starting_rows("cache_entries") if from_dump else empty_df)
        return store

    def _stored_or_input(self, spec: TableSpec) -> DataFrame:
        table = self.table(spec)
        return table.read() if table.exists() else self.input(spec.name)
