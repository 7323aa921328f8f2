"""Registry of saved factor models, organized by run tag, with a pointer to the active model."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank.model import FactorModel
from reelrank.runtime import run_concurrently
from reelrank.sources import files
from reelrank.sources.inputs import input_path, read_input
from reelrank.sources.versions import Version, Versions, validate_name

_MANIFEST_FILE = "manifest.json"
_POINTER_FILE = "run.txt"


class ModelError(RuntimeError):
    """Raised when a saved model is missing, incomplete or not of the expected rank."""


@dataclass(frozen=True)
class SavedModel:
    """A model folder and its manifest: tag, rank, row counts and any additional metadata."""

    spark: SparkSession
    path: str
    manifest: dict[str, Any]

    @property
    def run(self) -> str:
        """The model's path relative to the registry's `runs` folder."""
        return self.path[self.path.rindex(f"/{self.manifest['tag']}/") + 1 :]

    def load(self, rank: int | None = None) -> FactorModel:
        """Load the model's factors, validating them against the manifest and the expected rank."""
        if rank is not None and rank != self.manifest["rank"]:
            raise ModelError(
                f"the model in {self.path} has rank {self.manifest['rank']}, not {rank}"
            )
        users, items = run_concurrently(
            self.spark, lambda: self._side("user"), lambda: self._side("item")
        )
        return FactorModel(users, items, self.manifest["rank"])

    def _side(self, entity: str) -> DataFrame:
        if not files.exists(self.spark, input_path(self.path, f"{entity}_factors")):
            raise ModelError(f"the model in {self.path} lacks its {entity} vectors")
        factors = read_input(self.spark, self.path, f"{entity}_factors")
        actual_count = factors.count()
        expected_count = self.manifest[f"n_{entity}s"]
        if actual_count != expected_count:
            raise ModelError(
                f"the model in {self.path} has {actual_count} {entity} vectors instead of {expected_count}"
            )
        return factors


class ModelRegistry:
    """A file-based model registry. Saving supersedes the tag's previous model without affecting other tags."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pointers = Versions(spark, f"{path}/current")

    def save(self, model: FactorModel, tag: str, **metadata: Any) -> SavedModel:
        """Write the user factors, item factors and manifest. The model is visible only once all three are written."""
        versions = self._versions(tag)
        version = versions.begin()

        def write_factors(entity: str, factors: DataFrame) -> int:
            factors.select(f"{entity}_id", "features").write.parquet(
                input_path(version.path, f"{entity}_factors")
            )
            return read_input(self.spark, version.path, f"{entity}_factors").count()

        n_users, n_items = run_concurrently(
            self.spark,
            lambda: write_factors("user", model.users),
            lambda: write_factors("item", model.items),
        )
        manifest = {
            **metadata,
            "tag": tag,
            "rank": model.rank,
            "n_users": n_users,
            "n_items": n_items,
        }
        files.write_text(
            self.spark,
            f"{version.path}/{_MANIFEST_FILE}",
            json.dumps(manifest, indent=2),
        )
        versions.commit(version)
        return SavedModel(self.spark, version.path, manifest)

    def find(self, tag: str) -> SavedModel | None:
        """Return the latest committed model for a tag, or None if there is none."""
        version = self._versions(tag).latest()
        return version and self._open(version.path)

    def load(self, tag: str, rank: int | None = None) -> FactorModel:
        """Load the latest factor model saved under a tag."""
        saved_model = self.find(tag)
        if saved_model is None:
            raise ModelError(f"{self.path} holds no complete model tagged {tag!r}")
        return saved_model.load(rank)

    def promote(self, saved_model: SavedModel) -> None:
        """Activate a model atomically, so readers see either the old model or the new one."""
        pointer = self._pointers.latest()
        if pointer is None or self._run_of(pointer) != saved_model.run:
            pointer = self._pointers.begin()
            files.write_text(
                self.spark, f"{pointer.path}/{_POINTER_FILE}", saved_model.run
            )
            self._pointers.commit(pointer)

    def was_replaced(self, saved_model: SavedModel) -> bool:
        """Return whether a model was previously promoted but is no longer active."""
        runs = [self._run_of(pointer) for pointer in self._pointers.newest_first()]
        return saved_model.run in runs and saved_model.run != runs[0]

    def current(self) -> SavedModel | None:
        """Return the active model, or None if no model has been promoted."""
        pointer = self._pointers.latest()
        return pointer and self._open(f"{self.path}/runs/{self._run_of(pointer)}")

    def _versions(self, tag: str) -> Versions:
        return Versions(self.spark, f"{self.path}/runs/{validate_name(tag)}")

    def _run_of(self, pointer: Version) -> str:
        return files.read_text(self.spark, f"{pointer.path}/{_POINTER_FILE}")

    def _open(self, path: str) -> SavedModel:
        return SavedModel(
            self.spark,
            path,
            json.loads(files.read_text(self.spark, f"{path}/{_MANIFEST_FILE}")),
        )
