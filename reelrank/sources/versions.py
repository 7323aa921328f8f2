"""Versioned outputs stored as immutable, numbered folders.

A version is committed once it contains the `_SUCCESS` marker that Spark writes last. A job that fails midway
therefore leaves the previous output readable, and a rerun supersedes it without deleting anything.
Concurrent writers to the same output are not supported.

A stream adds thousands of versions a day, so versions from `SHELF_VERSIONS` onward are grouped into subfolders
of that size. Finding the latest version only requires listing the last subfolder.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelrank.sources import files

SUCCESS_MARKER = "_SUCCESS"
SHELF_VERSIONS = 1_000
_VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>[0-9]{9})-(?P<kind>full|part)(?:-(?P<label>.+))?"
)


def validate_name(name: str) -> str:
    """Check that a run tag or label is safe to use as a folder name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '.', '_' and '-'"
        )
    return name


@dataclass(frozen=True)
class Version:
    """A version folder, holding either a full snapshot or a delta on top of earlier versions."""

    path: str
    number: int
    is_full: bool
    label: str

    @classmethod
    def at(cls, path: str) -> "Version":
        """Parse a version from its folder path."""
        match = _VERSION_FOLDER_PATTERN.fullmatch(path.rsplit("/", 1)[-1])
        if match is None:
            raise ValueError(f"{path} is not a version folder")
        return cls(
            path, int(match["number"]), match["kind"] == "full", match["label"] or ""
        )


class Versions:
    """Lists, allocates and commits the versions of a single output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first. Markers are checked lazily, so old versions add no cost."""
        return (
            Version.at(path)
            for path in self._folders()
            if files.exists(self.spark, f"{path}/{SUCCESS_MARKER}")
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def begin(self, is_full: bool = True, label: str | None = None) -> Version:
        """Return the next version to write, skipping any folders left by failed attempts."""
        last_path = next(self._folders(), None)
        number = Version.at(last_path).number + 1 if last_path else 1
        suffix = f"-{validate_name(label)}" if label else ""
        subfolder = (
            f"/shelf-{number // SHELF_VERSIONS:06d}" if number >= SHELF_VERSIONS else ""
        )
        return Version.at(
            f"{self.path}{subfolder}/v{number:09d}-{'full' if is_full else 'part'}{suffix}"
        )

    def commit(self, version: Version) -> None:
        """Write the success marker, unless Spark's writer already has."""
        marker_path = f"{version.path}/{SUCCESS_MARKER}"
        if not files.exists(self.spark, marker_path):
            files.write_text(self.spark, marker_path, "")

    def _folders(self) -> Iterator[str]:
        if files.exists(self.spark, f"{self.path}/shelf-{1:06d}"):
            for subfolder in files.glob_backwards(self.spark, f"{self.path}/shelf-*"):
                yield from files.glob_backwards(self.spark, f"{subfolder}/v[0-9]*")
        yield from files.glob_backwards(self.spark, f"{self.path}/v[0-9]*")
