"""Hadoop FileSystem helpers for folder listings and small marker files on any storage configured in Spark."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def glob_backwards(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob in reverse name order, fetching each lazily from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return (statuses[i].getPath().toString() for i in reversed(range(len(statuses))))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `OSError` on failure."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


class TemporaryFolder:
    """Context manager for a temporary folder. Fails if the path exists, so it never deletes pre-existing data."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._location = _resolve_hadoop_path(spark, path)
        self._path = path

    def __enter__(self) -> str:
        if self._system.exists(self._location):
            raise FileExistsError(self._path)
        self._system.mkdirs(self._location)
        return self._path

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._location, True)
