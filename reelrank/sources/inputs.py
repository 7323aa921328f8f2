"""Raw input tables, each stored as a `<name>.parquet` file or folder and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources import files

# Timestamps are stored as timezone-naive UTC. Reading them as TIMESTAMP gives the same instant in any session.
SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, epoch_s bigint",
    "holdout_ratings": "item_id bigint, user_id bigint, rating double",
    "movies": "item_id bigint, title string, genres string",
    "movie_links": "item_id bigint, imdb_id string, tmdb_id bigint",
    "user_factors": "user_id bigint, features array<double>",
    "item_factors": "item_id bigint, features array<double>",
    "item_similarities": "item_id bigint, neighbor_id bigint, sim double",
    "rating_events": "event_id bigint, ts timestamp, user_id bigint, item_id bigint, rating double",
    "wire_lines": "line_id bigint, ts timestamp, raw_line string",
    "file_lines": "line_id bigint, feed string, file_name string, line_no bigint, raw_line string",
    "later_file_lines": (
        "line_id bigint, arrival_no bigint, delivery string, feed string, file_name string, line_no bigint,"
        " raw_line string"
    ),
    "cache_entries": "cache_key string, cache_value string",
    "page_requests": "request_id bigint, ts timestamp, user_id bigint, tier string",
}

STREAM_BYTES_PER_CORE = 256 * 2**20


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without filtering out invalid rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files with the schema of input table `name`, in micro-batches sized to the cluster."""
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table directly from its files, for jobs that do not depend on row order."""
    path = input_path(data_dir, name)
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return stream_folder(
        spark,
        path if files.is_folder(spark, path) else f"{data_dir}/{{{name}}}.parquet",
        name,
    )
