"""Corpus table schemas and DataFrame helpers shared by the operators."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from reelrank.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}
BATCH_BYTES = 7 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory.

    Also sets a small Arrow batch size unless the session already configures one, because text rows are large and
    both the JVM and the Python worker hold several copies of each batch during transfer.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column. The struct is evaluated once, regardless of downstream filters."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, explode(array(struct_col)))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def bounded_sample(
    df: DataFrame, n_rows: int, max_rows: int, sample_key: Column
) -> DataFrame:
    """Sample up to `max_rows` of `n_rows` rows by lowest `uniform` value, prefiltering to keep the shuffle small."""
    fraction = (2 * max_rows + 100) / max(n_rows, 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(max_rows)
