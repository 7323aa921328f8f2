"""Helpers to build small test tables and compare results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.definitions import get_sql_definition
from reelrank.model import FactorModel
from reelrank.sources.inputs import SCHEMAS

TOLERANCE = 1e-9


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_inputs(data_dir: Path, **tables) -> str:
    """Write input tables as Parquet and return their directory. Timestamps are timezone-naive, as in the real data."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = arrow_table(SCHEMAS[name].replace("timestamp", "timestamp_ntz"), rows)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    with database(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to timezone-naive UTC."""
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def load_saved_vectors(model: FactorModel) -> list[dict[int, np.ndarray]]:
    """Return the model's user vectors and movie vectors, each keyed by ID."""
    return [
        {row[0]: np.array(row[-1]) for row in collect_sorted_rows(factors_df)}
        for factors_df in (model.users, model.items)
    ]


def assert_rows_equal(
    result: DataFrame | list[tuple], expected, tolerance: float = TOLERANCE
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else sorted(result, key=_sort_key)
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(job, result_df: DataFrame, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its SQL definition."""
    with database(data_dir) as connection:
        expected = connection.sql(get_sql_definition(job))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
