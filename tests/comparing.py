"""Compare a query result with its reference SQL on column names, types and rows, ignoring row order."""

import importlib
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from changeflow.queries.lake import SCHEMAS

# Fitted values may differ in their last digits between engines; all other numbers must match exactly.
FITTED_COLUMNS = {"expected_rows"}


def get_reference_sql(query) -> str | None:
    """Return the SQL constant named after the query from its sibling `_sql` module, or None if undefined."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_result(result_df: DataFrame, sql: str, data_dir) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_counts = _row_counts(result_df.toArrow())
    expected_counts = _row_counts(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (len(unexpected), len(missing)) == (
        0,
        0,
    ), f"surplus: {unexpected[:2]}, missing: {missing[:2]}"


def _row_counts(table: pa.Table) -> Counter:
    columns = [
        [
            f"{value:.9g}" if name in FITTED_COLUMNS else hashable(value)
            for value in table[name].to_pylist()
        ]
        for name in table.column_names
    ]
    return Counter(zip(*columns))


def hashable(value):
    """Convert a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, dict):
        return tuple((key, hashable(item)) for key, item in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(hashable, value))
    if isinstance(value, bytearray):
        return bytes(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
