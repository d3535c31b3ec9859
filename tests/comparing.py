"""Helpers for comparing Spark results against DuckDB."""

import math
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@cache
def _get_connection(data_dir: str):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query_table(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir`` and return an Arrow table."""
    return pa.table(_get_connection(data_dir).sql(sql))


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the rows as tuples."""
    return _get_connection(data_dir).sql(sql).fetchall()


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the SQL result, ignoring row order and floating-point rounding."""
    assert_tables_equal(result_df.toArrow(), query_table(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are non-empty and equal after sorting by their non-float, non-list columns."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows > 0
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_columns_equal(name, actual[name], expected[name])


def _assert_columns_equal(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"the lengths of {name} differ"
        _assert_columns_equal(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-11, err_msg=name
        )
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
        raise AssertionError(
            f"{name} differs: {next(pair for pair in pairs if pair[0] != pair[1])}"
        )


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_column(df, sort_key: str, column: str) -> np.ndarray:
    """Collect one column as a NumPy array, ordered by ``sort_key``."""
    return np.array(
        [row[column] for row in sorted(df.collect(), key=lambda row: row[sort_key])]
    )


def get_constant_value(df, column: str):
    """Return the single distinct value of a constant column."""
    (row,) = df.select(column).distinct().collect()
    assert not (isinstance(row[0], float) and math.isnan(row[0]))
    return row[0]
