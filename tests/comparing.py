"""Helpers for comparing Spark and DuckDB results on the same input files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbside.queries import sql
from kerbside.sources.inputs import INPUT_SCHEMAS


def connect_duckdb(input_folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source in ``input_folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for source in INPUT_SCHEMAS:
        path = Path(input_folder, f"{source}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(source)
    return connection


def fetch_rows(input_folder: str, query: str) -> list[tuple]:
    """Run ``query`` in DuckDB against the source views and shared CTEs, and return all rows."""
    return connect_duckdb(input_folder).sql(sql.prepend_shared_ctes(query)).fetchall()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual, expected, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-11, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_nested(column.type)
            else column
        )
        for name, column in zip(table.column_names, table, strict=True)
    }
    exact_cols = {
        name: column for name, column in columns.items() if column.type != pa.float64()
    }
    rounded_cols = {
        name: pc.round(column, 6)
        for name, column in columns.items()
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)
