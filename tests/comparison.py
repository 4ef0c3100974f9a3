"""Helpers for comparing Spark and DuckDB results computed from the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        field.name for field in fields_floats_last if not pa.types.is_list(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else expected.to_arrow_table()
    )
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    actual_table, expected_table = _sort_table(actual_table), _sort_table(
        expected_table
    )
    for field in actual_table.schema:
        actual_col = actual_table[field.name]
        expected_col = expected_table[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(
                actual_table.to_pylist(), expected_table.to_pylist(), strict=True
            )
            mismatch = next(
                (a, b) for a, b in row_pairs if a[field.name] != b[field.name]
            )
            raise AssertionError(
                f"{field.name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )
