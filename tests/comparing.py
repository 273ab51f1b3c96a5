"""Helpers for comparing result tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from plumecast.sources.tables import SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, ignoring row order. Non-float, non-list columns must form a unique key."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    actual, expected = (
        table.sort_by([(key, "ascending") for key in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, err_msg=name)
