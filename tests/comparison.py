"""Helpers for running plain SQL in DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetmart.sources.inputs import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_plain_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` against the input tables in `data_dir` and return the result."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a small tolerance."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            tolerance = pc.add(pc.multiply(pc.abs(expected_col), 1e-9), 1e-12)
            matches = pc.less_equal(
                pc.abs(pc.subtract(actual_col, expected_col)), tolerance
            )
        else:
            matches = pc.equal(actual_col, expected_col)
        mismatch_idx = pc.index(
            pc.coalesce(matches, pc.and_(actual_col.is_null(), expected_col.is_null())),
            False,
        ).as_py()
        assert (
            mismatch_idx == -1
        ), f"{name}: {actual.slice(mismatch_idx, 1).to_pylist()} != {expected.slice(mismatch_idx, 1).to_pylist()}"


def _columns(table: pa.Table) -> list[str]:
    return [f"{column.name} {column.type}" for column in table.schema]


def _sorted(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])
