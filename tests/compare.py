"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gatehouse.sources.tables import SCHEMAS, table_path


def run_duckdb_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(table_path(input_dir, table_name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, order and types, and the same rows in any order."""
    assert (
        found.schema.names == expected.schema.names
    ), f"{found.schema.names} != {expected.schema.names}"
    assert (
        found.schema.types == expected.schema.types
    ), f"{found.schema.types} != {expected.schema.types}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, expected {expected.num_rows}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    assert_tables_equal(df.toArrow(), run_duckdb_sql(sql, input_dir))
