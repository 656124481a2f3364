"""Helpers for order-independent comparison of results with each other and with reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from duebook.statements import build_statement

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(tuple(row) for row in df.collect())


def index_by_contract(df: DataFrame) -> dict[int, Row]:
    """Return the rows keyed by contract number, asserting that the key is unique."""
    rows = df.collect()
    rows_by_contract = {row.contract_number: row for row in rows}
    assert len(rows_by_contract) == len(rows)
    return rows_by_contract


def list_stored_files(directory: Path) -> set[Path]:
    """List the data files under a directory recursively. Every write generates new file names."""
    return set(directory.rglob("part-*"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "**" / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern), hive_partitioning=True).create_view(
            path.stem
        )
    return connection


def fetch_sql_rows(statement_name: str, data_dir: str) -> list[Row]:
    """Run the named SQL statement in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(build_statement(statement_name))
        return [
            Row(**dict(zip(result.columns, values))) for values in result.fetchall()
        ]


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that `result_df` has the same columns, types and rows as the named SQL statement."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_statement(statement_name))
        dtypes = [str(dtype).lower() for dtype in expected.types]
        assert result_df.dtypes == [
            (column, _SPARK_TYPES.get(dtype, dtype))
            for column, dtype in zip(expected.columns, dtypes)
        ]
        assert_same_rows(
            [tuple(row) for row in result_df.collect()], expected.fetchall()
        )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    unexpected = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_non_float_sort_key
    )
    assert len(actual) == len(
        expected
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for got, wanted in zip(unexpected, missing):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
