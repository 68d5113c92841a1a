"""Helpers for comparing Spark results with expected rows or with reference SQL run in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-aware timestamps."""
    return _sort_rows(
        _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors do not change the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list[tuple]:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[index] is not None, row[index]) for index in column_order]

    return sorted(rows, key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_rows_equal(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance and other values exactly."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    for found_row, expected_row in zip(found, expected, strict=False):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"\n{found_row}\n{expected_row}"
    assert len(found) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run in DuckDB over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(collect_sorted_rows(df), _arrow_to_tuples(expected))
