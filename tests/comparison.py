"""Helpers for comparing a job's result with its reference SQL query or with hand-written expected rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rentroll import plain_sql


def run_sql(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only `columns` if given."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def plain(value):
    """Convert dates and timestamps to strings and decimals to floats. Other values are unchanged."""
    return (
        float(value)
        if isinstance(value, Decimal)
        else str(value) if isinstance(value, date) else value
    )


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Like `collect_sorted_rows`, with each value converted by `plain`."""
    return [tuple(map(plain, row)) for row in collect_sorted_rows(df, *columns)]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect `columns` into a dict indexed by a unique key, with each value converted by `plain`."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        plain(row[0]): (
            plain(row[1]) if len(columns) == 1 else tuple(map(plain, row[1:]))
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Floats use a 1e-9 tolerance; other values must match exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"\n got: {actual_row}\nwant: {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_definition(result_df: DataFrame, name: str, source_dir: str) -> None:
    """Assert that the result has the same columns and rows as the named reference SQL query."""
    columns, expected = run_sql(plain_sql.build_query(name), source_dir)
    assert (
        expected
    ), f"The input gives {name} no rows, so the comparison would prove nothing"
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by the non-float columns first, so that floating-point error cannot pair up the wrong rows."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(rows[0])), key=lambda index: index in float_indices)
        if rows
        else []
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
