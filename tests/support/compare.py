"""Helpers for comparing query results as multisets of rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def to_multiset(rows: DataFrame | Iterable[Iterable[object]]) -> Counter:
    """Count each distinct row, rounding floats so that summation order does not matter."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(_round_float(v) if isinstance(v, float) else v for v in row)
        for row in rows
    )


def _round_float(value: float) -> float:
    """Round to 9 decimal places, or to 12 significant digits for large values.

    Doubles have fewer accurate decimal places for large values such as monetary totals.
    """
    return round(value, 9) if abs(value) < 1000 else float(f"{value:.12g}")


def database(release_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the release."""
    connection = duckdb.connect()
    for table_path in Path(release_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def fetch_rows(release_dir: str, query: str) -> list[tuple]:
    with database(release_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(result_df: DataFrame, release_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    with database(release_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert to_multiset(result_df) == to_multiset(expected.fetchall())
