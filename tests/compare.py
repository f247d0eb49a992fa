"""Compare results as multisets of rows, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.plans import catalog
from courtledger.schemas import DATASET


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB statement over the tables of a dataset."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in DATASET:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir: Path | str, name: str) -> pa.Table:
    """Run one of the library's SQL statements over a dataset."""
    return run_sql(data_dir, catalog.load_sql_statement(name))


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a list of tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, counting duplicates and ignoring order."""
    if _are_identical_tables(actual, expected):
        return
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        is_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _are_identical_tables(actual: object, expected: object) -> bool:
    """Check two Arrow tables for exact equality after sorting; a fast path for large results."""
    if not (isinstance(actual, pa.Table) and isinstance(expected, pa.Table)):
        return False
    if (actual.schema.names, actual.schema.types) != (
        expected.schema.names,
        expected.schema.types,
    ):
        return False
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_nested(f.type)
    ]
    return actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors do not change which rows are paired."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
