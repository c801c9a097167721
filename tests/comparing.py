"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from netweir.sources.landing import LANDING_SCHEMAS


def run_duckdb(landing_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL over views of the landing tables in `landing_dir`."""
    with duckdb.connect() as connection:
        for name in LANDING_SCHEMAS:
            path = Path(landing_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last. Timestamps are naive UTC."""
    table = _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, in the order Spark returns them."""
    return _strip_timezones(df.toArrow()).to_pylist()


def collect_single_row(df: DataFrame) -> dict:
    (row,) = collect_dicts(df)
    return row


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual_table, expected_table = (
        _strip_timezones(result.toArrow() if isinstance(result, DataFrame) else result)
        for result in (actual, expected)
    )
    assert list(zip(actual_table.column_names, actual_table.schema.types)) == list(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected_table)
    ):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )
