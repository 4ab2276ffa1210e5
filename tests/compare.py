"""Helpers for comparing Spark results with equivalent DuckDB queries."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a UTC DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def _normalize_value(value):
    """Normalize timestamps to naive UTC and JSON objects to a canonical format for comparison."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - (value.utcoffset() or value - value)
    if isinstance(value, str) and value.startswith("{"):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _to_tuples(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    return list(
        zip(*[map(_normalize_value, table[name].to_pylist()) for name in columns])
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as deterministically sorted tuples, with timestamps in naive UTC."""
    return _sort_rows(_to_tuples(df.toArrow(), columns or df.columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error cannot misalign rows."""
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact_values = [value for i, value in enumerate(row) if i not in float_indices]
        rounded_values = [
            row[i] and float(f"{row[i]:.9g}") for i in sorted(float_indices)
        ]
        return [(value is not None, value) for value in exact_values + rounded_values]

    return sorted(rows, key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same schema and rows as ``sql``, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} against {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual, df.columns), _to_tuples(expected, df.columns))
    return actual.num_rows


def largest_partition(rows: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        collect_sorted_rows(rows.groupBy(spark_partition_id()).count(), "count")
    )[0]
