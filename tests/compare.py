"""Comparing results with each other and with their plain SQL statements."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwise.sources import schemas
from tillwise.sources.tables import table_path


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table in the data folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.BY_TABLE:
        path = Path(table_path(data_dir, name))
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def _normalize_value(value):
    """Structs as tuples and instants as naive UTC, whichever engine they came from."""
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return type(value)(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(entry) for entry in value]
    if value is None or value != value:
        return 0, str(value)
    return 1, round(value, 6) if isinstance(value, float) else value


def _sorted_rows(table) -> list[tuple]:
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """All rows, or some of their columns, as sorted tuples with nulls first."""
    return _sorted_rows((frame.select(*columns) if columns else frame).toArrow())


def sql_rows(data_dir, statement: str) -> list[tuple]:
    """The rows of a DuckDB statement, in the form of :func:`rows_of`."""
    with connect(data_dir) as connection:
        return _sorted_rows(connection.sql(statement).to_arrow_table())


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets, allowing only for floating-point noise."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(found, wanted), f"{found} != {wanted}"


def assert_matches_sql(result: DataFrame, data_dir, statement: str) -> None:
    """The result has the statement's columns and rows, of which there is at least one."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), _sorted_rows(expected))
