"""Helpers to run SQL statements in DuckDB and compare results regardless of row order."""

import importlib.util
import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.plans import AREAS, all_queries

TABLES = (
    "sensor_snapshots",
    "station_catalogs",
    "reading_messages",
    "station_messages",
    "sensor_readings",
    "recent_readings",
    "stored_stations",
    "stored_windows",
    "map_requests",
)


def get_sql_statements() -> dict[str, str]:
    """Return SQL statements by query name, skipping queries without one."""
    module_names = [f"roadflow.plans.{area}_sql" for area in AREAS]
    constants = {}
    for module_name in filter(importlib.util.find_spec, module_names):
        constants |= vars(importlib.import_module(module_name))
    return {
        name: constants[name.upper()]
        for name in all_queries()
        if name.upper() in constants
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return conn.sql(statement).to_arrow_table()


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return a result's rows as a sorted list of tuples."""
    return in_order(zip(*(column.to_pylist() for column in to_arrow(result).columns)))


def records(result: DataFrame | pa.Table) -> list[dict]:
    return to_arrow(result).to_pylist()


def in_order(rows) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        float_keys = [
            (1, 0.0) if math.isnan(value) else (2, float(f"{value:.9g}"))
            for value in row
            if isinstance(value, float)
        ]
        return exact_keys, [value is None for value in row], float_keys

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that a result has exactly the expected rows, including duplicates."""
    actual = to_sorted_tuples(result)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        ), f"got {actual_row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(expected)


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual = to_arrow(result)
    expected = to_arrow(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_rows(actual, to_sorted_tuples(expected))


def utc_time(time: str, day: str = "2024-01-15") -> datetime:
    """Return a timezone-naive UTC datetime for comparison with result timestamps."""
    return datetime.fromisoformat(time if "-" in time else f"{day}T{time}")
