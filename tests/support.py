"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if value is None:
        return (0,)
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def rows(data):
    """Convert a DataFrame or list of rows to a sorted list of plain tuples."""
    return sorted(
        map(_normalize_value, data.collect() if hasattr(data, "collect") else data),
        key=_sort_key,
    )


def fetch_sql_rows(sql, data_dir):
    with connect(data_dir) as connection:
        return rows(connection.execute(sql).fetchall())


def assert_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's column names, scalar types and rows match the DuckDB query result."""
    with connect(data_dir) as connection:
        expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    assert df.columns == [column[0] for column in expected_schema]
    for (name, actual_type), (_, expected_type, *_) in zip(df.dtypes, expected_schema):
        if not actual_type.startswith("array"):
            assert actual_type == _DUCKDB_TYPES.get(
                expected_type, expected_type.lower()
            ), f"{name} is {actual_type}, expected {expected_type}"
    assert_rows(df, expected_rows)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
