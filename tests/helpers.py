"""Helpers for building small DataFrames and comparing results."""

import datetime
import math
from pathlib import Path

import duckdb

from shelfwise.sources.frames import create_local_dataframe

table = create_local_dataframe


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def collect_rows(df):
    """Collect a DataFrame's rows as nested tuples, with timestamps in UTC."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def _sort_key(value):
    if isinstance(value, tuple):
        return (3, tuple(map(_sort_key, value)))
    if value is None or value != value:
        return (int(value is None),)
    return (2, round(value, 5) if isinstance(value, float) else value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance)
            for a, e in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or lists of tuples match, including duplicates, in any order."""
    actual, expected = (
        sorted(
            (
                collect_rows(rows)
                if hasattr(rows, "schema")
                else map(_normalize_value, rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql, data_dir):
    """Run a DuckDB query and return its rows as nested tuples."""
    return [_normalize_value(row) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} are not the SQL's columns"
    assert_rows(df, expected.to_pylist())


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = table(
        spark, list(enumerate(values)), f"number int, value {data_type}"
    ).repartition(1)
    return [
        result
        for _, result in sorted(collect_rows(df.select("number", column_fn("value"))))
    ]


def get_physical_plan(df):
    """Return the physical plan as text; after ``collect`` this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()
