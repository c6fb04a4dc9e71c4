"""Helpers for comparing Spark results with Python values and the library's DuckDB reference SQL."""

import threading
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from feedloom.duckdb_sql import resolve_definitions

AUDIT_COLUMNS = ("ingested_at", "processed_at")

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

_database_lock = threading.Lock()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    summary = f"{len(unexpected)} unexpected: {unexpected[:3]}, {len(missing)} missing: {missing[:3]}"
    assert not (unexpected or missing), summary


def run_reference_sql(landing_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run one of the library's SQL files on a landing area. Results are cached, so the data must not change."""
    with _database_lock:
        cursor = _get_database(landing_dir).cursor()
        for table, select_sql in resolve_definitions(query_name).items():
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {table} AS {select_sql}")
    return cursor.table(query_name)


def assert_matches_sql(actual: DataFrame, landing_dir: str, query_name: str) -> None:
    """Assert that the schema and rows match the reference query. Audit columns only need to be non-null."""
    expected = run_reference_sql(landing_dir, query_name)
    expected_types = [str(dtype).lower() for dtype in expected.types]
    assert actual.drop(*AUDIT_COLUMNS).dtypes == [
        (c, _SPARK_TYPES.get(t, t)) for c, t in zip(expected.columns, expected_types)
    ]
    rows = actual.collect()
    assert all(
        row[column] is not None
        for row in rows
        for column in AUDIT_COLUMNS
        if column in row
    )
    assert_same_rows([row[: len(expected_types)] for row in rows], expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@cache
def _get_database(landing_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(landing_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection
