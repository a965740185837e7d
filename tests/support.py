"""Helpers for comparing job output with reference SQL and writing test input tables."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from txwatch.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "FLOAT": pa.float32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "FLOAT[]": "array<float>",
    "BIGINT[]": "array<bigint>",
}


def utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def write_tables(output_dir, **tables: Iterable[tuple]) -> str:
    """Write each named input table to Parquet and return the directory. Row values must be in schema order."""
    os.makedirs(output_dir, exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, TABLE_SCHEMAS[name].split(","))
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        if os.path.exists(path := f"{data_dir}/{name}.parquet"):
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return _get_duckdb_connection(data_dir).cursor().sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    relation = _get_duckdb_connection(data_dir).cursor().sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(
        zip(relation.columns, types)
    ), f"{df.dtypes} != {relation.columns} {types}"
    expected = relation.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)


def run_cases_concurrently(
    request, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Call `run_case` with the parameters of each selected test that uses the requesting fixture.

    Cases run concurrently because a single small job leaves most cores idle.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        item.callspec.params
        for item in tests
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        tuple(case[name] for name in sorted(case)): pool.submit(run_case, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
