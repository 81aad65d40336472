"""Helpers for comparing a Spark query's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from proxyledger.catalog import Query
from proxyledger.schemas import ACCESS_LOG, CLOCK_CHANGE_LOG, WAREHOUSE_TABLES
from proxyledger.sql import get_sql_statement

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in (ACCESS_LOG, CLOCK_CHANGE_LOG, *WAREHOUSE_TABLES):
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values with nulls last."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def assert_matches_statement(
    spark: SparkSession, query: Query, data_dir: str | Path
) -> int:
    """Assert that the query's column names, types and rows match its reference SQL, and return the row count."""
    result = query(spark, str(data_dir))
    with connect(data_dir) as connection:
        statement = get_sql_statement(query)
        columns = [
            row[:2] for row in connection.execute(f"DESCRIBE {statement}").fetchall()
        ]
        expected = connection.execute(statement).fetchall()
    assert result.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_same_rows(result.collect(), expected)
    return len(expected)


def _is_close(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-9) if both_floats else got == wanted
