"""Compare query results with their reference SQL on sample data."""

import duckdb
import pytest

from proxyledger.llm import queries
from proxyledger.sql import get_sql_statement
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, data_root, query):
    result = query(spark, data_root / "sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/sf0.01/{table}.parquet'"
            )
        expected = connection.sql(get_sql_statement(query))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
