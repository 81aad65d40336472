"""Test each query against its reference SQL on edge-case, sample and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from proxyledger.catalog import QUERIES
from proxyledger.sql import get_sql_statement
from tests.comparing import assert_matches_statement

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_sql_statement(query)]
CASES = [
    (dataset, name)
    for dataset in ("awkward", "sample", "empty")
    for name in QUERIES_WITH_SQL
]
QUERIES_WITH_LOOKUPS = (
    "incremental_load",
    "repair_missing_ids",
    "quota_crossings",
    "similar_logins",
    "daily_login_usage",
    "top_hosts_per_login",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_root, empty_dir):
    """Run the selected cases concurrently, because a single query on so few rows leaves most cores idle."""
    data_dirs = {
        "awkward": awkward_dir,
        "sample": data_root / "sf0.01",
        "empty": empty_dir,
    }
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(
            assert_matches_statement, spark, QUERIES[case[1]], data_dirs[case[0]]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    row_count = comparisons[case].result()
    assert row_count > 0 or case[0] == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, str(empty_dir)).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcast(spark, awkward_dir, name):
    assert_matches_statement(spark, QUERIES[name], awkward_dir)
