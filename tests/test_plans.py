"""Test query plan properties that affect performance at scale but are not visible in the results."""

import pytest

from proxyledger.catalog import QUERIES


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        QUERIES[name](spark, str(awkward_dir)).explain()
        return capsys.readouterr().out

    return explain


def test_parsing_splits_each_line_once_and_does_not_shuffle(plan_of):
    plan = plan_of("parse_access_log")
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["hourly_user_site_usage", "site_second_summary", "hourly_site_usage", "site_keys"],
)
def test_summaries_use_partial_aggregation_single_shuffle_and_column_pruning(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "partial_" in plan
    assert "Sort" not in plan and "mime" not in plan


@pytest.mark.parametrize("name", ["top_hosts_per_login", "top_hosts_per_proxy_day"])
def test_top_n_queries_apply_limit_before_shuffle(plan_of, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(name).splitlines()
    )


def test_largest_downloads_pushes_down_size_filter(plan_of):
    assert "GreaterThanOrEqual(sizeinbytes" in plan_of("largest_downloads")


@pytest.mark.usefixtures("no_broadcast")
def test_large_dimensions_are_not_broadcast(plan_of):
    broadcast_joins = [
        line
        for line in plan_of("encode_staged_requests").splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert all("_bucket" in join for join in broadcast_joins)


@pytest.mark.parametrize(
    "name", ["monthly_login_statement", "resume_points", "preview_summary_refresh"]
)
def test_open_day_filter_is_pushed_down_to_snapshot_scan(
    spark, awkward_dir, capsys, name
):
    QUERIES[name](spark, str(awkward_dir)).explain("formatted")
    assert "GreaterThanOrEqual(ts_ms" in capsys.readouterr().out
