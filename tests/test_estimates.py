"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from proxyledger.functions.clock import DAY_MS
from proxyledger.reports import estimates, queries
from proxyledger.sql import with_subqueries
from tests.comparing import connect
from tests.samples import MIDNIGHT_MS


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1" if request.param == "sample" else awkward_dir)


def test_weekly_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = """SELECT host, date_trunc('week', utc_day)::DATE, count(DISTINCT utc_day), count(DISTINCT login)
               FROM user_requests GROUP BY ALL"""
    expected = {
        row[:3]: row[3]
        for row in connect(data_dir).execute(with_subqueries(exact_sql)).fetchall()
    }
    actual = {
        row[:3]: row[3]
        for row in queries.approx_host_visitors(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_sketches_have_bounded_size_and_count_returning_users_once(spark):
    n_users = 200_000
    logins = spark.range(n_users).selectExpr(
        "id AS login_id", "concat('user', id) AS login"
    )
    traffic = spark.range(2 * n_users).select(
        (F.col("id") % n_users).alias("login_id"),
        (F.col("id") % 3 * DAY_MS + MIDNIGHT_MS + DAY_MS).alias("ts_ms"),
        F.lit("busy.test").alias("site"),
    )
    sketches = estimates.daily_visitor_sketches(traffic, logins)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    assert estimates.estimate_weekly_visitors(
        sketches
    ).first().visitors == pytest.approx(n_users, rel=0.03)


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = "SELECT numproxy, content_type, list(sizeinbytes ORDER BY sizeinbytes) FROM typed_requests GROUP BY ALL"
    sizes_by_group = {
        row[:2]: row[2]
        for row in connect(data_dir).execute(with_subqueries(exact_sql)).fetchall()
    }
    result = queries.approx_size_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.requests for row in result} == {
        group: len(sizes) for group, sizes in sizes_by_group.items()
    }
    for row in result:
        sizes = sizes_by_group[row[:2]]
        for name, quantile in estimates.SIZE_QUANTILES.items():
            lower_rank = bisect_left(sizes, row[name])
            upper_rank = bisect_right(sizes, row[name])
            tolerance = 0.001 * len(sizes) + 1
            assert (
                lower_rank < upper_rank
                and lower_rank - tolerance
                <= quantile * len(sizes)
                <= upper_rank + tolerance
            )
