"""Edge-case tests for the security analyses, with manually verified expected results."""

import pytest
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import DAY_MS, MINUTE_MS
from proxyledger.operators import graphs, joins
from proxyledger.schemas import ADDRESS, LOGIN, TRAFFIC
from proxyledger.security import identity, sharing, threats
from proxyledger.sources.filesystem import Location
from proxyledger.sources.scratch import get_scratch_root
from tests.comparing import collect_sorted
from tests.samples import MIDNIGHT_MS, make_request

ANONYMOUS = 0


@pytest.fixture(scope="module")
def analyse(spark):
    """Return a function that runs an analysis on requests, mapping login ID `n` to `u<n>` and address ID `n` to `a<n>`."""
    logins_df = create_local_dataframe(
        spark,
        [(ANONYMOUS, "-"), *((n, f"u{n}") for n in range(1, 50))],
        LOGIN.table.ddl,
    )
    addresses_df = create_local_dataframe(
        spark, [(n, f"a{n}") for n in range(1, 50)], ADDRESS.table.ddl
    )
    return lambda analysis, rows: collect_sorted(
        analysis(
            create_local_dataframe(spark, rows, TRAFFIC.ddl), logins_df, addresses_df
        )
    )


def test_exposure_propagates_within_same_millisecond_but_not_backward_in_time(analyse):
    chain = [
        make_request(100, login_id=n + step, ip_id=n)
        for n in range(1, 13)
        for step in (0, 1)
    ]
    rows = [
        make_request(100, sizeinbytes=10**9),
        *chain,
        make_request(99, login_id=40, ip_id=12),
    ]
    expected = {("ip", f"a{n}", 100) for n in range(1, 13)} | {
        ("login", f"u{n}", 100) for n in range(1, 14)
    }
    assert set(analyse(threats.exposure, rows)) == expected


def test_same_millisecond_chain_converges_quickly_and_cleans_up_intermediate_tables(
    spark, analyse, monkeypatch
):
    def spy_on_shelves_of(*args):
        row_counts.append(joins.on_shelves_of(*args).count())
        return joins.on_shelves_of(*args)

    row_counts = []
    scratch_root = Location(spark, get_scratch_root(spark))
    monkeypatch.setattr(graphs, "on_shelves_of", spy_on_shelves_of)
    chain = [
        make_request(100, login_id=n + step, ip_id=n)
        for n in range(1, 31)
        for step in (0, 1)
    ]
    initial_table_count = len(scratch_root.glob("*"))
    assert (
        len(analyse(threats.exposure, [make_request(100, sizeinbytes=10**9), *chain]))
        == 61
    )
    assert len(row_counts) <= 3 and row_counts[0] <= 4
    assert len(scratch_root.glob("*")) == initial_table_count + 1


def test_exposure_chain_across_timestamps_has_no_length_limit(analyse):
    chain = [
        make_request(2 * n + step, login_id=n + step, ip_id=n)
        for n in range(1, 7)
        for step in (0, 1)
    ]
    assert ("login", "u7", 13) in analyse(
        threats.exposure, [make_request(1, sizeinbytes=10**9), *chain]
    )


def test_exposure_prefers_earliest_path_over_shortest_path(analyse):
    contacts = [(90, 3, 1), (2, 2, 1), (3, 2, 2), (4, 3, 2), (5, 3, 3)]
    rows = [
        make_request(1, sizeinbytes=10**9),
        *(make_request(ms, login_id=login, ip_id=ip) for ms, login, ip in contacts),
    ]
    assert {("login", "u3", 4), ("ip", "a3", 5)} <= set(analyse(threats.exposure, rows))


def test_tenancies_span_idle_gaps_and_break_ties_by_smallest_login(analyse):
    events = [
        (0, 2),
        (DAY_MS, 2),
        (DAY_MS, 3),
        (DAY_MS + 1, 2),
        (DAY_MS + 1, 1),
        (9 * DAY_MS, 2),
    ]
    assert analyse(
        identity.tenancies, [make_request(ms, login_id=login) for ms, login in events]
    ) == [
        ("a1", 0, "u2", DAY_MS, DAY_MS + 1, 2),
        ("a1", DAY_MS + 1, "u1", DAY_MS + 1, 9 * DAY_MS, 1),
        ("a1", 9 * DAY_MS, "u2", 9 * DAY_MS, None, 1),
    ]


def test_sign_in_validity_window_includes_both_bounds(analyse):
    sign_in_ms = MIDNIGHT_MS - 1
    validity_ms = 15 * MINUTE_MS
    rows = [
        make_request(sign_in_ms),
        *(
            make_request(sign_in_ms + age, login_id=ANONYMOUS)
            for age in (-1, 0, validity_ms, validity_ms + 1)
        ),
    ]
    attributed = [row[-2:] for row in analyse(identity.likely_users, rows)]
    assert attributed == [(None, None), ("u1", 0), ("u1", validity_ms), (None, None)]


def test_addresses_exactly_five_minutes_apart_are_simultaneous(analyse):
    window_ms = 5 * MINUTE_MS
    events = [(6, 1), (7, 1), (7, 1), (7 + window_ms, 2), (8 + 2 * window_ms, 3)]
    assert analyse(
        sharing.simultaneous_addresses,
        [make_request(ms, ip_id=ip) for ms, ip in events],
    ) == [("u1", "a1", "a2", 3, 7, window_ms)]


@pytest.mark.usefixtures("no_broadcast")
def test_address_pairs_for_skewed_login_are_balanced_across_partitions(
    spark, monkeypatch
):
    def spy_spread(df, keys):
        join_inputs.append(joins.spread(df, keys))
        return join_inputs[-1]

    join_inputs = []
    monkeypatch.setattr(sharing, "spread", spy_spread)
    traffic_df = create_local_dataframe(
        spark,
        [make_request(MIDNIGHT_MS + n, ip_id=n) for n in range(1000)],
        TRAFFIC.ddl,
    )
    addresses_df = create_local_dataframe(
        spark, [(n, f"a{n}") for n in range(1000)], ADDRESS.table.ddl
    )
    pairs_df = sharing.simultaneous_addresses(
        traffic_df,
        create_local_dataframe(spark, [(1, "u1")], LOGIN.table.ddl),
        addresses_df,
    )
    assert collect_sorted(
        pairs_df.agg(F.count("*"), F.sum("close_requests"), F.max("min_gap_ms"))
    ) == [(499_500, 999_000, 999)]
    partition_sizes = [
        row["count"]
        for row in join_inputs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 2 * sum(partition_sizes) / 8
    )
