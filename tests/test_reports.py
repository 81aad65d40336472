"""Hand-computed cases for reports that have no other independent check."""

import random
from itertools import combinations

from proxyledger.frames import create_local_dataframe
from proxyledger.reports import audits, proxies, sites
from proxyledger.schemas import ACCESS_LOG, STATUS, TRAFFIC
from tests.comparing import collect_sorted
from tests.samples import make_request

OK, ERROR, HIT, NOT_FOUND = 1, 2, 3, 4
STATUSES = [
    (OK, "TCP_MISS/200"),
    (ERROR, "TCP_MISS/503"),
    (HIT, "TCP_HIT/200"),
    (NOT_FOUND, "TCP_MISS/404"),
]


def run(spark, report, rows):
    return report(
        create_local_dataframe(spark, rows, TRAFFIC.ddl),
        create_local_dataframe(spark, STATUSES, STATUS.table.ddl),
    )


def test_outage_requires_three_errors_and_ends_only_on_origin_success(spark):
    status_ids = [
        ERROR,
        ERROR,
        OK,
        ERROR,
        HIT,
        ERROR,
        NOT_FOUND,
        ERROR,
        OK,
        ERROR,
        ERROR,
        ERROR,
        ERROR,
    ]
    rows = [
        make_request(ts_ms, status_id=status_id, site="a.test")
        for ts_ms, status_id in enumerate(status_ids)
    ]
    assert collect_sorted(run(spark, sites.outages, rows)) == [
        ("a.test", 3, 7, 8, 3),
        ("a.test", 9, 12, None, 4),
    ]


def test_cache_savings_count_repeat_requests_within_ttl_on_same_proxy(spark):
    rows = [make_request(ts_ms) for ts_ms in (0, 60_000, 120_001, 5_000_000)]
    rows += [make_request(1, sizeinbytes=7), make_request(2, numproxy=2)]
    rows += [make_request(3, status_id=ERROR), make_request(4, http_method="POST")]
    savings_df = run(spark, proxies.savings_by_lifetime, rows).filter("numproxy = 1")
    expected = [(60, 1), (600, 2), (3600, 2), (86_400, 3), (604_800, 3)]
    assert collect_sorted(savings_df) == [
        (1, ttl_s, 5, 407, hits, 100 * hits) for ttl_s, hits in expected
    ]


def test_file_overlaps_include_all_pairs_sharing_a_line_across_blocks(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(audits, "FILES_PER_BLOCK", 7)
    rng = random.Random(1)
    ts_by_file = {
        file_id: {0, *rng.sample(range(1, 30), rng.randint(0, 5))}
        for file_id in range(60)
    }
    # Each synthetic log line appears twice in its file.
    rows = [
        (
            file_id,
            line_no,
            file_id % 2,
            1,
            f"{ts_s} 1 192.0.2.1 TCP_MISS/200 1 GET a.test - - -",
        )
        for file_id, timestamps in ts_by_file.items()
        for line_no, ts_s in enumerate([*timestamps, *timestamps], 1)
    ]
    overlaps_df = audits.find_file_overlaps(
        create_local_dataframe(spark, rows, ACCESS_LOG.ddl)
    )
    expected = [
        (a, b, len(ts_by_file[a] & ts_by_file[b]))
        for a, b in combinations(ts_by_file, 2)
        if a % 2 == b % 2
    ]
    assert collect_sorted(overlaps_df, "file_a", "file_b", "shared_lines") == expected
