from datetime import date

import pytest

from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import DAY_MS
from proxyledger.plans import upkeep
from proxyledger.plans.compaction import compact, count_rows_by_file
from proxyledger.plans.erasure import erase_inactive_logins
from proxyledger.plans.load import load_lines, publish_staging
from proxyledger.plans.merging import MERGED_IDS, merge_branch
from proxyledger.schemas import (
    LOAD_RUNS,
    LOGIN,
    LOGIN_MERGES,
    SET_ASIDE_RECORDS,
    STAGING,
    STALE_DAYS,
    SUMMARY,
    TRAFFIC,
)
from proxyledger.sources.store import RowCountError
from proxyledger.sources.tables import Tables, create_scratch_warehouse, import_tables
from proxyledger.sources.warehouse import Warehouse
from tests.comparing import sort_rows, collect_sorted
from tests.samples import MIDNIGHT_MS, log_line, make_request

SUNDAY = (1, date(2024, 10, 27))
MONDAY = (1, date(2024, 10, 28))
MONDAY_REQUEST = make_request(MIDNIGHT_MS + DAY_MS)


def fill(warehouse, rows_by_table):
    import_tables(
        warehouse,
        {
            table: create_local_dataframe(warehouse.spark, rows, table.ddl)
            for table, rows in rows_by_table.items()
        },
    )


def make_staging_df(spark, *timestamp_login_pairs):
    rows = [
        (ts_ms, 1, "192.0.2.1", login, "TCP_MISS/200", *make_request()[5:])
        for ts_ms, login in timestamp_login_pairs
    ]
    return create_local_dataframe(spark, rows, STAGING.ddl)


def get_rewritten_partitions(warehouse, table):
    """Return the partitions written by the latest run."""
    return {
        folder.partition
        for folder in warehouse.folders(table)
        if int(folder.run_id[:8]) == warehouse.version
    }


def test_refresh_drops_summaries_for_open_days_without_requests(warehouse):
    stale_rows = [
        (MIDNIGHT_MS // 1000 + day * 86_400, 1, 1, 1, 1, 1, "stale", 5)
        for day in (-1, 0)
    ]
    fill(warehouse, {TRAFFIC: [MONDAY_REQUEST], SUMMARY: stale_rows})
    assert upkeep.refresh_open_days(warehouse) == {SUNDAY, MONDAY}
    assert warehouse.partitions(SUMMARY) == {(1, date(2024, 10, 26)), MONDAY}


def test_refreshing_copy_of_local_time_warehouse_does_not_modify_original(
    spark, tmp_path
):
    original = Warehouse(spark, str(tmp_path), "Pacific/Auckland")
    fill(original, {TRAFFIC: [make_request(MIDNIGHT_MS - 1)]})
    warehouse_copy = Tables(spark, tmp_path).copy_beside_requests([SUMMARY])
    assert (
        upkeep.refresh_open_days(warehouse_copy)
        == warehouse_copy.partitions(SUMMARY)
        == {SUNDAY}
    )
    assert original.refresh().version == 1
    with pytest.raises(ValueError, match="borrowed"):
        fill(warehouse_copy, {TRAFFIC: [make_request()]})


def test_deduplication_marks_summaries_stale_until_rebuilt(warehouse):
    fill(warehouse, {TRAFFIC: [make_request(login_id=None)] * 3 + [MONDAY_REQUEST]})
    assert upkeep.rebuild_broken_days(warehouse) == {SUNDAY, MONDAY}
    upkeep.drop_repeated_requests(warehouse)
    assert collect_sorted(warehouse.read(TRAFFIC)) == [
        make_request(login_id=None),
        MONDAY_REQUEST,
    ]
    assert collect_sorted(warehouse.read(STALE_DAYS)) == [(*SUNDAY, 2)]
    assert (
        get_rewritten_partitions(warehouse, TRAFFIC)
        == upkeep.rebuild_broken_days(warehouse)
        == {SUNDAY}
    )
    assert upkeep.rebuild_broken_days(warehouse) == set()


def test_expiry_summarizes_expired_days_without_rewriting_retained_partitions(
    warehouse,
):
    fill(
        warehouse,
        {
            TRAFFIC: [
                make_request(),
                MONDAY_REQUEST,
                make_request(MIDNIGHT_MS + 14 * DAY_MS, numproxy=2),
            ]
        },
    )
    assert (
        upkeep.expire_requests(warehouse) == warehouse.partitions(SUMMARY) == {SUNDAY}
    )
    assert SUNDAY not in warehouse.partitions(TRAFFIC) and not get_rewritten_partitions(
        warehouse, TRAFFIC
    )
    assert upkeep.expire_requests(warehouse) == set() and warehouse.version == 2


def test_later_jobs_preserve_byte_totals_for_expired_days(warehouse):
    fill(
        warehouse,
        {
            TRAFFIC: [
                make_request(),
                make_request(MIDNIGHT_MS + 14 * DAY_MS, numproxy=2),
            ]
        },
    )
    upkeep.expire_requests(warehouse)
    assert SUNDAY not in upkeep.refresh_open_days(warehouse)
    fill(warehouse, {TRAFFIC: [make_request(sizeinbytes=5)]})
    assert SUNDAY not in upkeep.rebuild_broken_days(warehouse)
    upkeep.expire_requests(warehouse)
    assert collect_sorted(
        warehouse.read(SUMMARY, {SUNDAY}).groupBy("par").sum("sizeinbytes")
    ) == [(1, 105), (2, 105)]


def test_backfills_and_reloads_do_not_double_count_expired_days(spark, warehouse):
    timestamps = [MIDNIGHT_MS, MIDNIGHT_MS + 20 * DAY_MS]
    proxy_lines = [
        *((1, log_line(ms)) for ms in timestamps),
        (2, log_line(MIDNIGHT_MS)),
    ]
    lines_df = create_local_dataframe(
        spark, proxy_lines, "numproxy bigint, line string"
    )
    backfill_df = make_staging_df(
        spark, *((ms, "ann") for ms in [MIDNIGHT_MS - DAY_MS, *timestamps])
    )
    for _ in range(2):
        run_id = load_lines(warehouse, lines_df)
        upkeep.expire_requests(warehouse)
        upkeep.backfill_records(warehouse, backfill_df)
        assert (1, date(2024, 10, 26)) in warehouse.partitions(SUMMARY)
    upkeep.expire_requests(warehouse)
    assert collect_sorted(
        warehouse.read(SUMMARY).groupBy("par").sum("sizeinbytes")
    ) == [(1, 400), (2, 400)]
    assert collect_sorted(
        warehouse.read_run(LOAD_RUNS, run_id), "numproxy", "added", "set_aside"
    ) == [(1, 0, 0), (2, 0, 1)]
    assert collect_sorted(
        warehouse.read(SET_ASIDE_RECORDS).groupBy("reason").count()
    ) == [("day_expired", 4)]


def test_publish_truncates_staging_and_writes_audit_row(spark, warehouse):
    import_tables(
        warehouse,
        {STAGING: make_staging_df(spark, (MIDNIGHT_MS, "ann"), (MIDNIGHT_MS, "bob"))},
    )
    publish_staging(warehouse)
    assert [warehouse.read(table).count() for table in (STAGING, TRAFFIC)] == [0, 2]
    assert collect_sorted(warehouse.read(LOAD_RUNS), "numproxy", "message") == [
        (1, "2 entries read, of which new 2 added")
    ]


@pytest.mark.parametrize("own_files", [True, False])
def test_erasure_anonymizes_inactive_users_and_deletes_only_its_own_files(
    spark, warehouse, own_files
):
    latest_ms = MIDNIGHT_MS + 14 * DAY_MS
    logins = [
        (1, "gone"),
        (2, "twice"),
        (3, "twice"),
        (4, "staged"),
        (5, "-"),
        (6, "just in time"),
    ]
    unchanged_rows = [
        make_request(login_id=2),
        make_request(MIDNIGHT_MS + DAY_MS, login_id=6),
        make_request(latest_ms, login_id=3),
    ]
    fill(
        warehouse,
        {
            TRAFFIC: [make_request(site="a.example.test/private"), *unchanged_rows],
            LOGIN.table: logins,
        },
    )
    import_tables(warehouse, {STAGING: make_staging_df(spark, (latest_ms, "staged"))})
    upkeep.refresh_open_days(warehouse)
    target = warehouse if own_files else Warehouse(spark, warehouse.root.path)
    undeleted_paths = erase_inactive_logins(target)
    assert collect_sorted(target.read(LOGIN.table)) == logins[1:]
    assert collect_sorted(target.read(TRAFFIC)) == sort_rows(
        [make_request(login_id=None, ip_id=None, site="example.test"), *unchanged_rows]
    )
    assert (
        get_rewritten_partitions(target, TRAFFIC)
        == get_rewritten_partitions(target, SUMMARY)
        == {SUNDAY}
    )
    on_disk_df = spark.read.schema("login_id long").parquet(
        warehouse.root.path, recursiveFileLookup=True
    )
    assert (
        len(undeleted_paths)
        == on_disk_df.filter("login_id = 1").count()
        == (0 if own_files else 3)
    )
    version = target.version
    erase_inactive_logins(target)
    assert target.version == version


def test_merge_branch_assigns_unused_proxy_numbers_and_remaps_dimension_ids(
    spark, warehouse
):
    existing_rows = [make_request(login_id=9), make_request(numproxy=3)]
    fill(warehouse, {TRAFFIC: existing_rows, LOGIN.table: [(4, "ann"), (5, "ann")]})
    branch = create_scratch_warehouse(spark)
    ids = {"ip_id": None, "status_id": 0}
    branch_rows = [
        make_request(login_id=1, **ids),
        make_request(numproxy=7, login_id=2, **ids),
        make_request(login_id=4, **ids),
    ]
    fill(branch, {TRAFFIC: branch_rows, LOGIN.table: [(1, "bob"), (2, "ann")]})
    assert merge_branch(warehouse, branch) == {1: 2, 7: 4}
    remapped_rows = [
        make_request(numproxy=numproxy, login_id=login, **ids)
        for numproxy, login in ((2, 10), (4, 4), (2, None))
    ]
    assert collect_sorted(warehouse.read(TRAFFIC)) == sort_rows(
        existing_rows + remapped_rows
    )
    expected_mappings = [
        ("login", 1, 10),
        ("login", 2, 4),
        ("proxy", 1, 2),
        ("proxy", 7, 4),
    ]
    assert (
        collect_sorted(warehouse.read(MERGED_IDS).drop("branch")) == expected_mappings
    )
    with pytest.raises(ValueError, match="already part"):
        merge_branch(warehouse, branch)


def test_backfill_is_idempotent_and_updates_only_affected_partitions(spark, warehouse):
    fill(warehouse, {TRAFFIC: [MONDAY_REQUEST]})
    backfill_df = make_staging_df(
        spark,
        (MIDNIGHT_MS, "ann"),
        (MIDNIGHT_MS, "ann"),
        (MIDNIGHT_MS + 2 * DAY_MS, "ann"),
    )
    assert (
        warehouse.read_run(
            TRAFFIC, upkeep.backfill_records(warehouse, backfill_df)
        ).count()
        == 1
    )
    assert warehouse.partitions(SUMMARY) == {SUNDAY}
    assert warehouse.read_run(
        TRAFFIC, upkeep.backfill_records(warehouse, backfill_df)
    ).isEmpty()


def test_fill_missing_ids_updates_only_unambiguous_matches(spark, warehouse):
    ambiguous_row = make_request(MIDNIGHT_MS + DAY_MS, login_id=None)
    fill(
        warehouse,
        {
            TRAFFIC: [
                make_request(login_id=None),
                make_request(login_id=77),
                ambiguous_row,
            ],
            LOGIN.table: [(5, "ann")],
        },
    )
    logs_df = make_staging_df(
        spark,
        (MIDNIGHT_MS, "ann"),
        (ambiguous_row[0], "ann"),
        (ambiguous_row[0], "bob"),
    )
    upkeep.fill_missing_ids(warehouse, logs_df)
    assert collect_sorted(warehouse.read(TRAFFIC)) == [
        make_request(login_id=5),
        make_request(login_id=77),
        ambiguous_row,
    ]
    assert get_rewritten_partitions(warehouse, TRAFFIC) == {SUNDAY}


def test_merge_logins_rewrites_only_affected_partitions(warehouse):
    fill(
        warehouse,
        {
            TRAFFIC: [make_request(login_id=3), MONDAY_REQUEST],
            LOGIN.table: [(2, "Éva"), (3, "éVA"), (4, "éva ")],
        },
    )
    upkeep.merge_logins(warehouse)
    assert collect_sorted(warehouse.read(LOGIN.table)) == [(2, "Éva"), (4, "éva ")]
    assert collect_sorted(warehouse.read(LOGIN_MERGES)) == [(3, 2)]
    assert collect_sorted(warehouse.read(TRAFFIC)) == [
        make_request(login_id=2),
        MONDAY_REQUEST,
    ]
    assert get_rewritten_partitions(warehouse, TRAFFIC) == {SUNDAY}


def test_compaction_fills_files_to_row_limit_even_with_duplicate_rows(warehouse):
    fill(warehouse, {TRAFFIC: [make_request()] * 23 + [MONDAY_REQUEST]})
    fill(warehouse, {TRAFFIC: [make_request(login_id=None)] * 2})
    rows_before = collect_sorted(warehouse.read(TRAFFIC))
    assert (
        compact(warehouse, rows_per_file=10)
        == get_rewritten_partitions(warehouse, TRAFFIC)
        == {SUNDAY}
    )
    assert collect_sorted(
        count_rows_by_file(warehouse.scan(TRAFFIC)), "rows"
    ) == sort_rows([(10,), (10,), (5,), (1,)])
    assert collect_sorted(warehouse.read(TRAFFIC)) == rows_before
    assert compact(warehouse, rows_per_file=10) == set()


def test_compaction_supports_unpartitioned_tables(warehouse):
    for login_row in [(1, "ann"), (2, "bob")]:
        fill(warehouse, {LOGIN.table: [login_row]})
    compact(warehouse, LOGIN.table)
    assert len(warehouse.read(LOGIN.table).inputFiles()) == 1
    assert collect_sorted(warehouse.read(LOGIN.table)) == [(1, "ann"), (2, "bob")]


def test_compaction_rolls_back_on_row_count_mismatch(warehouse, monkeypatch):
    for _ in range(2):
        fill(warehouse, {TRAFFIC: [make_request()]})
    original_append = warehouse.append
    monkeypatch.setattr(
        warehouse,
        "append",
        lambda table, df, **options: original_append(table, df.limit(1), **options),
    )
    with pytest.raises(RowCountError):
        compact(warehouse)
    assert warehouse.read(TRAFFIC).count() == 2
