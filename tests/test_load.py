"""Test log ingestion using synthetic log lines."""

import gzip
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from proxyledger.operators.dimensions import decode
from proxyledger.plans.load import STEPS, load_lines, load_log
from proxyledger.schemas import (
    ACCESS_LOG,
    ADDRESS,
    LOAD_RUNS,
    LOGIN,
    QUARANTINE,
    STAGING,
    STATUS,
    SUMMARY,
    TRAFFIC,
)
from proxyledger.session import default_setting
from proxyledger.sources.log_files import (
    read_log_folder,
    restore_log_files,
    restore_named_files,
)
from proxyledger.sources.tables import import_tables
from proxyledger.sources.warehouse import Warehouse
from tests.comparing import collect_sorted
from tests.samples import MIDNIGHT_MS, log_line, make_request

FIRST_LOG = """\
1704146400.100    120 192.0.2.1 TCP_TUNNEL/200 1000 CONNECT www.example.com:443 alice HIER_DIRECT/198.51.100.1 -
1704146400.900     80 192.0.2.1 TCP_TUNNEL/200 500 CONNECT www.example.com:443 alice HIER_DIRECT/198.51.100.1 -
1704147000.000     15 192.0.2.1 TCP_TUNNEL/200 250 CONNECT cdn.example.com:443 alice HIER_DIRECT/198.51.100.2 -

1704150000.250     33 192.0.2.2 TCP_MISS/200 300 GET http://news.example.org/a?q="it's" bob HIER_NONE/- text/html
1704153600.000      1 192.0.2.2 TCP_DENIED/403 40 CONNECT 203.0.113.7:443 - HIER_NONE/- text/html
1704153700.500      1 192.0.2.2 TCP_DENIED/403 60 CONNECT 203.0.113.7:443 - HIER_NONE/- text/html extra
1704153701.000      5 192.0.2.3 TCP_MISS/200
1704153702.000      5 192.0.2.3 TCP_MISS/200 many GET http://example.net/ bob HIER_NONE/- text/html
"""
# A new record at the high-water mark, a late-arriving record, and a record in an already aggregated hour.
APPENDED_LOG = """\
1704153700.500      2 192.0.2.3 TCP_HIT/200 7 GET http://example.net/ aaron HIER_NONE/- text/html
1704153650.000      9 192.0.2.1 TCP_MISS/200 999 GET http://example.net/late alice HIER_NONE/- text/html
1704153800.000      1 192.0.2.2 TCP_DENIED/403 11 CONNECT 203.0.113.7:443 - HIER_NONE/- text/html
"""
COUNTERS = ("lines_read", "blank", "rejected", "skipped", "added")


def load_text(warehouse, tmp_path, text, numproxy=1):
    log_path = tmp_path / "access.log"
    log_path.write_text(text)
    [counters] = collect_sorted(
        load_log(warehouse.spark, str(log_path), warehouse.root.path, numproxy),
        *COUNTERS,
    )
    warehouse.refresh()
    return counters


def make_lines_df(spark, *lines):
    return create_local_dataframe(
        spark, [(1, line) for line in lines], "numproxy bigint, line string"
    )


def test_incremental_load_handles_appends_replays_and_second_proxy(warehouse, tmp_path):
    start_time = int(time.time())
    assert load_text(warehouse, tmp_path, FIRST_LOG) == (9, 1, 2, 0, 6)
    assert collect_sorted(warehouse.read(LOGIN.table)) == [
        (1, "-"),
        (2, "alice"),
        (3, "bob"),
    ]
    assert collect_sorted(warehouse.read(QUARANTINE), "reason") == [
        ("bad_size",),
        ("too_few_fields",),
    ]
    assert collect_sorted(
        warehouse.read(SUMMARY),
        "par",
        "ts_s",
        "login_id",
        "ip_id",
        "status_id",
        "site",
        "sizeinbytes",
    ) == [
        (1, 1704146400, 2, 1, 3, "example.com:443", 1750),
        (1, 1704150000, 3, 2, 2, "http:", 300),
        (1, 1704153600, 1, 2, 1, "203.0.113.7:443", 100),
        (2, 1704146400, 0, 0, None, "example.com:443", 1500),
        (2, 1704147000, 0, 0, None, "example.com:443", 250),
        (2, 1704150000, 0, 0, None, "http:", 300),
        (2, 1704153600, 0, 0, None, "203.0.113.7:443", 40),
        (2, 1704153700, 0, 0, None, "203.0.113.7:443", 60),
    ]
    [audit_row] = warehouse.read(LOAD_RUNS).collect()
    assert audit_row.message == "9 entries read, of which new 6 added"
    assert start_time <= audit_row.datestart <= audit_row.dateend <= time.time()
    assert not list(Path(warehouse.root.path, STAGING.name).iterdir())
    closed_day_folder = min(warehouse.folders(SUMMARY))

    assert load_text(warehouse, tmp_path, FIRST_LOG + APPENDED_LOG) == (12, 1, 2, 7, 2)
    assert collect_sorted(warehouse.read(LOGIN.table)) == [
        (1, "-"),
        (2, "alice"),
        (3, "bob"),
        (4, "aaron"),
    ]
    assert collect_sorted(
        warehouse.read(SUMMARY).groupBy("par").sum("sizeinbytes")
    ) == [(1, 2168), (2, 2168)]
    assert closed_day_folder in warehouse.folders(SUMMARY)

    assert load_text(warehouse, tmp_path, FIRST_LOG + APPENDED_LOG) == (12, 1, 2, 9, 0)
    first_proxy_folders = set(warehouse.folders(SUMMARY))
    assert load_text(warehouse, tmp_path, FIRST_LOG + APPENDED_LOG, numproxy=2) == (
        12,
        1,
        2,
        0,
        9,
    )
    assert warehouse.read(LOGIN.table).count() == 4
    assert first_proxy_folders < set(warehouse.folders(SUMMARY))


def test_empty_log_writes_only_audit_row(warehouse, tmp_path):
    assert load_text(warehouse, tmp_path, "") == (0, 0, 0, 0, 0)
    assert not warehouse.folders(TRAFFIC)


def test_loads_only_additional_duplicates_at_high_water_mark(spark, warehouse):
    line = log_line(MIDNIGHT_MS)
    load_lines(warehouse, make_lines_df(spark, line, line))
    load_lines(warehouse, make_lines_df(spark, line, line, line))
    assert warehouse.read(TRAFFIC).count() == 3


def test_load_is_atomic_when_interrupted_after_any_write(spark, warehouse):
    lines_df = make_lines_df(
        spark, log_line(MIDNIGHT_MS), log_line(MIDNIGHT_MS + DAY_MS, login="bob"), "cut"
    )
    for last_step in STEPS:

        def interrupt(step, last_step=last_step):
            if step == last_step:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            load_lines(
                Warehouse(spark, warehouse.root.path), lines_df, progress=interrupt
            )
        assert warehouse.refresh().version == 0
    load_lines(warehouse, lines_df)
    assert collect_sorted(warehouse.read(LOGIN.table)) == [(1, "ann"), (2, "bob")]
    assert collect_sorted(warehouse.read(LOAD_RUNS), *COUNTERS) == [(3, 0, 1, 0, 2)]
    assert [
        warehouse.read(table).count()
        for table in (TRAFFIC, SUMMARY, QUARANTINE, STAGING)
    ] == [2, 4, 1, 0]


def test_task_retry_after_partial_write_does_not_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    lines_df = make_lines_df(
        spark, *(log_line(MIDNIGHT_MS + ms) for ms in range(50))
    ).coalesce(2)
    load_lines(warehouse, lines_df.mapInArrow(fail_on_first_attempt, lines_df.schema))
    assert warehouse.read(TRAFFIC).count() == 50


def test_surrogate_key_of_deleted_member_is_not_reused(spark, warehouse):
    rows_by_table = {
        TRAFFIC: [make_request(login_id=7, ip_id=None)],
        SUMMARY: [(MIDNIGHT_MS // 1000, 1, 1, 1, 2**40, 1, "example.test:443", 100)],
        LOGIN.table: [(1, "old")],
        STATUS.table: [(9, "TCP_MISS/200"), (4, "TCP_MISS/200")],
    }
    import_tables(
        warehouse,
        {
            table: create_local_dataframe(spark, rows, table.ddl)
            for table, rows in rows_by_table.items()
        },
    )
    run_id = load_lines(warehouse, make_lines_df(spark, log_line(MIDNIGHT_MS + 1)))
    assert collect_sorted(
        warehouse.read_run(TRAFFIC, run_id), "login_id", "ip_id", "status_id"
    ) == [(8, 2**40 + 1, 4)]
    assert collect_sorted(
        decode(warehouse.read(TRAFFIC), warehouse.dimensions()), "login"
    ) == [("ann",), (None,)]
    assert warehouse.read(ADDRESS.table).count() == 1


def test_days_and_hours_use_warehouse_time_zone(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "Europe/Berlin")
    dst_overlap_ms = MIDNIGHT_MS + 30 * MINUTE_MS
    timestamps_ms = (MIDNIGHT_MS - HOUR_MS, dst_overlap_ms, dst_overlap_ms + HOUR_MS)
    load_lines(warehouse, make_lines_df(spark, *map(log_line, timestamps_ms)))
    assert (
        warehouse.partitions(TRAFFIC)
        == warehouse.partitions(SUMMARY)
        == {(1, date(2024, 10, 27))}
    )
    assert collect_sorted(warehouse.read(SUMMARY).filter("par = 1"), "sizeinbytes") == [
        (100,),
        (200,),
    ]
    assert Warehouse(spark, str(tmp_path)).time_zone == "Europe/Berlin"
    with pytest.raises(ValueError, match="keeps its days"):
        Warehouse(spark, str(tmp_path), "UTC")


@pytest.mark.parametrize(
    "options",
    [
        {"numproxy": -1},
        {"numproxy": "1"},
        {"time_zone": "Mars/Olympus"},
        {"log": ""},
        {"log": "/no/such.log"},
    ],
)
def test_invalid_options_are_rejected_before_any_write(spark, tmp_path, options):
    log_path = tmp_path / "access.log"
    warehouse_path = tmp_path / "warehouse"
    log_path.write_text(FIRST_LOG)
    with pytest.raises((ValueError, FileNotFoundError)):
        load_log(
            spark,
            **{
                "log": str(log_path),
                "warehouse_location": str(warehouse_path),
                **options,
            },
        )
    assert not warehouse_path.exists()


def test_quarantine_records_path_and_line_number_for_split_and_compressed_files(
    spark, warehouse, tmp_path
):
    text = "".join(
        f"{'cut' if n % 70 == 0 else log_line(n) if n % 3 else ''}\n"
        for n in range(1, 300)
    )
    (tmp_path / "a.log").write_text(text)
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(text.encode()))
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        load_log(spark, str(tmp_path / "*.log*"), warehouse.root.path)
    rejected = collect_sorted(
        warehouse.refresh().read(QUARANTINE), "file_path", "line_no"
    )
    locations = [(Path(path).name, line_no) for path, line_no in rejected]
    assert locations == [
        (name, line_no)
        for name in ("a.log", "b.log.gz")
        for line_no in (70, 140, 210, 280)
    ]


@pytest.mark.parametrize("restore", [restore_log_files, restore_named_files])
def test_single_line_with_bom_is_still_rejected_after_restore(
    spark, warehouse, restore
):
    line = f"\N{BYTE ORDER MARK}{log_line(MIDNIGHT_MS)}"
    log_folder = restore(
        create_local_dataframe(spark, [(1, 1, 1, 1, line)], ACCESS_LOG.ddl)
    )
    load_lines(warehouse, read_log_folder(spark, log_folder.path))
    assert collect_sorted(warehouse.read(QUARANTINE), "line", "reason") == [
        (line, "bad_timestamp")
    ]
    assert warehouse.read(TRAFFIC).isEmpty()
