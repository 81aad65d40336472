"""Test reports and dry runs against the corresponding jobs on a real warehouse, using synthetic log lines."""

import shutil
from pathlib import Path

import pytest

from proxyledger.catalog import QUERIES
from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import DAY_MS, MINUTE_MS
from proxyledger.operators.parsing import parse_records
from proxyledger.plans import upkeep
from proxyledger.plans.load import load_lines
from proxyledger.schemas import ACCESS_LOG, LOAD_RUNS, SUMMARY, TRAFFIC
from proxyledger.sources.tables import Tables
from proxyledger.sources.warehouse import Warehouse
from tests.comparing import collect_sorted
from tests.samples import MIDNIGHT_MS, log_line

# The last two lines straddle UTC midnight but share a local hour, as the warehouse time zone has a half-hour offset.
STORED_LINES = [
    log_line(MIDNIGHT_MS + ms) for ms in (-3 * DAY_MS, -MINUTE_MS, MINUTE_MS)
]
LATE_LINES = [log_line(MIDNIGHT_MS, login=login) for login in ("ann", "bob")]
INCOMING_LINES = [
    STORED_LINES[2],
    *LATE_LINES,
    log_line(MIDNIGHT_MS + DAY_MS),
    "",
    "cut",
]


@pytest.fixture
def ledger(spark, tmp_path):
    """Return a warehouse with three requests and an archived access log that has not been loaded yet."""
    warehouse = Warehouse(spark, str(tmp_path), "Asia/Kolkata")
    load_lines(
        warehouse,
        create_local_dataframe(
            spark, [(1, line) for line in STORED_LINES], "numproxy bigint, line string"
        ),
    )
    archive_df = create_local_dataframe(
        spark,
        [(1, line_no, 1, 1, line) for line_no, line in enumerate(INCOMING_LINES, 1)],
        ACCESS_LOG.ddl,
    )
    archive_df.write.parquet(str(tmp_path / "access_log.parquet"))
    return warehouse


def run_report(warehouse, name, *columns):
    return collect_sorted(QUERIES[name](warehouse.spark, warehouse.root.path), *columns)


def test_reports_use_warehouse_time_zone_and_skip_closed_day_partitions(ledger):
    assert run_report(ledger, "reconcile_summaries", "verdict") == [("ok",)] * 2
    closed_day_folder = min(
        ledger.folders(TRAFFIC), key=lambda folder: folder.partition
    )
    shutil.rmtree(Path(ledger.root.path, TRAFFIC.name, closed_day_folder.path))
    assert run_report(ledger, "monthly_login_statement") == [
        ("2024-10", "ann", 100, 200, 300)
    ]
    assert run_report(ledger, "resume_points") == [
        (1, MIDNIGHT_MS + MINUTE_MS, 1, MIDNIGHT_MS // 1000 - 19_800, 2)
    ]
    assert all(
        run_report(ledger, name)
        for name in ("preview_load", "preview_lost_records", "preview_summary_refresh")
    )


def test_previews_match_job_results(spark, ledger):
    archive_df = Tables(spark, ledger.root.path).access_log
    [(*partition, discarded_count, request_count)] = run_report(
        ledger, "preview_summary_refresh"
    )
    assert (
        (discarded_count, request_count)
        == (ledger.read(SUMMARY, {tuple(partition)}).count(), 2)
        == (3, 2)
    )
    assert upkeep.refresh_open_days(ledger) == {tuple(partition)}

    assert run_report(ledger, "preview_lost_records", "requests", "total_bytes") == [
        (2, 200)
    ]
    assert (
        ledger.read_run(
            TRAFFIC, upkeep.backfill_records(ledger, parse_records(archive_df))
        ).count()
        == 2
    )

    counters = ("lines_read", "blank", "rejected", "skipped", "added")
    assert run_report(ledger, "preview_load", *counters) == [(6, 1, 1, 3, 1)]
    assert collect_sorted(
        ledger.read_run(LOAD_RUNS, load_lines(ledger, archive_df)), *counters
    ) == [(6, 1, 1, 3, 1)]


def test_expired_latest_day_is_billed_from_summary_and_not_refreshed(spark, ledger):
    load_lines(
        ledger,
        create_local_dataframe(
            spark,
            [(2, log_line(MIDNIGHT_MS + 2 * DAY_MS))],
            "numproxy bigint, line string",
        ),
    )
    upkeep.expire_requests(ledger, retention_days=1)
    assert run_report(ledger, "monthly_login_statement", "total_bytes") == [(400,)]
    assert set(
        run_report(ledger, "preview_summary_refresh", "numproxy", "day")
    ) == upkeep.refresh_open_days(ledger)
