"""Tests for the streaming followers. All log lines are synthetic."""

import os
import shutil

import pytest

from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from proxyledger.schemas import LOAD_RUNS, QUARANTINE, SUMMARY
from proxyledger.streaming import state
from proxyledger.streaming.alerts import ChallengeAnswers, ErrorWindows
from proxyledger.streaming.follower import list_processed_spool_paths
from proxyledger.streaming.loading import DistinctRecords, ProxyLag, WarehouseLoader
from proxyledger.streaming.state import DeliveryBounds
from proxyledger.streaming.usage import ClientSessions, HourlyUsage, QuotaBlocklist
from tests.comparing import collect_sorted
from tests.samples import MIDNIGHT_MS, log_line


class StreamingHarness:
    """Writes log batches to the inbox and creates new follower instances to simulate process restarts."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.batch_no = 0

    def deliver(self, *lines):
        self.batch_no += 1
        log_dir = self.folder / "inbox" / f"batch_no={self.batch_no}" / "numproxy=1"
        log_dir.mkdir(parents=True)
        (log_dir / "access.log").write_text("".join(f"{line}\n" for line in lines))
        return log_dir / "access.log"

    def open(self, follower_cls, **options):
        return follower_cls(
            self.spark, str(self.folder / "inbox"), str(self.folder / "live"), **options
        )

    def polled(self, follower_cls, **options):
        follower = self.open(follower_cls, **options)
        follower.poll()
        return follower


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_batch_is_applied_exactly_once_after_failed_merge(inbox, monkeypatch):
    def merge_and_fail(batch_df, batch_no):
        WarehouseLoader.merge(failing_loader, batch_df, batch_no)
        raise InterruptedError

    assert inbox.open(WarehouseLoader).poll() == 0
    inbox.deliver(log_line(MIDNIGHT_MS), "cut")
    failing_loader = inbox.open(WarehouseLoader)
    monkeypatch.setattr(failing_loader, "merge", merge_and_fail)
    with pytest.raises(InterruptedError):
        failing_loader.poll()
    restarted_loader = inbox.open(WarehouseLoader)
    assert [restarted_loader.poll(), restarted_loader.poll()] == [1, 0]
    assert collect_sorted(restarted_loader.result(), "batch_no", "login") == [
        (1, "ann")
    ]
    assert [
        restarted_loader.store.read(table).count()
        for table in (LOAD_RUNS, QUARANTINE, SUMMARY)
    ] == [1, 1, 2]


def test_replayed_micro_batch_is_not_spooled_again(inbox):
    inbox.deliver(log_line(MIDNIGHT_MS))
    inbox.polled(HourlyUsage)
    for commit_file in (inbox.folder / "live" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    restarted_follower = inbox.open(HourlyUsage)
    assert restarted_follower.poll() == 0
    assert collect_sorted(restarted_follower.result(), "requests") == [(1,)]


def test_uncommitted_files_from_failed_stream_are_ignored(inbox, monkeypatch):
    inbox.deliver(log_line(MIDNIGHT_MS))
    failing_follower = inbox.open(ProxyLag)
    monkeypatch.setattr(failing_follower, "merge", lambda batch_df, batch_no: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_follower.poll()
    for metadata_dir in ("checkpoint/commits", "spool/_spark_metadata"):
        for commit_file in (inbox.folder / "live" / metadata_dir).iterdir():
            commit_file.unlink()
    assert collect_sorted(inbox.polled(ProxyLag).result(), "batch_no", "records") == [
        (1, 1)
    ]


def test_backlogged_batches_are_applied_in_order(inbox):
    inbox.batch_no = 8
    inbox.deliver(log_line(5))
    inbox.deliver(log_line(5).replace(" ", "\t"), log_line(4))
    assert collect_sorted(
        inbox.polled(DistinctRecords).result(), "ts_ms", "first_batch"
    ) == [(4, 10), (5, 9)]


def test_empty_and_very_old_files_are_ingested(inbox):
    inbox.deliver()
    assert inbox.open(DistinctRecords).poll() == 0
    os.utime(inbox.deliver(log_line(5)), (1, 1))
    assert collect_sorted(inbox.polled(DistinctRecords).result(), "ts_ms") == [(5,)]


def test_late_record_updates_hourly_aggregate(inbox):
    inbox.deliver(log_line(MIDNIGHT_MS), log_line(MIDNIGHT_MS + 30 * DAY_MS))
    inbox.polled(HourlyUsage)
    inbox.deliver(log_line(MIDNIGHT_MS), log_line(MIDNIGHT_MS + 1))
    assert [
        requests
        for _, requests in collect_sorted(
            inbox.polled(HourlyUsage).result(), "hour_s", "requests"
        )
    ] == [2, 1]


@pytest.mark.parametrize(
    "follower",
    [HourlyUsage, ErrorWindows, ClientSessions, QuotaBlocklist, ChallengeAnswers],
)
def test_single_line_batch_writes_only_affected_rows(inbox, follower):
    statuses = ["TCP_DENIED/407", "TCP_MISS/200"]
    table = getattr(follower, "usage", follower.output)
    inbox.deliver(
        *(
            log_line(
                MIDNIGHT_MS + n * 20 * MINUTE_MS, f"a{n}", f"u{n}", statuses[n % 2]
            )
            for n in range(60)
        )
    )
    folders_before = set(inbox.polled(follower).store.folders(table))
    inbox.deliver(log_line(MIDNIGHT_MS + 1, httpstatus=statuses[0]))
    store = inbox.polled(follower).store
    assert folders_before < set(store.folders(table))
    assert store.scan(table, set(store.folders(table)) - folders_before).count() <= 3


def test_delivery_bounds_prune_folders_by_hour_and_push_down_filters(
    spark, inbox, capsys
):
    for hour in (1, 5):
        inbox.deliver(log_line(hour * HOUR_MS))
    store = inbox.polled(HourlyUsage).store
    batch_df = create_local_dataframe(
        spark, [(1, 5 * HOUR_MS)], "numproxy bigint, ts_ms bigint"
    )
    state_df = DeliveryBounds(batch_df).read(store, HourlyUsage.seen)
    state_df.explain("formatted")
    pushed_filters = next(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(ts_ms",
            "LessThanOrEqual(ts_ms",
            "EqualTo(numproxy",
        )
    )
    assert len(state_df.inputFiles()) == state_df.count() == 1


def test_changes_are_compacted_when_day_reaches_folder_threshold(inbox, monkeypatch):
    monkeypatch.setattr(state, "FOLDERS_PER_FOLD", 2)
    for ts_ms in (1, 2, 3):
        inbox.deliver(log_line(ts_ms))
    assert collect_sorted(
        inbox.polled(HourlyUsage).store.read(HourlyUsage.output), "requests"
    ) == [(3,)]


def test_follower_resumes_after_retired_paths_are_deleted(inbox):
    for ts_ms in (1, 2):
        inbox.deliver(log_line(ts_ms))
        store = inbox.polled(HourlyUsage).store
    [processed_spool_path] = list_processed_spool_paths(store)
    for path in [processed_spool_path, *store.retired_paths()]:
        (shutil.rmtree if os.path.isdir(path) else os.remove)(path)
    inbox.deliver(log_line(1), log_line(3))
    assert collect_sorted(inbox.polled(HourlyUsage).result(), "requests") == [(3,)]


def test_late_record_merges_two_sessions_across_midnight(inbox):
    start_ms = MIDNIGHT_MS - MINUTE_MS
    gap_ms = 15 * MINUTE_MS
    inbox.deliver(log_line(start_ms), log_line(start_ms + 2 * gap_ms))
    assert inbox.polled(ClientSessions).result().count() == 2
    inbox.deliver(log_line(start_ms + gap_ms))
    assert collect_sorted(inbox.polled(ClientSessions).result()) == [
        ("192.0.2.1", start_ms, start_ms + 2 * gap_ms, 3, 300)
    ]


def test_login_is_blocked_once_and_only_above_quota(inbox):
    for ts_ms in (1, 1, 2, 3):
        inbox.deliver(log_line(ts_ms))
    assert collect_sorted(inbox.polled(QuotaBlocklist, quota_bytes=100).result()) == [
        ("ann", "1970-01", 3, 200)
    ]


def test_late_successful_requests_clear_alarm(inbox):
    inbox.deliver(
        *(log_line(MIDNIGHT_MS + ms, httpstatus="TCP_MISS/503") for ms in range(3))
    )
    assert collect_sorted(inbox.polled(ErrorWindows).result(), "alarm") == [(True,)] * 3
    inbox.deliver(*(log_line(MIDNIGHT_MS + ms) for ms in range(28)))
    assert (
        collect_sorted(inbox.polled(ErrorWindows).result(), "requests", "alarm")
        == [(31, False)] * 3
    )


@pytest.mark.parametrize("order", [1, -1])
def test_auth_challenge_matches_response_in_any_arrival_order(inbox, order):
    challenge = log_line(MIDNIGHT_MS - 1, login="-", httpstatus="TCP_DENIED/407")
    for line in [challenge, log_line(MIDNIGHT_MS + 9_999)][::order]:
        inbox.deliver(line)
    assert collect_sorted(
        inbox.polled(ChallengeAnswers).result(), "login", "delay_ms"
    ) == [("ann", 10_000)]
