"""Incremental load of log lines into the dimension, request, summary and audit tables.

A load reads only its input lines, each loaded proxy's latest day partition and the days it re-aggregates,
so its cost does not depend on how much history the warehouse holds. All writes are committed
atomically. A load that fails at any point leaves the warehouse unchanged and can safely be retried.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import fits_broadcast, create_local_dataframe
from proxyledger.functions.clock import day_of
from proxyledger.operators.dimensions import (
    encode,
    build_id_lookups,
    assign_member_ids,
    find_new_member_names,
)
from proxyledger.operators.joins import lookup
from proxyledger.operators.parsing import (
    BLANK,
    classify_lines,
    is_rejected,
    is_valid,
    get_rejected_lines,
)
from proxyledger.operators.resume import filter_new_records
from proxyledger.operators.summaries import summarise
from proxyledger.schemas import (
    AUDIT_MESSAGE,
    DIMENSIONS,
    LOAD_RUNS,
    QUARANTINE,
    SET_ASIDE_RECORDS,
    STAGING,
    SUMMARY,
    TRAFFIC,
    Dimension,
)
from proxyledger.session import run_in_parallel
from proxyledger.sources.layout import rows_per_folder
from proxyledger.sources.log_files import read_log
from proxyledger.sources.scratch import materialize, scratch_scope
from proxyledger.sources.warehouse import ProxyDay, Warehouse

logger = logging.getLogger(__name__)

DEFAULT_PROXY = 1

# The write steps of a load, in order. A `ProgressCallback` receives the name of each step as it completes.
STEPS = ("staging", "dimensions", "requests", "summaries", "audit")
ProgressCallback = Callable[[str], None]


@dataclass(frozen=True)
class LineCounts:
    """Line counts for one proxy, by parse outcome."""

    read: int = 0
    blank: int = 0
    rejected: int = 0

    @property
    def valid(self) -> int:
        return self.read - self.blank - self.rejected


@dataclass(frozen=True)
class StoreResult:
    """Per-proxy counts of added and set-aside records, and the day partitions that received new records."""

    added: Counter[int] = field(default_factory=Counter)
    set_aside: Counter[int] = field(default_factory=Counter)
    days: set[ProxyDay] = field(default_factory=set)


def log_progress(step: str) -> None:
    logger.info("wrote %s", step)


def load_log(
    spark: SparkSession,
    log: str | Sequence[str],
    warehouse_location: str,
    numproxy: int = DEFAULT_PROXY,
    time_zone: str | None = None,
) -> DataFrame:
    """Load one proxy's log files into a warehouse, creating it if needed, and return the audit row.

    Invalid options or a missing log raise an error before anything is written.
    """
    if (
        isinstance(numproxy, bool)
        or not isinstance(numproxy, int)
        or not 0 <= numproxy < 2**63
    ):
        raise ValueError(
            f"the proxy number must be a whole number that is not negative, not {numproxy!r}"
        )
    if not log or not warehouse_location:
        raise ValueError("both the log's and the warehouse's location are required")
    lines = read_log(spark, log, numproxy)
    warehouse = Warehouse(spark, warehouse_location, time_zone)
    return warehouse.read_run(
        LOAD_RUNS, load_lines(warehouse, lines, proxies=[numproxy])
    )


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    proxies: Collection[int] = (),
    batch_no: int | None = None,
    progress: ProgressCallback = log_progress,
) -> str:
    """Load (`numproxy`, `line`) rows for any number of proxies in one run, and return the run id.

    Proxies listed in `proxies` count as loaded even if they have no lines. `batch_no` labels the audit rows.
    """
    started = time.time()
    with scratch_scope():
        return load_parsed(
            warehouse,
            materialize(parse_for_load(lines)),
            proxies,
            batch_no,
            progress,
            started,
        )


def parse_for_load(lines: DataFrame) -> DataFrame:
    """Classify lines and keep what a load needs: parsed fields for valid lines and raw text for rejected ones."""
    classified = classify_lines(lines).drop("elapsed_ms", "upstream")
    return classified.withColumn("line", F.when(is_rejected(), F.col("line")))


def load_parsed(
    warehouse: Warehouse,
    parsed: DataFrame,
    proxies: Collection[int] = (),
    batch_no: int | None = None,
    progress: ProgressCallback = log_progress,
    started: float | None = None,
) -> str:
    """Run the same load as `load_lines` on the materialized output of `parse_for_load`."""
    started = started or time.time()
    with warehouse.run() as run_id:
        line_counts = dict.fromkeys(proxies, LineCounts()) | count_lines(parsed)
        write_tasks = [
            partial(stage_records, warehouse, parsed.filter(is_valid()), line_counts)
        ]
        if any(counts.rejected for counts in line_counts.values()):
            write_tasks.append(
                partial(warehouse.append, QUARANTINE, get_rejected_lines(parsed))
            )
        run_in_parallel(warehouse.spark, write_tasks)
        progress("staging")
        _append_audit_rows(
            warehouse,
            line_counts,
            _publish(warehouse, line_counts, progress),
            started,
            batch_no,
        )
        progress("audit")
    return run_id


def publish_staging(
    warehouse: Warehouse, progress: ProgressCallback = log_progress
) -> str:
    """Publish all staged records, regardless of age, and return the run id."""
    started = time.time()
    with scratch_scope(), warehouse.run() as run_id:
        result = _publish(
            warehouse,
            {numproxy for (numproxy,) in warehouse.partitions(STAGING)},
            progress,
        )
        line_counts = {
            numproxy: LineCounts(count)
            for numproxy, count in (result.added + result.set_aside).items()
        }
        _append_audit_rows(warehouse, line_counts, result, started)
        progress("audit")
    return run_id


def count_lines(parsed: DataFrame) -> dict[int, LineCounts]:
    line_counts = parsed.groupBy("numproxy").agg(
        F.count("*"), F.count_if(F.col("verdict") == BLANK), F.count_if(is_rejected())
    )
    return {
        numproxy: LineCounts(*counts) for numproxy, *counts in line_counts.collect()
    }


def stage_records(
    warehouse: Warehouse, records: DataFrame, proxies: Collection[int]
) -> None:
    """Overwrite the staging partitions of `proxies` with the `records` that have not been loaded yet."""
    with warehouse.run():
        latest_days = {
            proxy_day
            for proxy_day in warehouse.last_days(TRAFFIC).items()
            if proxy_day[0] in proxies
        }
        if latest_days:
            records = filter_new_records(
                records, warehouse.read(TRAFFIC, latest_days), warehouse.dimensions()
            )
        warehouse.drop(STAGING, {(numproxy,) for numproxy in proxies})
        warehouse.append(STAGING, records, shuffle=False)


def add_unseen_members(warehouse: Warehouse, records: DataFrame) -> None:
    """Add new logins, addresses and statuses from `records` to the dimensions with the next available ids."""
    with warehouse.run():
        add_dimension_members(
            warehouse, find_new_member_names(records, warehouse.dimensions())
        )


def add_dimension_members(warehouse: Warehouse, new_members: DataFrame) -> None:
    """Append distinct (`kind`, `member_name`) rows to the dimensions, assigning the next ids in name order."""

    def append_members(dimension: Dimension) -> None:
        members = members_with_ids.filter(F.col("kind") == dimension.kind).drop("kind")
        warehouse.append(
            dimension.table,
            members.toDF(dimension.id_column, dimension.name_column),
            shuffle=False,
        )
        warehouse.reserve_ids(dimension, last_ids[dimension.kind])

    with warehouse.run():
        members_with_ids, last_ids = assign_member_ids(
            new_members, {dim.kind: warehouse.last_id(dim) for dim in DIMENSIONS}
        )
        run_in_parallel(
            warehouse.spark,
            [
                partial(append_members, dim)
                for dim in DIMENSIONS
                if dim.kind in last_ids
            ],
        )


def store_records(
    warehouse: Warehouse, records: DataFrame, progress: ProgressCallback = log_progress
) -> StoreResult:
    """Load materialized `records` into the dimension and request tables.

    Records for an expired day go to the set-aside table instead. The requests needed to deduplicate
    them have been deleted, and their bytes may already be counted in that day's summaries.

    Records already clustered by proxy and day, as in log files, are written without a shuffle
    unless a dimension is too large to broadcast.
    """
    with_day = records.withColumn("day", day_of("ts_ms", warehouse.time_zone))
    count_rows = partial(rows_per_folder, with_day.select("numproxy", "day"))
    (counts, is_clustered), _ = run_in_parallel(
        warehouse.spark, [count_rows, partial(add_unseen_members, warehouse, records)]
    )
    progress("dimensions")
    result = StoreResult(days=warehouse.unsealed(counts))
    for proxy_day, row_count in counts.items():
        (result.added if proxy_day in result.days else result.set_aside)[
            proxy_day[0]
        ] += row_count
    if result.set_aside:
        logger.warning("set %d records of expired days aside", result.set_aside.total())
        expired_days = create_local_dataframe(
            warehouse.spark, counts.keys() - result.days, TRAFFIC.folder_ddl
        )
        expired_records = lookup(with_day, expired_days, expired_days.columns, "semi")
        warehouse.append(
            SET_ASIDE_RECORDS,
            expired_records.withColumn("reason", F.lit("day_expired")),
        )
        records = lookup(with_day, expired_days, expired_days.columns, "anti")
    id_lookups = build_id_lookups(records, warehouse.dimensions())
    preserves_clustering = is_clustered and all(
        map(fits_broadcast, id_lookups.values())
    )
    warehouse.append(
        TRAFFIC, encode(records, id_lookups), shuffle=not preserves_clustering
    )
    return result


def find_open_days(
    warehouse: Warehouse,
    proxies: Collection[int],
    updated_days: Collection[ProxyDay] = (),
) -> set[ProxyDay]:
    """Return the day partitions of `proxies` whose summaries may be incomplete.

    The range starts at each proxy's last summarised day or its first day in `updated_days`, whichever
    is earlier. If a proxy has no summaries, all of its days are open.
    """
    last_summarised_days = warehouse.last_days(SUMMARY)
    start_days = {
        numproxy: last_summarised_days.get(numproxy, date.min) for numproxy in proxies
    }
    for numproxy, day in updated_days:
        start_days[numproxy] = min(day, start_days[numproxy])
    partitions = warehouse.partitions(TRAFFIC) | warehouse.partitions(SUMMARY)
    return {
        (numproxy, day)
        for numproxy, day in partitions
        if numproxy in start_days and day >= start_days[numproxy]
    }


def summarise_days(warehouse: Warehouse, days: Collection[ProxyDay]) -> set[ProxyDay]:
    """Rebuild both summary grains for `days` from the request table, and return the rebuilt days.

    A day without requests ends up empty. Expired days are skipped because only their summaries remain.
    """
    with warehouse.run():
        unsealed_days = warehouse.unsealed(days)
        if unsealed_days:
            warehouse.replace(
                SUMMARY,
                summarise(warehouse.read(TRAFFIC, unsealed_days), warehouse.time_zone),
                unsealed_days,
            )
    return unsealed_days


def _publish(
    warehouse: Warehouse, proxies: Collection[int], progress: ProgressCallback
) -> StoreResult:
    """Move the staged rows for `proxies` into the star schema."""
    partitions = {(numproxy,) for numproxy in proxies}
    result = StoreResult()
    if warehouse.folders(STAGING, partitions):
        result = store_records(warehouse, warehouse.read(STAGING, partitions), progress)
        warehouse.drop(STAGING, partitions)
    progress("requests")
    summarise_days(warehouse, find_open_days(warehouse, proxies, result.days))
    progress("summaries")
    return result


def _append_audit_rows(
    warehouse: Warehouse,
    line_counts: Mapping[int, LineCounts],
    result: StoreResult,
    started: float,
    batch_no: int | None = None,
) -> None:
    timestamps = (int(started), int(time.time()))
    rows = []
    for numproxy, counts in line_counts.items():
        added = result.added[numproxy]
        message = AUDIT_MESSAGE.format(read=counts.read, added=added)
        logger.info("proxy %d: %s", numproxy, message)
        metrics = (
            counts.read,
            counts.blank,
            counts.rejected,
            counts.valid - added,
            added,
            result.set_aside[numproxy],
        )
        rows.append((*timestamps, message, numproxy, batch_no, *metrics))
    if rows:
        warehouse.append(
            LOAD_RUNS,
            create_local_dataframe(warehouse.spark, rows, LOAD_RUNS.ddl).coalesce(1),
            shuffle=False,
        )
