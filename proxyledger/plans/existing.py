"""Load logs into existing tables that use different names, so that downstream reports keep working.

The days that a load can affect are copied to a scratch warehouse, the standard load runs there, and
its changes are written back in one step.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from proxyledger.functions.clock import (
    SECOND_MS,
    UTC,
    epoch_ms_to_date_scalar,
    period_start,
    date_to_epoch_seconds_scalar,
)
from proxyledger.plans.load import (
    count_lines,
    load_parsed,
    find_open_days,
    parse_for_load,
)
from proxyledger.schemas import (
    DIMENSIONS,
    LOAD_RUNS,
    BASE_LOAD_RUNS,
    QUARANTINE,
    STAGING,
    SUMMARY,
    TRAFFIC,
    Table,
)
from proxyledger.sources.existing import Change, ExistingTables, Layout, Since
from proxyledger.sources.scratch import materialize, scratch_scope
from proxyledger.sources.tables import create_scratch_warehouse, import_tables
from proxyledger.sources.warehouse import Warehouse

LAYOUT_TABLES = (
    *(dimension.table for dimension in DIMENSIONS),
    TRAFFIC,
    SUMMARY,
    STAGING,
    BASE_LOAD_RUNS,
)


def load_existing(
    target: ExistingTables,
    layout: Layout,
    lines_df: DataFrame,
    quarantine_folder: str,
    time_zone: str = UTC,
) -> DataFrame:
    """Load `numproxy` and `line` rows into `target`, and return the audit rows with their counters.

    Missing or incompatible tables are rejected before any write. Timestamps are truncated to the layout's
    unit before records are compared with stored requests. No columns are added to the target tables, so
    rejected lines are appended to `quarantine_folder` as Parquet. Only one load at a time may write to a database.
    """
    start_time = time.time()
    target.refuse_unfit(map(layout.theirs, LAYOUT_TABLES))
    with scratch_scope() as retain:
        parsed_df = materialize(
            parse_for_load(lines_df).withColumn(
                "ts_ms", period_start("ts_ms", layout.tick_ms)
            )
        )
        proxies = set(count_lines(parsed_df))
        scratch_warehouse = _copy_open_days(target, layout, proxies, time_zone)
        open_partitions = find_open_days(scratch_warehouse, proxies)
        run_id = load_parsed(scratch_warehouse, parsed_df, started=start_time)
        refreshed_partitions = open_partitions | {
            folder.partition
            for folder in scratch_warehouse.folders(SUMMARY, run_id=run_id)
        }
        delete_filters = {
            SUMMARY: _build_since_filter(
                layout,
                SUMMARY,
                dict(sorted(refreshed_partitions, reverse=True)),
                time_zone,
            ),
            STAGING: _build_since_filter(
                layout, STAGING, dict.fromkeys(proxies), time_zone
            ),
        }
        if scratch_warehouse.folders(QUARANTINE):
            scratch_warehouse.read(QUARANTINE).write.mode("append").parquet(
                quarantine_folder
            )
        new_rows = {
            table: layout.to_theirs(table, scratch_warehouse.read_run(table, run_id))
            for table in LAYOUT_TABLES
        }
        target.apply(
            [
                Change(layout.theirs(table), df, delete_filters.get(table))
                for table, df in new_rows.items()
            ]
        )
        return retain(scratch_warehouse.read_run(LOAD_RUNS, run_id))


def _copy_open_days(
    target: ExistingTables, layout: Layout, proxies: Collection[int], time_zone: str
) -> Warehouse:
    """Copy the dimensions, and each proxy's rows from the earlier of its last summary and traffic days, to scratch."""
    scratch_warehouse = create_scratch_warehouse(target.spark, time_zone)

    def get_last_days(table: Table) -> dict[int, date]:
        """Return each proxy's last day. Also reserve the table's IDs, which may belong to deleted dimension rows."""
        time_column, unit_ms = _get_time_column_and_unit(layout, table)
        id_columns = [
            layout.column(table, dimension.id_column) for dimension in DIMENSIONS
        ]
        last_days = {}
        maxima = target.maxima(
            layout.theirs(table),
            layout.column(table, "numproxy"),
            [time_column, *id_columns],
        )
        for numproxy, max_timestamp, *max_ids in maxima:
            for dimension, max_id in zip(DIMENSIONS, max_ids, strict=True):
                scratch_warehouse.reserve_ids(dimension, max_id)
            if numproxy in proxies:
                last_days[numproxy] = epoch_ms_to_date_scalar(
                    max_timestamp * unit_ms, time_zone
                )
        return last_days

    def read_since(table: Table, start_days: Mapping[int, date | None]) -> DataFrame:
        return target.read(layout.theirs(table)).filter(
            _build_since_filter(layout, table, start_days, time_zone).sql()
        )

    with scratch_warehouse.run():
        last_traffic_days = get_last_days(TRAFFIC)
        last_summary_days = get_last_days(SUMMARY)
        start_days = {
            numproxy: (
                min(day, last_summary_days[numproxy])
                if numproxy in last_summary_days
                else None
            )
            for numproxy, day in last_traffic_days.items()
        }
        table_dfs = {
            dimension.table: target.read(layout.theirs(dimension.table))
            for dimension in DIMENSIONS
        }
        table_dfs |= {
            TRAFFIC: read_since(TRAFFIC, start_days),
            SUMMARY: read_since(SUMMARY, last_summary_days),
        }
        import_tables(
            scratch_warehouse,
            {table: layout.to_ours(table, df) for table, df in table_dfs.items()},
        )
    return scratch_warehouse


def _build_since_filter(
    layout: Layout, table: Table, start_days: Mapping[int, date | None], time_zone: str
) -> Since:
    time_column, unit_ms = _get_time_column_and_unit(layout, table)
    units_per_second = SECOND_MS // unit_ms
    start_times = {
        numproxy: day
        and date_to_epoch_seconds_scalar(day, time_zone) * units_per_second
        for numproxy, day in start_days.items()
    }
    return Since(layout.column(table, "numproxy"), time_column, start_times)


def _get_time_column_and_unit(layout: Layout, table: Table) -> tuple[str, int]:
    """Return the table's time column in the layout and its unit in milliseconds."""
    name, unit_ms = (
        ("ts_s", SECOND_MS) if table == SUMMARY else ("ts_ms", layout.tick_ms)
    )
    return layout.column(table, name), unit_ms
