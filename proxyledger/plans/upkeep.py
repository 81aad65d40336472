"""Repair and maintenance jobs. Each rewrites only the affected (proxy, day) partitions, in a single run."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.clock import day_of
from proxyledger.functions.text import unicode_lower
from proxyledger.operators.dimensions import Members, encode, build_id_lookups
from proxyledger.operators.joins import lookup
from proxyledger.operators.resume import REQUEST_KEY_COLUMNS, get_high_water_marks
from proxyledger.operators.summaries import daily_totals, summarise
from proxyledger.plans.load import find_open_days, store_records, summarise_days
from proxyledger.schemas import (
    DIMENSIONS,
    LOGIN,
    LOGIN_MERGES,
    STAGING,
    STALE_DAYS,
    SUMMARY,
    TRAFFIC,
    Table,
)
from proxyledger.session import run_in_parallel
from proxyledger.sources.scratch import materialize, scratch_scope
from proxyledger.sources.warehouse import ProxyDay, Warehouse

RETENTION_DAYS = 14


def refresh_open_days(warehouse: Warehouse) -> set[ProxyDay]:
    """Rebuild each proxy's summaries from its last summarised day onward, and return the rebuilt days."""
    with warehouse.run():
        proxies = warehouse.last_days(TRAFFIC) | warehouse.last_days(SUMMARY)
        return summarise_days(warehouse, find_open_days(warehouse, proxies))


def rebuild_broken_days(warehouse: Warehouse) -> set[ProxyDay]:
    """Rebuild and return the days where either summary grain's byte total does not match the request table."""
    with warehouse.run():
        totals = daily_totals(
            warehouse.read(TRAFFIC), warehouse.read(SUMMARY), warehouse.time_zone
        )
        mismatched = totals.filter(
            "requests > 0 AND NOT (par1_bytes <=> request_bytes AND par2_bytes <=> request_bytes)"
        )
        return summarise_days(
            warehouse,
            {tuple(row) for row in mismatched.select("numproxy", "day").collect()},
        )


def expire_requests(
    warehouse: Warehouse, retention_days: int = RETENTION_DAYS
) -> set[ProxyDay]:
    """Keep only the latest `retention_days` days of requests, and return the expired days.

    Expired days are re-aggregated first, because only their summaries are retained. Loads add nothing
    to an expired day; requests imported into it later are added to its summaries.
    """
    if retention_days < 1:
        raise ValueError("at least the latest day must be kept")
    with warehouse.run():
        partitions = warehouse.partitions(TRAFFIC)
        latest_day = max((day for _, day in partitions), default=None)
        expired_days = {
            (numproxy, day)
            for numproxy, day in partitions
            if latest_day - day >= timedelta(retention_days)
        }
        if expired_days:
            summaries = summarise(
                warehouse.read(TRAFFIC, expired_days), warehouse.time_zone
            )
            warehouse.replace(SUMMARY, summaries, warehouse.unsealed(expired_days))
            warehouse.drop(TRAFFIC, expired_days)
            warehouse.seal(expired_days)
    return expired_days


def backfill_records(warehouse: Warehouse, records: DataFrame) -> str:
    """Deduplicate and insert missing records below their proxy's high-water mark, and return the run id.

    Records for an expired day cannot be checked against stored requests, so they go to the `set_aside` table.
    """
    with scratch_scope(), warehouse.run() as run_id:
        high_water_marks = materialize(
            get_high_water_marks(
                warehouse.read(TRAFFIC, warehouse.last_days(TRAFFIC).items())
            )
        )
        with_marks = lookup(
            records.select(STAGING.columns), high_water_marks, ["numproxy"], "inner"
        )
        late_records = materialize(
            with_marks.filter(F.col("ts_ms") < F.col("mark_ms"))
            .select(STAGING.columns)
            .distinct()
        )
        existing_keys = (
            warehouse.read(TRAFFIC, warehouse.proxy_days(late_records))
            .select(*REQUEST_KEY_COLUMNS)
            .distinct()
        )
        missing_records = materialize(
            lookup(late_records, existing_keys, REQUEST_KEY_COLUMNS, "anti")
        )
        summarise_days(warehouse, store_records(warehouse, missing_records).days)
    return run_id


def fill_missing_ids(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Backfill each null id where the matching log `records` agree on one name that exists in the dimension.

    Returns the current state of the requests that had a null id, with a `filled_ids` count.
    """
    with warehouse.run():
        incomplete = materialize(warehouse.read(TRAFFIC).filter(_count_null_ids() > 0))
        resolved_ids = materialize(
            _resolve_ids_from_logs(incomplete, records, warehouse.dimensions())
        )
        repaired = _backfill_ids(incomplete, resolved_ids)
        affected_days = warehouse.proxy_days(repaired.filter(F.col("filled_ids") > 0))
        if affected_days:
            warehouse.replace(
                TRAFFIC,
                _backfill_ids(warehouse.read(TRAFFIC, affected_days), resolved_ids),
                affected_days,
            )
    return repaired


def drop_repeated_requests(warehouse: Warehouse) -> DataFrame:
    """Remove exact duplicate requests, and return the distinct rows with their original count in `copies`.

    Affected days are recorded in `stale_days`. Their summaries still include the duplicates until
    `rebuild_broken_days` runs.
    """
    with warehouse.run() as run_id:
        deduplicated = materialize(
            warehouse.read(TRAFFIC)
            .groupBy(TRAFFIC.columns)
            .agg(F.count("*").alias("copies"))
        )
        with_day = deduplicated.withColumn("day", day_of("ts_ms", warehouse.time_zone))
        duplicates_by_day = with_day.filter(F.col("copies") > 1).groupBy(
            "numproxy", "day"
        )
        warehouse.append(
            STALE_DAYS,
            duplicates_by_day.agg(F.sum(F.col("copies") - 1).alias("removed_rows")),
        )
        stale_days = warehouse.read_run(STALE_DAYS, run_id).select("numproxy", "day")
        affected_days = {tuple(row) for row in stale_days.collect()}
        if affected_days:
            warehouse.replace(
                TRAFFIC,
                lookup(with_day, stale_days, ["numproxy", "day"], "semi"),
                affected_days,
            )
    return deduplicated


def merge_logins(warehouse: Warehouse) -> DataFrame:
    """Merge logins that match when lowercased into the one with the smallest id, and update foreign keys.

    Returns the mapping from each removed `login_id` to its `surviving_id`, also stored in `login_merges`.
    """

    def remap_ids(table: Table) -> None:
        if affected_days := find_days_with_logins(warehouse, table, id_mapping):
            joined = lookup(
                warehouse.read(table, affected_days), id_mapping, ["login_id"]
            )
            warehouse.replace(
                table,
                joined.withColumn("login_id", F.coalesce("surviving_id", "login_id")),
                affected_days,
            )

    with warehouse.run() as run_id:
        logins = warehouse.read(LOGIN.table).withColumn(
            "folded", unicode_lower("login")
        )
        with_surviving_id = lookup(
            logins,
            logins.groupBy("folded").agg(F.min("login_id").alias("surviving_id")),
            ["folded"],
        )
        warehouse.append(
            LOGIN_MERGES,
            with_surviving_id.filter(F.col("login_id") != F.col("surviving_id")),
        )
        id_mapping = warehouse.read_run(LOGIN_MERGES, run_id)
        drop_merged_logins = partial(
            warehouse.replace, LOGIN.table, logins.join(id_mapping, "login_id", "anti")
        )
        run_in_parallel(
            warehouse.spark,
            [
                drop_merged_logins,
                partial(remap_ids, TRAFFIC),
                partial(remap_ids, SUMMARY),
            ],
        )
    return id_mapping


def find_days_with_logins(
    warehouse: Warehouse, table: Table, logins: DataFrame
) -> set[ProxyDay]:
    """Return the day partitions of `table` that reference any `login_id` in `logins`."""
    login_days = warehouse.scan(table).select("numproxy", "day", "login_id").distinct()
    return {
        tuple(row)
        for row in login_days.join(logins, "login_id")
        .select("numproxy", "day")
        .distinct()
        .collect()
    }


def _count_null_ids() -> Column:
    return reduce(
        add, (F.isnull(dimension.id_column).cast("int") for dimension in DIMENSIONS)
    )


def _resolve_ids_from_logs(
    requests: DataFrame, records: DataFrame, members: Members
) -> DataFrame:
    """Return a `found` struct per request key, with the id of each name that all matching log records agree on."""
    name_columns = [dimension.name_column for dimension in members]
    request_keys = requests.select(*REQUEST_KEY_COLUMNS).distinct()
    unambiguous_names = materialize(
        lookup(
            records.select(*REQUEST_KEY_COLUMNS, *name_columns),
            request_keys,
            REQUEST_KEY_COLUMNS,
            "inner",
        )
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            *(
                F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
                for name in name_columns
            )
        )
    )
    id_struct = F.struct(*(dimension.id_column for dimension in members)).alias("found")
    return encode(
        unambiguous_names, build_id_lookups(unambiguous_names, members)
    ).select(*REQUEST_KEY_COLUMNS, id_struct)


def _backfill_ids(requests: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    id_exprs = {
        dim.id_column: F.coalesce(dim.id_column, F.col("found")[dim.id_column])
        for dim in DIMENSIONS
    }
    repaired = lookup(requests, resolved_ids, REQUEST_KEY_COLUMNS).withColumns(
        {"null_before": _count_null_ids(), **id_exprs}
    )
    return repaired.select(
        *TRAFFIC.columns, (F.col("null_before") - _count_null_ids()).alias("filled_ids")
    )
