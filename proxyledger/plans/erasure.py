"""Erase inactive users' personal data from the stored traffic while preserving all byte totals."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.urls import site_key
from proxyledger.operators.dimensions import is_signed_in
from proxyledger.operators.joins import lookup
from proxyledger.plans.upkeep import find_days_with_logins
from proxyledger.schemas import LOGIN, STAGING, SUMMARY, TRAFFIC, Table
from proxyledger.session import run_in_parallel
from proxyledger.sources.scratch import materialize, scratch_scope
from proxyledger.sources.warehouse import Warehouse

IDLE_DAYS = 14


def find_inactive_logins(warehouse: Warehouse, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Return login dimension rows whose name is not in staging and has no requests in the last `idle_days` of data."""
    partitions = warehouse.partitions(TRAFFIC)
    latest_day = max((day for _, day in partitions), default=None)
    recent_df = warehouse.read(
        TRAFFIC,
        {
            partition
            for partition in partitions
            if latest_day - partition[1] < timedelta(idle_days)
        },
    )
    logins_df = warehouse.read(LOGIN.table).filter(is_signed_in())
    active_df = logins_df.join(
        recent_df.select("login_id").distinct(), "login_id", "semi"
    ).select("login")
    return logins_df.join(
        active_df.union(warehouse.read(STAGING).select("login")).distinct(),
        "login",
        "anti",
    )


def erase_inactive_logins(
    warehouse: Warehouse, idle_days: int = IDLE_DAYS
) -> list[str]:
    """Delete inactive logins, and redact the login, address and URL details in their requests and summaries.

    The replaced files still contain those values. Those written by this warehouse instance are
    deleted. The paths of the others are returned, and the erasure is complete once they are deleted.
    Quarantined lines and records that were set aside are not searched.
    """
    if idle_days < 1:
        raise ValueError("a user must have been idle for at least a day")

    def redact_table(table: Table) -> None:
        if affected_partitions := find_days_with_logins(warehouse, table, inactive_df):
            is_retained = F.col("departed").isNull()
            redacted_columns = {
                name: F.when(is_retained, F.col(name)) for name in ("login_id", "ip_id")
            }
            if table == TRAFFIC:
                redacted_columns["site"] = F.when(is_retained, F.col("site")).otherwise(
                    site_key("site")
                )
            flagged_df = lookup(
                warehouse.read(table, affected_partitions), inactive_df, ["login_id"]
            )
            warehouse.replace(
                table, flagged_df.withColumns(redacted_columns), affected_partitions
            )

    with scratch_scope(), warehouse.run():
        inactive_df = materialize(
            find_inactive_logins(warehouse, idle_days).select(
                "login_id", F.lit(True).alias("departed")
            )
        )
        if not inactive_df.isEmpty():
            remaining_df = warehouse.read(LOGIN.table).join(
                inactive_df, "login_id", "anti"
            )
            delete_logins = partial(warehouse.replace, LOGIN.table, remaining_df)
            run_in_parallel(
                warehouse.spark,
                [
                    delete_logins,
                    partial(redact_table, TRAFFIC),
                    partial(redact_table, SUMMARY),
                ],
            )
    warehouse.remove_own_retired()
    return warehouse.retired_paths()
