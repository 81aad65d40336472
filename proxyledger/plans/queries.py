"""Entry points that run the load, maintenance and transfer jobs against a data directory.

Each function runs its job on a scratch copy of the tables, or on an empty scratch warehouse, and
returns the result. The data directory itself is never modified.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import union_all
from proxyledger.functions.clock import DAY_MS, HOUR_MS, period_start
from proxyledger.operators.dimensions import (
    decode,
    encode,
    build_id_lookups,
    stack_members,
)
from proxyledger.operators.parsing import (
    classify_lines,
    is_valid,
    parse_records,
    get_rejected_lines,
)
from proxyledger.operators.resume import find_resume_points
from proxyledger.operators.summaries import (
    daily_totals,
    aggregate_site_grain,
    aggregate_user_grain,
)
from proxyledger.plans import compaction, erasure, load, previews, upkeep
from proxyledger.schemas import (
    CLOCK_CHANGE_LOG,
    DIMENSIONS,
    LOAD_RUNS,
    LOGIN,
    QUARANTINE,
    STAGING,
    SUMMARY,
    TRAFFIC,
    USER_GRAIN,
)
from proxyledger.session import run_in_parallel
from proxyledger.sources.log_files import (
    read_log_folder,
    restore_deliveries,
    restore_log_files,
    restore_named_files,
)
from proxyledger.sources.scratch import materialize, create_scratch_folder
from proxyledger.sources.tables import Tables, create_scratch_warehouse
from proxyledger.sources.warehouse import Warehouse

DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
LOAD_INTERVAL_MS = 8 * HOUR_MS
CLOCK_CHANGE_ZONE = "Australia/Adelaide"


class SimulatedInterruption(Exception):
    """Raised between two write steps of a load to test failure recovery."""


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid log line into a typed record with its file id and line number."""
    return parse_records(Tables(spark, data_dir).access_log).select(
        "file_id", "line_no", *STAGING.columns
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines with their rejection reasons, and return them."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.run():
        warehouse.append(
            QUARANTINE,
            get_rejected_lines(classify_lines(Tables(spark, data_dir).access_log)),
        )
    return warehouse.read(QUARANTINE).drop("file_path")


def trace_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log files in one run, and return each rejected line with its source file and line number."""
    log_dir = restore_named_files(Tables(spark, data_dir).access_log)
    warehouse = create_scratch_warehouse(spark)
    load.load_lines(warehouse, read_log_folder(spark, log_dir.path))
    return warehouse.read(QUARANTINE).select(
        "numproxy",
        F.substring_index("file_path", "/", -1).alias("file_name"),
        F.col("line_no").alias("file_line"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
        "reason",
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting points of each proxy's next load and next summary refresh."""
    tables = Tables(spark, data_dir)
    last_summarised_days = tables.last_summarised_days()
    pending_requests = tables.read_from(TRAFFIC, last_summarised_days)
    return find_resume_points(
        tables.latest_requests(),
        pending_requests,
        last_summarised_days,
        tables.time_zone,
    )


def preview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: report what loading all log files would read, reject, skip and add for each proxy."""
    tables = Tables(spark, data_dir)
    return previews.load_outcome(
        tables.access_log, tables.latest_requests(), tables.dimensions()
    )


def preview_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: report the late requests that sequential batch loads would drop and that need a backfill."""
    tables = Tables(spark, data_dir)
    return previews.find_dropped_late_requests(tables.access_log, tables)


def preview_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: report the days a summary refresh would rebuild, and how many rows it would discard and read."""
    return previews.preview_refresh(Tables(spark, data_dir))


def stage_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging partition of each proxy in the log with its new records, and return the staging table."""
    tables = Tables(spark, data_dir)
    copy_tables = partial(tables.copy_beside_requests, [STAGING, *DIMENSION_TABLES])
    warehouse, parsed = run_in_parallel(
        spark,
        [copy_tables, partial(materialize, load.parse_for_load(tables.access_log))],
    )
    load.stage_records(warehouse, parsed.filter(is_valid()), load.count_lines(parsed))
    return warehouse.read(STAGING)


def extend_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to new dimension members in staging, and return every member with its id before and after."""
    tables = Tables(spark, data_dir)
    warehouse = tables.working_copy(DIMENSION_TABLES)
    load.add_unseen_members(warehouse, tables.staging)
    existing_members = stack_members(tables.dimensions()).withColumnRenamed(
        "member_id", "stored_id"
    )
    return (
        union_all([existing_members, stack_members(warehouse.dimensions())])
        .groupBy(F.col("kind").alias("dimension"), "member_name")
        .agg(
            F.min("stored_id").isNull().alias("is_new"),
            F.min("stored_id").alias("stored_id"),
            F.min("member_id").alias("member_id"),
        )
    )


def encode_staged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode staged records as request table rows using the existing dimensions."""
    tables = Tables(spark, data_dir)
    return encode(
        tables.staging, build_id_lookups(tables.staging, tables.dimensions())
    ).select(TRAFFIC.columns)


def hourly_user_site_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the per-user summary from all stored requests."""
    return aggregate_user_grain(Tables(spark, data_dir).traffic)


def site_second_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the all-users summary from all stored requests."""
    return aggregate_site_grain(Tables(spark, data_dir).traffic)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the log files, and return the bytes transferred per user, site and hour."""
    log_dir = restore_log_files(Tables(spark, data_dir).access_log)
    warehouse = create_scratch_warehouse(spark)
    load.load_lines(warehouse, read_log_folder(spark, log_dir.path))
    user_summary = decode(
        warehouse.read(SUMMARY).filter(F.col("par") == USER_GRAIN),
        warehouse.dimensions(),
    )
    return user_summary.select(
        "numproxy", "ts_s", "login", "ipaddress", "httpstatus", "site", "sizeinbytes"
    )


def local_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logs spanning two DST transitions into a warehouse in their time zone, and return daily summary totals."""
    warehouse = create_scratch_warehouse(spark, CLOCK_CHANGE_ZONE)
    load.load_lines(warehouse, Tables(spark, data_dir).read(CLOCK_CHANGE_LOG))
    return (
        warehouse.scan(SUMMARY)
        .groupBy("numproxy", F.col("day").alias("local_day"), "par")
        .agg(
            F.count("*").alias("summary_rows"),
            F.sum("sizeinbytes").alias("total_bytes"),
        )
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all log files into the warehouse, and return the newly added requests."""
    tables = Tables(spark, data_dir)
    warehouse, log_dir = run_in_parallel(
        spark, [tables.working_copy, partial(restore_log_files, tables.access_log)]
    )
    return _read_added_records(
        warehouse, load.load_lines(warehouse, read_log_folder(spark, log_dir.path))
    )


def load_one_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default proxy's log, and return totals for every proxy. Other proxies' totals must not change."""
    tables = Tables(spark, data_dir)
    proxy_lines = tables.access_log.filter(F.col("numproxy") == load.DEFAULT_PROXY)
    working_copy, log_dir = run_in_parallel(
        spark,
        [tables.working_copy, partial(restore_log_files, proxy_lines, folders=())],
    )
    load.load_log(spark, log_dir.path, working_copy.root.path)
    warehouse = Warehouse(spark, working_copy.root.path)
    totals = daily_totals(warehouse.read(TRAFFIC), warehouse.read(SUMMARY))
    staged = warehouse.read(STAGING).select("numproxy", F.lit(1).alias("staged_rows"))
    metrics = ["requests", "request_bytes", "par1_bytes", "par2_bytes", "staged_rows"]
    return (
        union_all([totals, staged])
        .groupBy("numproxy")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0)
    )


def scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per batch, each relying only on the stored tables for state, and return their audit rows."""
    tables = Tables(spark, data_dir)
    warehouse, batches = run_in_parallel(
        spark, [tables.working_copy, partial(restore_deliveries, tables.access_log)]
    )
    existing_folders = set(warehouse.folders(LOAD_RUNS))
    for batch_no, log_dir in batches.items():
        load.load_lines(
            warehouse, read_log_folder(spark, log_dir.path), batch_no=batch_no
        )
    audit = warehouse.scan(
        LOAD_RUNS, set(warehouse.folders(LOAD_RUNS)) - existing_folders
    )
    return audit.select(
        "batch_no",
        "numproxy",
        "lines_read",
        "blank",
        "rejected",
        "skipped",
        "added",
        "message",
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after a load writes its requests, retry the load, and return daily totals."""

    def fail_after_requests(step: str) -> None:
        if step == "requests":
            raise SimulatedInterruption

    tables = Tables(spark, data_dir)
    warehouse, log_dir = run_in_parallel(
        spark, [tables.working_copy, partial(restore_log_files, tables.access_log)]
    )
    with suppress(SimulatedInterruption):
        load.load_lines(
            warehouse,
            read_log_folder(spark, log_dir.path),
            progress=fail_after_requests,
        )
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    load.load_lines(reopened_warehouse, read_log_folder(spark, log_dir.path))
    return _read_daily_totals(reopened_warehouse)


def publish_staged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged records, and return the full summary table with ids decoded to names."""
    warehouse = Tables(spark, data_dir).working_copy()
    load.publish_staging(warehouse)
    summary = decode(warehouse.read(SUMMARY), warehouse.dimensions())
    return summary.select(
        "ts_s",
        "numproxy",
        "par",
        "login",
        "ipaddress",
        "httpstatus",
        "site",
        "sizeinbytes",
    )


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild summaries from each proxy's last summarised day onward, and return the summary table."""
    warehouse = Tables(spark, data_dir).copy_beside_requests([SUMMARY])
    upkeep.refresh_open_days(warehouse)
    return warehouse.read(SUMMARY)


def repair_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild days with missing, undercounted or duplicated summary rows, and return the summary table."""
    warehouse = Tables(spark, data_dir).copy_beside_requests([SUMMARY])
    upkeep.rebuild_broken_days(warehouse)
    return warehouse.read(SUMMARY)


def repair_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null ids in stored requests from the logs, and return the requests that had a null id."""
    tables = Tables(spark, data_dir)
    return upkeep.fill_missing_ids(
        tables.working_copy([TRAFFIC, *DIMENSION_TABLES]),
        parse_records(tables.access_log),
    )


def remove_repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request table, and return each request with the number of times it was stored."""
    return upkeep.drop_repeated_requests(
        Tables(spark, data_dir).working_copy([TRAFFIC])
    )


def merge_login_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge logins that match case-insensitively, and return each surviving login with its reference counts."""
    warehouse = Tables(spark, data_dir).working_copy([LOGIN.table, TRAFFIC, SUMMARY])
    id_mapping = upkeep.merge_logins(warehouse)
    sources = {
        "merged_ids": id_mapping.select(F.col("surviving_id").alias("login_id")),
        "requests": warehouse.read(TRAFFIC),
        "summary_rows": warehouse.read(SUMMARY),
    }
    references = union_all(
        df.select("login_id", F.lit(1).alias(name)) for name, df in sources.items()
    )
    counts = references.groupBy("login_id").agg(
        *(F.count(name).alias(name) for name in sources)
    )
    return warehouse.read(LOGIN.table).join(counts, "login_id", "left").fillna(0)


def expire_old_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire requests older than the retention period, and return the remaining daily totals."""
    warehouse = Tables(spark, data_dir).working_copy([TRAFFIC, SUMMARY])
    upkeep.expire_requests(warehouse)
    return _read_daily_totals(warehouse)


def erase_departed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who have been inactive for two weeks, and return metrics on the remaining data per login id."""
    warehouse = Tables(spark, data_dir).working_copy(
        [LOGIN.table, TRAFFIC, SUMMARY, STAGING]
    )
    erasure.erase_inactive_logins(warehouse)
    traffic = warehouse.read(TRAFFIC)
    summary = warehouse.read(SUMMARY)
    sources = [
        warehouse.read(LOGIN.table),
        traffic.select("login_id", F.col("sizeinbytes").alias("request_bytes")),
        summary.select("login_id", F.col("sizeinbytes").alias("summary_bytes")),
        union_all([traffic, summary]).select("login_id", "ip_id").distinct(),
        traffic.select("login_id", "site").distinct(),
    ]
    aggregates = {
        "login": F.max("login"),
        "requests": F.count("request_bytes"),
        "request_bytes": F.zeroifnull(F.sum("request_bytes")),
        "summary_rows": F.count("summary_bytes"),
        "summary_bytes": F.zeroifnull(F.sum("summary_bytes")),
        "addresses": F.count("ip_id"),
        "sites": F.count("site"),
    }
    return (
        union_all(sources)
        .groupBy("login_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def compact_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three loads a day, compact the request table, and return row and file counts per partition."""
    traffic = Tables(spark, data_dir).traffic
    warehouse = create_scratch_warehouse(spark)
    time_of_day = F.col("ts_ms") - period_start("ts_ms", DAY_MS)
    for start_ms in range(0, DAY_MS, LOAD_INTERVAL_MS):
        with warehouse.run():
            warehouse.append(
                TRAFFIC,
                traffic.filter(
                    time_of_day.between(start_ms, start_ms + LOAD_INTERVAL_MS - 1)
                ),
            )
    compaction.compact(warehouse)
    return (
        warehouse.scan(TRAFFIC)
        .withColumn("file", F.input_file_name())
        .groupBy("numproxy", F.col("day").alias("utc_day"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("sizeinbytes").alias("total_bytes"),
            F.max("ts_ms").alias("last_ms"),
            F.count_distinct("file").alias("data_files"),
        )
    )


def _read_added_records(warehouse: Warehouse, run_id: str) -> DataFrame:
    return decode(warehouse.read_run(TRAFFIC, run_id), warehouse.dimensions()).select(
        STAGING.columns
    )


def _read_daily_totals(warehouse: Warehouse) -> DataFrame:
    return (
        daily_totals(warehouse.read(TRAFFIC), warehouse.read(SUMMARY))
        .withColumnRenamed("day", "utc_day")
        .fillna(0)
    )
