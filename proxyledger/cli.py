"""Command-line interface: `python -m proxyledger <command>`."""

from __future__ import annotations

import argparse
import json
import logging
import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from proxyledger.catalog import QUERIES
from proxyledger.operators.parsing import parse_records
from proxyledger.plans import (
    compaction,
    erasure,
    existing,
    load,
    merging,
    transfer,
    upkeep,
)
from proxyledger.schemas import LOAD_RUNS, QUARANTINE, TRAFFIC, WAREHOUSE_TABLES
from proxyledger.session import build_session
from proxyledger.sources.database import DIALECTS, EMBEDDED, Database, DatabaseOptions
from proxyledger.sources.existing import DatabaseTables, Layout
from proxyledger.sources.filesystem import Location
from proxyledger.sources.log_files import read_log_folder
from proxyledger.sources.warehouse import Warehouse
from proxyledger.streaming.alerts import ChallengeAnswers, ErrorWindows
from proxyledger.streaming.follower import list_processed_spool_paths
from proxyledger.streaming.loading import DistinctRecords, ProxyLag, WarehouseLoader
from proxyledger.streaming.usage import ClientSessions, HourlyUsage, QuotaBlocklist

PASSWORD_VARIABLE = "PROXYLEDGER_DB_PASSWORD"

LIVE_TABLES = {
    follower_cls.output.name: follower_cls
    for follower_cls in (
        WarehouseLoader,
        DistinctRecords,
        ProxyLag,
        HourlyUsage,
        ClientSessions,
        QuotaBlocklist,
        ErrorWindows,
        ChallengeAnswers,
    )
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    # Set the level on this package's logger only: at debug level, Py4J would log every call, including passwords.
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("proxyledger").setLevel(options.log_level.upper())
    try:
        options.command(build_session(options.master), options)
    except (ValueError, FileNotFoundError, ConnectionError) as exc:
        parser.error(str(exc))
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one proxy's log files."""
    load.load_log(
        spark, options.log, options.warehouse, options.proxy, options.time_zone
    ).show(truncate=False)


def _run_load_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load log files from multiple proxies in one run."""
    lines = read_log_folder(spark, options.logs)
    warehouse = Warehouse(spark, options.warehouse, options.time_zone)
    warehouse.read_run(LOAD_RUNS, load.load_lines(warehouse, lines)).show(
        truncate=False
    )


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a warehouse or live table from new files in an inbox directory."""
    follower = LIVE_TABLES[options.table](spark, options.inbox, options.location)
    follower.poll()
    while options.every:
        time.sleep(options.every)
        follower.poll()


def _run_maintenance(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a repair or maintenance job."""
    warehouse = _open_warehouse_from_options(spark, options)
    match options.job:
        case "publish-staging":
            load.publish_staging(warehouse)
        case "refresh-summaries":
            upkeep.refresh_open_days(warehouse)
        case "repair-summaries":
            upkeep.rebuild_broken_days(warehouse)
        case "remove-repeats":
            upkeep.drop_repeated_requests(warehouse)
        case "merge-logins":
            upkeep.merge_logins(warehouse)
        case "expire":
            upkeep.expire_requests(warehouse, options.retention_days)
        case "compact":
            for table in (*WAREHOUSE_TABLES, QUARANTINE):
                compaction.compact(warehouse, table)


def _run_recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill skipped records or missing IDs from retained log files."""
    job = (
        upkeep.backfill_records
        if options.what == "late-records"
        else upkeep.fill_missing_ids
    )
    job(
        _open_warehouse_from_options(spark, options),
        parse_records(read_log_folder(spark, options.logs)),
    )


def _print_retired_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the paths a warehouse or live table no longer uses, so they can be deleted to reclaim storage."""
    warehouse = _open_warehouse_from_options(spark, options)
    for path in warehouse.retired_paths() + list_processed_spool_paths(warehouse):
        print(path)


def _run_mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the warehouse to a SQL database."""
    transfer.mirror_to_database(
        _open_warehouse_from_options(spark, options), _open_database(spark, options)
    )


def _run_import_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a SQL database's star schema into a new warehouse."""
    warehouse = Warehouse(spark, options.warehouse, options.time_zone)
    transfer.import_from_database(
        _open_database(spark, options), warehouse, _load_layout(spark, options)
    )


def _run_load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load log files from multiple proxies into the existing tables of a SQL database."""
    target = DatabaseTables(_open_database(spark, options))
    lines = read_log_folder(spark, options.logs)
    layout = _load_layout(spark, options)
    time_zone = options.time_zone or "UTC"
    existing.load_existing(target, layout, lines, options.quarantine, time_zone).show(
        truncate=False
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a branch warehouse into this one and print its remapped proxy IDs."""
    branch = _open_warehouse(spark, options.branch)
    for old_id, new_id in merging.merge_branch(
        _open_warehouse_from_options(spark, options), branch
    ).items():
        print(f"proxy {old_id} of the branch is now proxy {new_id}")


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase inactive users and print the obsolete paths that must be deleted to complete the erasure."""
    for path in erasure.erase_inactive_logins(
        _open_warehouse_from_options(spark, options), options.idle_days
    ):
        print(path)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the stored requests as CSV files."""
    warehouse = _open_warehouse_from_options(spark, options)
    transfer.write_request_details(
        warehouse.read(TRAFFIC), warehouse.dimensions(), options.output
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a warehouse or a snapshot."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _open_warehouse_from_options(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    return _open_warehouse(spark, options.warehouse)


def _open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse(spark, location)
    if not warehouse.version:
        raise FileNotFoundError(f"no warehouse at {location}")
    return warehouse


def _load_layout(spark: SparkSession, options: argparse.Namespace) -> Layout:
    return (
        Layout(**json.loads(Location(spark, options.layout).read_text()))
        if options.layout
        else Layout()
    )


def _open_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    db_options = {
        name.removeprefix("db_"): value
        for name, value in vars(options).items()
        if name.startswith("db_")
    }
    return Database(
        spark,
        DatabaseOptions(password=os.environ.get(PASSWORD_VARIABLE, ""), **db_options),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="proxyledger", description="A warehouse of web-proxy access logs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--log-level", default="info", choices=["debug", "info", "warning", "error"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(option, required=True, metavar="PATH")
        return subparser

    load_parser = add_command("load", _load, "--warehouse")
    load_parser.add_argument(
        "--log",
        required=True,
        nargs="+",
        metavar="PATH",
        help="files, folders or patterns",
    )
    load_parser.add_argument("--proxy", type=int, default=load.DEFAULT_PROXY)
    load_folder_parser = add_command(
        "load-folder", _run_load_folder, "--warehouse", "--logs"
    )

    follow_parser = add_command("follow", _run_follow, "--inbox", "--location")
    follow_parser.add_argument("--table", choices=LIVE_TABLES, default=TRAFFIC.name)
    follow_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep polling instead of stopping when done",
    )

    jobs = [
        "publish-staging",
        "refresh-summaries",
        "repair-summaries",
        "remove-repeats",
        "merge-logins",
    ]
    maintenance_parser = add_command("upkeep", _run_maintenance, "--warehouse")
    maintenance_parser.add_argument("job", choices=[*jobs, "expire", "compact"])
    maintenance_parser.add_argument(
        "--retention-days", type=int, default=upkeep.RETENTION_DAYS
    )
    add_command("recover", _run_recover, "--warehouse", "--logs").add_argument(
        "what", choices=["late-records", "missing-ids"]
    )
    add_command("retired", _print_retired_paths, "--warehouse")
    add_command("merge", _run_merge, "--warehouse", "--branch")
    add_command("erase-departed", _run_erase, "--warehouse").add_argument(
        "--idle-days", type=int, default=erasure.IDLE_DAYS
    )

    mirror_parser = add_command("mirror", _run_mirror, "--warehouse")
    import_db_parser = add_command(
        "import-database", _run_import_database, "--warehouse"
    )
    load_db_parser = add_command(
        "load-database", _run_load_database, "--logs", "--quarantine"
    )
    add_command("export", _run_export, "--warehouse", "--output")

    query_parser = add_command("query", _run_query, "--data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of {', '.join(QUERIES)}"
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result as Parquet instead of showing its first rows",
    )

    for subparser in (
        load_parser,
        load_folder_parser,
        import_db_parser,
        load_db_parser,
    ):
        subparser.add_argument(
            "--time-zone",
            help="the zone of the summaries' days and hours; UTC by default",
        )
    for subparser in (import_db_parser, load_db_parser):
        subparser.add_argument(
            "--layout",
            metavar="PATH",
            help="a JSON file with the database's names and time unit",
        )
    for subparser in (mirror_parser, import_db_parser, load_db_parser):
        _add_database_options(subparser)
    return parser


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    defaults = DatabaseOptions()
    group = parser.add_argument_group(
        "database", f"The password is read from ${PASSWORD_VARIABLE}."
    )
    group.add_argument(
        "--db-kind", choices=sorted(DIALECTS.keys() - {EMBEDDED}), default=defaults.kind
    )
    group.add_argument("--db-user", default=defaults.user)
    group.add_argument("--db-host", default=defaults.host)
    group.add_argument("--db-name", default=defaults.name)
    group.add_argument("--db-batch-size", type=int, default=defaults.batch_size)
    group.add_argument("--db-connections", type=int, default=defaults.connections)
