"""Schemas for the warehouse tables and the raw log archive."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and partition columns (`folder_ddl`).

    A partition column that is not in `ddl`, such as `day`, is derived on write.
    Rows within each file are sorted by `file_order` to enable data skipping on those columns.
    """

    name: str
    ddl: str
    folder_ddl: str = ""
    file_order: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return _parse_column_types(self.ddl)

    @property
    def folder_types(self) -> dict[str, str]:
        return _parse_column_types(self.folder_ddl)

    @property
    def columns(self) -> list[str]:
        return list(self.types)


@dataclass(frozen=True)
class Dimension:
    """An insert-only dimension that maps names to surrogate keys, shared by all proxies."""

    kind: str
    id_column: str
    name_column: str

    @property
    def table(self) -> Table:
        return Table(
            f"dim_{self.kind}", f"{self.id_column} bigint, {self.name_column} string"
        )


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(",") if column)


LOGIN = Dimension("login", "login_id", "login")
ADDRESS = Dimension("ip", "ip_id", "ipaddress")
STATUS = Dimension("status", "status_id", "httpstatus")
DIMENSIONS = (LOGIN, ADDRESS, STATUS)

# Placeholder login that a proxy logs for unauthenticated requests.
NO_LOGIN = "-"

# Replaces both single and double quotes in stored values.
ESCAPED_QUOTE = "&quot"

# Values of `par`, the column that identifies the grain of a summary row.
USER_GRAIN = 1
SITE_GRAIN = 2

# Message template for audit rows. Reporting tools parse this text.
AUDIT_MESSAGE = "{read} entries read, of which new {added} added"

ACCESS_LOG = Table(
    "access_log",
    "file_id bigint, line_no bigint, numproxy bigint, batch_no int, line string",
)
CLOCK_CHANGE_LOG = Table("clock_change_log", ACCESS_LOG.ddl)
STAGING = Table(
    "staged_requests",
    "ts_ms bigint, numproxy bigint, ipaddress string, login string, httpstatus string, "
    "sizeinbytes bigint, site string, http_method string, mime string",
    "numproxy bigint",
)
TRAFFIC = Table(
    "traffic",
    "ts_ms bigint, numproxy bigint, ip_id bigint, login_id bigint, status_id bigint, "
    "sizeinbytes bigint, site string, http_method string, mime string",
    "numproxy bigint, day date",
    file_order=("ts_ms",),
)
SUMMARY = Table(
    "traffic_summary",
    "ts_s bigint, numproxy bigint, par int, login_id bigint, ip_id bigint, status_id bigint, "
    "site string, sizeinbytes bigint",
    "numproxy bigint, day date",
    file_order=("par", "ts_s"),
)
# Audit columns common to all layouts. Warehouses created by this library add counter columns.
BASE_LOAD_RUNS = Table("load_runs", "datestart bigint, dateend bigint, message string")
LOAD_RUNS = Table(
    BASE_LOAD_RUNS.name,
    f"{BASE_LOAD_RUNS.ddl}, numproxy bigint, batch_no int, "
    "lines_read bigint, blank bigint, rejected bigint, skipped bigint, added bigint, set_aside bigint",
)
QUARANTINE = Table(
    "quarantine",
    "file_id bigint, line_no bigint, numproxy bigint, line string, reason string, file_path string",
)
SET_ASIDE_RECORDS = Table("set_aside", f"{STAGING.ddl}, reason string")
LOGIN_MERGES = Table("login_merges", "login_id bigint, surviving_id bigint")
STALE_DAYS = Table("stale_days", "numproxy bigint, day date, removed_rows bigint")

WAREHOUSE_TABLES = (
    *(dimension.table for dimension in DIMENSIONS),
    TRAFFIC,
    SUMMARY,
    STAGING,
    LOAD_RUNS,
)
