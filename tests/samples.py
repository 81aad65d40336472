"""Test data builders. All names, addresses and log lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from proxyledger.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from proxyledger.schemas import (
    ACCESS_LOG,
    ADDRESS,
    CLOCK_CHANGE_LOG,
    LOAD_RUNS,
    LOGIN,
    STAGING,
    STATUS,
    SUMMARY,
    TRAFFIC,
    WAREHOUSE_TABLES,
    Table,
)

# 2024-10-27 00:00 UTC, the Sunday on which daylight saving time ended in Europe.
MIDNIGHT_MS = 1_729_987_200_000
# 2024-04-06 16:30 UTC, when daylight saving time ended in Adelaide.
CLOCK_CHANGE_MS = 1_712_421_000_000

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

LOGINS = [
    "-",
    "ann",
    "ann",
    "Ann",
    "bob",
    "ÉVA",
    "éva",
    "OFFICE\\cy",
    "o&quotneil",
    "\U0001d4b6l",
    "ｚl",
    "-",
]
LOGINS += [f"user{number}" for number in range(8)]
ADDRESSES = [
    "192.0.2.1",
    "192.0.2.1",
    "192.0.2.255",
    "192.0.2.256",
    "192.0.02.3",
    "2001:DB8::7",
]
ADDRESSES += [
    "2001:0db8:0:00a0:1:2:3:4",
    "::",
    "::1",
    "1::",
    "1:2:3:4:5:6:7::",
    "1::3:4:5:6:7:8",
]
ADDRESSES += ["1:2:3:4::5:6:7:8", "1::2::3", "::ffff:1.2.3.4", "ann"]
STATUSES = [
    "TCP_MISS/200",
    "TCP_MISS/200",
    "TCP_HIT/200",
    "TCP_DENIED/407",
    "TCP_DENIED/403",
    "TCP_MISS/503",
]
STATUSES += [
    "NONE/000",
    "TCP_REFRESH_UNMODIFIED/304",
    "tcp_hit/200",
    "NONE",
    "TCP_MISS/5000",
]
SITES = [
    "www.example.test:443",
    "www.example.test:443",
    "http://www.example.test/a.png",
    "HTTP://WWW.Example.TEST:8080/A",
    "cdn.example.test:443",
    "plumless.test:443",
    "buckeroo.test:443",
    "my_host.cdn.example.test:443",
    "_srv.a.example.test:443",
    "203.0.113.7:443",
    "[2001:db8::1]:443",
    "/index.html",
    "http://find.test/?faq=1&q=Two++WORDS%21#q=no",
]
RARE_SITES = [
    "www.exampie.test:443",
    "www.examle.test:443",
    "www.example.tests:443",
    "www.exampel.test:443",
    "www.ex\U0001d4b6mple.test:443",
    "http://É.example.test/a,b\\c",
    "http://find.test/?q=%C3%89t%C3%A9+&quot%EF%BF%BD&quot",
    "http://find.test/?q=%FF",
    "http://find.test/?q=100%",
    "http://find.test/?q=%-1x",
    "http://find.test/?q=%2541",
    "http://find.test/?q=+&q=second",
    "1." * 4000 + "example.test:443",
    "http://long.example.test/" + "x" * 70_000,
]
# Time offsets that fall exactly on a report's threshold or window boundary.
_BOUNDARY_OFFSETS_MS = [
    0,
    10 * SECOND_MS,
    MINUTE_MS,
    5 * MINUTE_MS,
    15 * MINUTE_MS,
    30 * MINUTE_MS,
    HOUR_MS,
]


def log_line(
    ts_ms: int,
    ipaddress: str = "192.0.2.1",
    login: str = "ann",
    httpstatus: str = "TCP_MISS/200",
    sizeinbytes: int = 100,
    site: str = "www.example.test:443",
    http_method: str = "GET",
    mime: str = "-",
    elapsed: int | str = 5,
    upstream: str = "HIER_DIRECT/198.51.100.1",
) -> str:
    fields = (
        elapsed,
        ipaddress,
        httpstatus,
        sizeinbytes,
        http_method,
        site,
        login,
        upstream,
        mime,
    )
    return f"{ts_ms // 1000}.{ts_ms % 1000:03d} " + " ".join(map(str, fields))


def make_request(
    ts_ms: int = MIDNIGHT_MS,
    numproxy: int = 1,
    ip_id: int | None = 1,
    login_id: int | None = 1,
    status_id: int | None = 1,
    sizeinbytes: int = 100,
    site: str = "www.example.test:443",
    http_method: str = "GET",
    mime: str = "-",
) -> tuple:
    return (
        ts_ms,
        numproxy,
        ip_id,
        login_id,
        status_id,
        sizeinbytes,
        site,
        http_method,
        mime,
    )


def write_snapshot(
    data_dir: Path, rows_by_table: Mapping[Table, Sequence[tuple]]
) -> Path:
    """Write one Parquet file per table. Omitted tables are empty, and short rows are padded with nulls."""
    for table in (ACCESS_LOG, CLOCK_CHANGE_LOG, *WAREHOUSE_TABLES):
        schema = pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
        )
        records = [
            dict(zip(table.columns, row, strict=False))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table.name}.parquet"
        )
    return data_dir


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate a small warehouse and log archive with many ties, duplicates, invalid foreign keys and boundary values."""
    rng = random.Random(seed)
    stored = _generate_records(
        rng, 700, proxies=[1, 1, 2, 3], days=[-15, -8, -2, -1, 0, 1, 5]
    )
    latest = [
        max(record for record in stored if record[1] == numproxy) for numproxy in (1, 2)
    ]
    traffic = [_encode_record(rng, record, broken=0.04) for record in stored] + [
        _encode_record(rng, record) for record in latest
    ]
    traffic += [
        make_request(site="", mime=""),
        make_request(site=' "a",\n\\N '),
        make_request(sizeinbytes=10**9, login_id=5),
    ]
    traffic += [
        make_request(MIDNIGHT_MS + i * 10_000 + i % 3, site="beacon.test")
        for i in range(-10, 11)
    ]
    traffic += [
        make_request(MIDNIGHT_MS + i * 6_000, ip_id=3, status_id=5)
        for i in range(-12, 4)
    ]
    batches = [
        stored[:300] + latest * 3,
        latest * 4
        + _generate_records(rng, 150, [1, 2, 4], [4, 5, 6], fresh_names=True),
    ]
    batches += [
        batches[1] + _generate_records(rng, 150, [1, 4], [5, 6, 7], fresh_names=True)
    ]
    clock_change_records = [
        (ts_ms - MIDNIGHT_MS + CLOCK_CHANGE_MS, *values) for ts_ms, *values in stored
    ]
    return {
        LOGIN.table: [*enumerate(LOGINS, 1), (2**40, "unused")],
        ADDRESS.table: [*enumerate(ADDRESSES, 1), (2**40, "unused")],
        STATUS.table: [*enumerate(STATUSES, 1), (2**40, "unused")],
        TRAFFIC: traffic,
        SUMMARY: [
            _make_summary_row(rng, row)
            for row in traffic[:200]
            if row[0] < MIDNIGHT_MS + 2 * DAY_MS
        ],
        STAGING: _generate_records(rng, 40, [1, 3, 6], [-1, 6], fresh_names=True),
        LOAD_RUNS: [_make_audit_row(rng) for _ in range(30)],
        ACCESS_LOG: [
            row
            for batch_no, records in enumerate(batches, 1)
            for row in _make_batch_rows(rng, batch_no, records)
        ],
        CLOCK_CHANGE_LOG: _make_batch_rows(rng, 1, clock_change_records),
    }


def _generate_records(
    rng: random.Random,
    count: int,
    proxies: list[int],
    days: list[int],
    fresh_names: bool = False,
) -> list[tuple]:
    """Generate random records. Most copy the previous one, changing a few fields and shifting its time by a boundary offset."""
    new_names = ["new", "New"] if fresh_names else []
    records: list[tuple] = []
    while len(records) < count:
        record = (
            MIDNIGHT_MS
            + rng.choice(days) * DAY_MS
            + rng.choice([-1, 1, 2]) * rng.choice(_BOUNDARY_OFFSETS_MS),
            rng.choice(proxies),
            rng.choice(ADDRESSES + new_names),
            rng.choice(LOGINS + new_names),
            rng.choice(STATUSES + new_names),
            rng.choice([0, 7, 7, 1000, 5_000_000, rng.randrange(10**6)]),
            rng.choice(RARE_SITES if rng.random() < 0.1 else SITES),
            rng.choice(["GET", "GET", "CONNECT", "get"]),
            rng.choice(["-", "text/html", "Text/HTML;charset=utf-8", ";"]),
        )
        if records and rng.random() < 0.7:
            next_ts_ms = (
                records[-1][0]
                + rng.choice(_BOUNDARY_OFFSETS_MS)
                + rng.choice([-1, 0, 0, 1])
            )
            field_pairs = zip(record[1:], records[-1][1:], strict=True)
            record = (
                next_ts_ms,
                *(new if rng.random() < 0.3 else old for new, old in field_pairs),
            )
        records += [record] * rng.choice([1, 1, 1, 2])
    return records


def _encode_record(rng: random.Random, record: tuple, broken: float = 0.0) -> tuple:
    def choose_dimension_id(names: list[str], name: str) -> int | None:
        ids = [
            dimension_id
            for dimension_id, candidate in enumerate(names, 1)
            if candidate == name
        ]
        return rng.choice([None, 999] if rng.random() < broken else ids)

    return (
        *record[:2],
        *map(choose_dimension_id, (ADDRESSES, LOGINS, STATUSES), record[2:5]),
        *record[5:],
    )


def _make_summary_row(rng: random.Random, row: tuple) -> tuple:
    ts_ms, numproxy, ip_id, login_id, status_id, size = row[:6]
    grain = rng.choice([(1, login_id, ip_id, status_id), (2, 0, 0, None)])
    return (
        ts_ms // 1000,
        5 if numproxy == 3 else numproxy,
        *grain,
        "example.test:443",
        size,
    )


def _make_audit_row(rng: random.Random) -> tuple:
    start = MIDNIGHT_MS // 1000 + rng.choice([-1, 0, 1, 90_000, 200_000])
    success_message = "7 entries read, of which new 3 added"
    message = rng.choice([success_message, f"{success_message}\n", "stopped"])
    return (start, rng.choice([-62135596800, start, start + 900, start + 901]), message)


def _make_batch_rows(
    rng: random.Random, batch_no: int, records: list[tuple]
) -> list[tuple]:
    rows = []
    for line_no, (ts_ms, numproxy, *values) in enumerate(records, 1):
        elapsed = rng.choice([0, 1, 60_000, 60_001, 7_200_000, "-", -5, 10**9])
        line = log_line(
            ts_ms, *values, elapsed, rng.choice(["HIER_NONE/-", "DIRECT/a/b", "NONE"])
        )
        # Deliberately corrupted variants of the line.
        corrupted_lines = [
            "",
            "\r",
            " \t",
            line[:30],
            f"x{line}",
            f"\ufeff{line}",
            f"{line} extra\r",
            line.replace(" ", "\u00a0\u2003\r"),
            line.replace(" 7 ", " -7 "),
            line.replace("&quot", "'"),
        ]
        text = rng.choice(corrupted_lines) if rng.random() < 0.15 else line
        for file_no in rng.choice([[0], [0], [1], [0, 1]]):
            rows.append(
                (
                    numproxy * 100 + batch_no * 10 + file_no,
                    line_no * 1000,
                    numproxy,
                    batch_no,
                    text,
                )
            )
    return rows
