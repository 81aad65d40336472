"""These tests use an in-memory database inside the test process; no server is started."""

import logging

import pytest

from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import DAY_MS
from proxyledger.plans.existing import load_existing
from proxyledger.plans.load import load_lines
from proxyledger.schemas import LOGIN, TRAFFIC
from proxyledger.sources.csv_files import read_csv, write_csv
from proxyledger.sources.tables import import_tables
from tests.comparing import sort_rows, collect_sorted
from tests.samples import MIDNIGHT_MS, make_request

# Dummy values used only in tests.
PASSWORD = "not-a-real-password"
REQUESTS = [
    make_request(login_id=None, ip_id=2**62),
    make_request(MIDNIGHT_MS + 20 * DAY_MS, site="\U0001d4b6" * 70_000),
]


@pytest.fixture
def filled(spark, warehouse):
    rows_by_table = {TRAFFIC: REQUESTS, LOGIN.table: [(1, "ann"), (2, "Ann")]}
    import_tables(
        warehouse,
        {
            table: create_local_dataframe(spark, rows, table.ddl)
            for table, rows in rows_by_table.items()
        },
    )
    return warehouse


def make_lines_df(spark, *lines):
    return create_local_dataframe(
        spark, [(1, line) for line in lines], "numproxy bigint, line string"
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
        "a\nb",
        "a\r\nb\r",
        "é",
        "x" * 70_000,
    ]
    rows = list(enumerate(values))
    write_csv(
        create_local_dataframe(spark, rows, "place int, text string"),
        str(tmp_path / "csv"),
    )
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "csv"), "place int, text string")
    ) == sort_rows(rows)
