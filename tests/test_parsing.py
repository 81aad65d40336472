"""Test log parsing. All log lines, including the deliberately malformed ones, are synthetic."""

import gzip

import pytest

from proxyledger.frames import create_local_dataframe
from proxyledger.operators.parsing import classify_lines, parse_records
from proxyledger.sources.log_files import read_log, read_log_folder, restore_log_files
from tests.comparing import sort_rows, collect_sorted
from tests.samples import log_line

LINE = log_line(1_500)


def make_lines_df(spark, lines):
    return create_local_dataframe(
        spark, [(1, line) for line in lines], "numproxy bigint, line string"
    )


def test_line_classification(spark):
    expected = {
        "": "blank",
        "\r": "blank",
        "\r\r": "no_fields",
        " \t\N{NO-BREAK SPACE}": "no_fields",
        LINE.removesuffix(" -"): "too_few_fields",
        LINE.replace(" ", "\x1f", 1): "too_few_fields",
        LINE.replace("1.500", "1.5000"): "bad_timestamp",
        LINE.replace("1.500", "1e3"): "bad_timestamp",
        LINE.replace("1.500", "1" * 11).replace(" 100 ", " x "): "bad_timestamp",
        LINE.replace(" 100 ", " +100 "): "bad_size",
        LINE.replace(" 100 ", f" {'9' * 19} "): "bad_size",
        LINE.replace(" ", "\N{EM SPACE}\x85\r"): "valid",
        f" {LINE} extra\r": "valid",
    }
    assert (
        dict(
            collect_sorted(
                classify_lines(make_lines_df(spark, expected)), "line", "verdict"
            )
        )
        == expected
    )


def test_parsing_preserves_precision_and_escapes_quotes(spark):
    line = log_line(
        0, sizeinbytes=10**18 - 1, site='http://a.test/?q="it\'s"', elapsed="-"
    )
    records_df = parse_records(
        make_lines_df(spark, [line.replace("0.000", "9999999999.99")])
    )
    assert collect_sorted(records_df, "ts_ms", "sizeinbytes", "site", "elapsed_ms") == [
        (9_999_999_999_990, 10**18 - 1, "http://a.test/?q=&quotit&quots&quot", None)
    ]


def test_lines_are_split_only_on_line_feeds(spark, tmp_path):
    (tmp_path / "access.log").write_bytes(b"a\rb\r\n\n" + b"x" * 70_000)
    (tmp_path / "access.log.1.gz").write_bytes(gzip.compress(b"rotated\n"))
    lines_df = read_log(spark, f"{tmp_path}/access.log*", numproxy=7)
    assert collect_sorted(lines_df, "numproxy", "line") == [
        (7, ""),
        (7, "a\rb\r"),
        (7, "rotated"),
        (7, "x" * 70_000),
    ]


def test_restored_files_contain_archived_lines(spark):
    lines = [f"\N{BYTE ORDER MARK}{LINE}", "", "\r", LINE, LINE, ""]
    folder = restore_log_files(make_lines_df(spark, lines).coalesce(1))
    restored_df = read_log_folder(spark, folder.path)
    assert collect_sorted(restored_df, "numproxy", "line") == sort_rows(
        (1, line) for line in lines
    )


def test_file_without_proxy_number_is_rejected(spark, tmp_path):
    (tmp_path / "access.log").write_text(LINE)
    with pytest.raises(ValueError, match="no proxy number"):
        read_log_folder(spark, str(tmp_path))
