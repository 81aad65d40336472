from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from proxyledger.llm import queries
from proxyledger.llm.warc import (
    ArchiveLayout,
    list_captures,
    read_archives,
    write_archives,
)
from proxyledger.llm.warc_format import (
    CorruptRecordError,
    build_chunked_response,
    format_record,
    build_http_header,
    extract_http_payload,
    split_records,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_table_df,
    random_text,
    with_clashing_columns,
    write_corpus,
)

# Synthetic payload that mimics the end of a chunked body followed by the start of another record.
FAKE_RECORD_PAYLOAD = "\r\n0\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\r\n\r\n\r"


def test_query_round_trip(spark, tmp_path):
    rng = random.Random(1)
    htmls = [
        *EDGE_CASE_TEXTS,
        FAKE_RECORD_PAYLOAD,
        FAKE_RECORD_PAYLOAD * 3000,
        "﻿x",
        *[random_text(rng, 100_000)] * 3,
    ]
    pages = [
        (page_id, [None, "http://a.test/ é\r\nPage-ID: 0"][page_id % 2], html)
        for page_id, html in enumerate(htmls)
    ]
    payloads = [(html or "").encode() for html in htmls]
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]
    result = (
        queries.archived_pages(spark, write_corpus(tmp_path, pages=pages))
        .orderBy("page_id")
        .collect()
    )
    assert [row[:5] for row in result] == expected
    assert result[-1].n_segments > 10 and not any(row.fault for row in result)


def test_segments_are_reassembled_across_files(spark, tmp_path, no_broadcast):
    long_page = random_text(random.Random(2), 300)
    rows = [
        (1, None, long_page),
        (1, None, long_page),
        (None, None, long_page),
        (2, None, "ab"),
        (3, None, "ab"),
    ]
    layout = ArchiveLayout(
        segment_bytes=97, chunk_bytes=50, least_revisit_bytes=3, records_per_file=7
    )
    write_archives(
        with_clashing_columns(make_table_df(spark, "pages", rows)),
        str(tmp_path / "out"),
        layout,
    )
    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 5
    first_members = [
        zlib.decompressobj(31).decompress(file.read_bytes())
        for file in files
        if file.stat().st_size
    ]
    assert all(len(list(split_records([member]))) == 1 for member in first_members)
    records = read_archives(spark, str(tmp_path / "out"))
    assert collect_sorted(records, "page_id", "payload") == sort_rows(
        (page_id, page_id and html.encode()) for page_id, _, html in rows
    )
    references = collect_sorted(list_captures(records), "page_id", "refers_to")
    assert references == [(1, None), (1, None), (2, None), (3, None), (None, 1)]


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    # These records are corrupted on purpose.
    def make_segment(origin_id, number, block, total_length=None):
        id_header = (
            {"WARC-Record-ID": origin_id}
            if number == 1
            else {"WARC-Segment-Origin-ID": origin_id}
        )
        return format_record(
            {
                **id_header,
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": total_length,
            },
            block,
        )

    def make_record(record_id, block, **headers):
        return format_record(
            {
                "WARC-Record-ID": record_id,
                "Content-Type": "application/http",
                **headers,
            },
            block,
        )

    valid_response = build_chunked_response(b"abc", 2)
    gzip_records = [
        make_segment("sound", 3, b"c", 3),
        make_segment("gap", 1, b"a"),
        make_segment("short", 1, b"a"),
        make_segment("open", 1, b"a"),
    ]
    gzip_records += [
        make_segment("twice", 1, b"a"),
        make_segment("twice", 2, b"b", 2),
        b"noise",
        make_record("after noise", valid_response),
    ]
    plain_records = [
        make_segment("sound", 2, b"b"),
        make_segment("sound", 1, b"a"),
        make_segment("gap", 3, b"c", 3),
    ]
    plain_records += [
        make_segment("short", 2, b"b", 9),
        make_segment("orphan", 2, b"b", 2),
        make_segment("twice", 2, b"x", 2),
    ]
    plain_records += [
        make_record("chunks", valid_response[:-9]),
        make_record(
            "digest", valid_response, **{"WARC-Payload-Digest": f"sha1:{'A' * 32}"}
        ),
    ]
    plain_records += [
        make_record(
            "dangling", b"", **{"WARC-Type": "revisit", "WARC-Refers-To": "gone"}
        ),
        make_record("cut", valid_response)[:-20],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "b.warc").write_bytes(b"".join(plain_records))
    records = read_archives(spark, str(tmp_path))
    assert {row.record_id: row.fault or row.payload for row in records.collect()} == {
        "sound": b"abc",
        "after noise": b"abc",
        None: "bad_header",
        "gap": "missing_segment",
        "open": "missing_segment",
        "orphan": "missing_segment",
        "short": "wrong_length",
        "twice": "conflicting_segments",
        "chunks": "bad_chunks",
        "digest": "wrong_digest",
        "dangling": None,
        "cut": "truncated",
    }
    assert collect_sorted(list_captures(records), "fault") == [("missing_original",)]


def test_split_records_handles_single_byte_chunks():
    blocks = [b"", FAKE_RECORD_PAYLOAD.encode(), b"\xff\0"]
    data = b"".join(format_record({"WARC-Type": "resource"}, block) for block in blocks)
    records = split_records(bytes([byte]) for byte in data)
    assert [(record.block, record.fault) for record in records] == [
        (block, None) for block in blocks
    ]


def test_chunk_extensions_and_trailers_are_skipped():
    chunked_body = b"A;name=value\r\n0123456789\r\n00\r\nExpires: never\r\n\r\n"
    assert extract_http_payload(build_http_header(True) + chunked_body) == b"0123456789"
    assert extract_http_payload(build_http_header(False) + b"2\r\nab") == b"2\r\nab"
    with pytest.raises(CorruptRecordError, match="bad_chunks"):
        extract_http_payload(build_http_header(True) + b"2\r\nabc\r\n0\r\n\r\n")
