"""Write pages as WARC archives, and read archives back, reassembling segmented records.

I/O uses Spark's built-in writers and readers, so any storage backend works and a failed task leaves no
partial output. Unsegmented records are decoded map-side. Only segments are shuffled, keyed by their
origin record id, since they can span multiple files.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from proxyledger.llm.arrays import rows_to_batches, iter_rows
from proxyledger.llm.warc_format import (
    BLANK_LINE,
    CorruptRecordError,
    RawRecord,
    build_chunked_response,
    format_record,
    build_http_header,
    extract_http_payload,
    compute_payload_digest,
    split_records,
)
from proxyledger.operators.joins import lookup
from proxyledger.sources.filesystem import NO_SIDECAR_FILE_OPTIONS, Location
from proxyledger.sources.scratch import materialize, scratch_scope

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INVALID_URI_CHARS = re.compile(r"[^\x21-\x7E]+")
_SEGMENT_FIELD = re.compile(rb"\r\nwarc-segment-number:", re.IGNORECASE)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "header": pa.binary(),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "n_segments": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings that control how pages are written to records and files."""

    segment_bytes: int = 32 << 10
    """Larger blocks are split across continuation records."""
    chunk_bytes: int = 8 << 10
    least_revisit_bytes: int = 0
    """Smaller payloads are written in full instead of being deduplicated with revisit records."""
    records_per_file: int = 50_000


def write_archives(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write each (page_id, url, html) row as an individually gzipped record to `.warc.gz` files in a new directory.

    Pages are deduplicated by payload: the one with the largest id is a response and the rest are revisits.
    Rows that tie for that id are all responses, and a null id counts as the smallest. Null html becomes an
    empty payload, and a null URL becomes `about:blank`. `captured_at` is the record date and defaults to now.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), content_hash
    )

    def encode_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for page in iter_rows(batches)
            for record in _build_page_records(*page, warc_date, layout)
        )
        return rows_to_batches(
            ((_gzip_record(record),) for record in records),
            pa.schema({"member": pa.binary()}),
            "member",
        )

    with scratch_scope():
        dedup_candidates = hashed_pages.where(
            F.octet_length("payload") >= layout.least_revisit_bytes
        )
        content_hashes = materialize(dedup_candidates.select("page_id", "content"))
        hash_groups = content_hashes.groupBy("content").agg(
            F.max("page_id").alias("original"), F.count("*").alias("pages")
        )
        originals = materialize(hash_groups.where(F.col("pages") > 1).drop("pages"))
        with_originals = lookup(
            hashed_pages, originals, ["content"], key_source=content_hashes
        ).drop("content")
        lines = with_originals.mapInArrow(encode_gzip_members, "member binary").select(
            F.col("member").cast("string")
        )
        writer = lines.write.options(
            maxRecordsPerFile=layout.records_per_file, **NO_SIDECAR_FILE_OPTIONS
        )
        writer.text(path, compression="none", lineSep="\0")
    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.glob("part-*.txt"):
        (output_dir / name).rename_to(
            output_dir / f"{name.removesuffix('.txt')}.warc.gz"
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under `path` into one row per logical record, with its decoded `payload`.

    Segments are ordered by number and validated against their total length, chunked framing is removed,
    and any declared SHA-1 is verified. A corrupt record has no payload and an error code in `fault`: bad_header,
    truncated, missing_segment, conflicting_segments, wrong_length, bad_http, bad_chunks or wrong_digest.
    A revisit has no payload of its own. Gzipped files are streamed; an uncompressed file must fit in task memory.
    """
    chunks = _read_file_chunks(spark, path)
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented = chunks.mapInArrow(
        lambda batches: rows_to_batches(
            _decode_unsegmented_records(batches), _RECORD_SCHEMA, "payload"
        ),
        schema,
    )
    segments = chunks.mapInArrow(
        lambda batches: rows_to_batches(
            _extract_segments(batches), _SEGMENT_SCHEMA, "block"
        ),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    reassembled = sorted_segments.mapInArrow(
        lambda batches: rows_to_batches(
            _reassemble_segments(batches), _RECORD_SCHEMA, "payload"
        ),
        schema,
    )
    return unsegmented.union(reassembled)


def list_captures(records: DataFrame) -> DataFrame:
    """Summarize each response or revisit: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, etc.

    A revisit inherits its size and digest from the referenced response, whose `page_id` is `refers_to`.
    If that response is not among the valid records, the revisit's `fault` is missing_original.
    """
    payload_info = F.struct(
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "page_id",
    )
    columns = (
        "record_id",
        "record_type",
        "page_id",
        "refers_to_record",
        "n_segments",
        "fault",
        payload_info.alias("own"),
    )
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(*columns)
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.where(~is_revisit)
    valid_responses = responses.where(F.col("fault").isNull())
    originals = valid_responses.groupBy(
        F.col("record_id").alias("refers_to_record")
    ).agg(F.max("own").alias("own"))
    revisits = lookup(
        captures.where(is_revisit).drop("own"), originals, ["refers_to_record"]
    )
    return responses.unionByName(revisits).select(
        "page_id",
        "own.payload_bytes",
        "own.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("own.page_id")).alias("refers_to"),
        "n_segments",
        F.coalesce("fault", F.when(F.col("own").isNull(), "missing_original")).alias(
            "fault"
        ),
    )


def _build_page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    warc_date: str,
    layout: ArchiveLayout,
) -> Iterator[bytes]:
    digest = compute_payload_digest(payload)
    target_uri = _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )

    def build_record_id(record_page_id: int | None, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id}/{digest}/{segment_number}').urn}>"

    def build_record(
        record_type: str,
        fields: dict[str, object],
        block: bytes,
        segment_number: int = 1,
    ) -> bytes:
        id_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(page_id, segment_number),
        }
        return format_record(
            {
                **id_fields,
                "WARC-Date": warc_date,
                "WARC-Target-URI": target_uri,
                **fields,
            },
            block,
        )

    capture_fields = {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original_page_id not in (None, page_id):
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original_page_id),
        }
        yield build_record(
            "revisit", capture_fields | revisit_fields, build_http_header(chunked=False)
        )
        return
    block = build_chunked_response(payload, layout.chunk_bytes)
    first_segment, *continuations = (
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    )
    yield build_record(
        "response",
        capture_fields | {"WARC-Segment-Number": 1 if continuations else None},
        first_segment,
    )
    for number, segment in enumerate(continuations, 2):
        segment_fields = {
            "WARC-Segment-Origin-ID": build_record_id(page_id),
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(continuations) + 1 else None
            ),
        }
        yield build_record("continuation", segment_fields, segment, number)


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as its line separator.

    A gzip member ends with the high byte of its uncompressed length. If that is nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as (file, piece) rows. Neither reader splits these files, so a file's chunks stay ordered in one task."""
    gzipped = spark.read.text(
        path,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    chunk = F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE)).alias("piece")
    streamed = gzipped.select(F.xxhash64("_metadata.file_path").alias("file"), chunk)
    return streamed.union(uncompressed.select(F.xxhash64("path"), "content"))


def _iter_raw_records(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[RawRecord]:
    for _, chunks in groupby(iter_rows(batches), itemgetter(0)):
        for record in split_records(map(itemgetter(1), chunks)):
            if segmented == bool(
                not record.fault and _SEGMENT_FIELD.search(record.header)
            ):
                yield record


def _decode_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        _decode_record(record, 1)
        for record in _iter_raw_records(batches, segmented=False)
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for record in _iter_raw_records(batches, segmented=True):
        fields = record.fields()
        origin_id = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
        yield origin_id, _parse_int64(
            fields.get("warc-segment-number")
        ) or 0, record.header, record.block


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one reassembled record per origin id, repeated for each duplicate of its first segment."""
    for origin_id, segment_rows in groupby(iter_rows(batches), itemgetter(0)):
        segments: dict[int, RawRecord] = {}
        n_copies, fault = 0, None
        for _, number, header, block in segment_rows:
            n_copies += number == 1
            if segments.setdefault(number, RawRecord(header, block)).block != block:
                fault = "conflicting_segments"
        block = b"".join(segment.block for segment in segments.values())
        total_length = _parse_int64(
            segments[max(segments)].fields().get("warc-segment-total-length")
        )
        if total_length is None or list(segments) != list(range(1, len(segments) + 1)):
            fault = "missing_segment"
        elif total_length != len(block):
            fault = fault or "wrong_length"
        header = (
            segments[1].header
            if n_copies
            else f"\r\nWARC-Type: continuation\r\nWARC-Record-ID: {origin_id}".encode()
        )
        yield from [
            _decode_record(RawRecord(header, block, fault), len(segments))
        ] * max(n_copies, 1)


def _decode_record(record: RawRecord, n_segments: int) -> tuple:
    fields = record.fields()
    payload = None
    digest = None
    fault = record.fault
    if not fault and fields.get("warc-type") != "revisit":
        try:
            payload, digest = _extract_verified_payload(fields, record.block)
        except CorruptRecordError as error:
            fault = str(error)
    identifiers = (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        _parse_int64(fields.get("page-id")),
    )
    metadata = (
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
    )
    return *identifiers, *metadata, n_segments, payload, digest, fault


def _extract_verified_payload(
    fields: dict[str, str], block: bytes
) -> tuple[bytes, str]:
    payload = (
        extract_http_payload(block)
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    digest = compute_payload_digest(payload)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        raise CorruptRecordError("wrong_digest")
    return payload, digest


def _parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is missing or invalid."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
