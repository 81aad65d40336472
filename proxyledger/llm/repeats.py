"""Remove every long substring that occurs more than once in a corpus, using suffix arrays.

A corpus-wide suffix array cannot be split across tasks, so sliding windows are first partitioned by
content. A window's anchor (its minimizer) is the minimum hash of its byte n-grams; identical windows
have the same anchor regardless of position. Consecutive windows with the same anchor form a segment.
Segments are counted and deduplicated, then a suffix array is built over each anchor's distinct segments,
which makes identical windows adjacent. Oversized anchor groups are repartitioned using longer n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.llm.arrays import (
    GOLDEN_RATIO,
    rows_to_batches,
    sizes_to_offsets,
    mix64,
    iter_rows,
    expand_run_lengths,
    iter_text_slices,
)
from proxyledger.llm.corpus import (
    slice_byte_ranges,
    document_key,
    text_or_empty,
    remove_spans,
    working_space,
)
from proxyledger.llm.suffix_array import build_suffix_array
from proxyledger.operators.joins import lookup, spread
from proxyledger.sources.scratch import materialize, scratch_scope

# Hash windows in batches so the arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15

_SEGMENT_SCHEMA = (
    "key binary, start int, size int, anchor long, digest binary, recurs boolean"
)
_RANGE_SCHEMA = pa.schema({"key": pa.binary(), "first": pa.int32(), "last": pa.int32()})
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO)


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 400, array_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs elsewhere in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as (start, end) UTF-8
    byte offsets, and the remaining bytes as `kept`; a span boundary can split a multi-byte character.
    All occurrences are removed, even if they overlap or share a document. Matches never cross documents.
    Null text is treated as empty, and duplicate rows count as separate occurrences. `array_bytes` limits
    the input size of each suffix array and does not affect the result.
    """
    data = text_or_empty().cast("binary").alias("data")
    texts = documents.select("doc_id", document_key("text").alias("key"), data)
    ngram_sizes = sorted({max(length * 5 // 8, 1), length - length // 25, length})
    with working_space(documents.sparkSession) as persist_result:
        window_ranges = _find_repeated_windows(
            texts.select("key", "data"), length, ngram_sizes, array_bytes
        )
        spans = persist_result(
            _group_ranges_by_key(window_ranges).select(
                "key", _merge_into_byte_spans(F.col("ranges"), length).alias("spans")
            )
        )
    with_spans = texts.join(spans, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    remaining_bytes = remove_spans(F.col("data"), F.col("spans")).alias("kept")
    return with_spans.select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes,
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, ngram_sizes: Sequence[int], array_bytes: int
) -> DataFrame:
    """Return disjoint (key, first, last) ranges of duplicate window start offsets for each (key, data) row."""
    gram, *remaining_ngram_sizes = ngram_sizes
    segments = _find_shared_anchor_segments(texts, length, gram)
    distinct_segments = materialize(
        segments.groupBy("anchor", "digest", "size").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "start")).alias("sample"),
        )
    )
    unresolved = _get_unresolved_segments(distinct_segments, texts)
    is_oversized = (F.col("anchor_bytes") > array_bytes) & F.lit(
        bool(remaining_ngram_sizes)
    )
    by_anchor = spread(
        unresolved.filter(~is_oversized), ["anchor"]
    ).sortWithinPartitions("anchor")
    matches = by_anchor.select("anchor", "digest", "data").mapInArrow(
        lambda batches: rows_to_batches(
            _find_repeats_by_anchor(length, batches), _RANGE_SCHEMA
        ),
        "key binary, first int, last int",
    )
    oversized = unresolved.filter(is_oversized).select(
        F.col("digest").alias("key"), "data"
    )
    if not oversized.isEmpty():
        oversized = materialize(oversized.hint("rebalance"))
        matches = matches.union(
            _find_repeated_windows(
                oversized, length, remaining_ngram_sizes, array_bytes
            )
        )
    all_windows = F.array(
        F.struct(F.lit(0).alias("first"), (F.col("size") - length).alias("last"))
    )
    duplicate_ranges = distinct_segments.join(
        _group_ranges_by_key(matches).withColumnRenamed("key", "digest"),
        "digest",
        "left",
    ).select(
        "digest",
        F.inline(F.when(F.col("copies") > 1, all_windows).otherwise(F.col("ranges"))),
    )
    occurrences = lookup(
        segments.select("key", "start", "digest"),
        materialize(duplicate_ranges),
        ["digest"],
        "inner",
    )
    return occurrences.select(
        "key",
        *((F.col("start") + F.col(bound)).alias(bound) for bound in ("first", "last")),
    )


def _find_shared_anchor_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Only these can contain duplicate windows."""
    with scratch_scope() as persist_result:
        segments = materialize(
            texts.mapInArrow(
                partial(_split_into_segments, length, gram), _SEGMENT_SCHEMA
            )
        )
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(F.col("recurs").cast("int") + 1).alias("seen")
        )
        shared_anchors = materialize(
            anchor_counts.filter(F.col("seen") > 1).select("anchor")
        )
        return persist_result(
            lookup(segments.drop("recurs"), shared_anchors, ["anchor"], "semi")
        )


def _get_unresolved_segments(
    distinct_segments: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch the bytes of each distinct segment, skipping anchors whose segments are all known duplicates."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum("size").alias("anchor_bytes"), F.min("copies").alias("fewest")
    )
    unresolved = lookup(
        distinct_segments,
        materialize(anchor_stats.filter(F.col("fewest") == 1).drop("fewest")),
        ["anchor"],
        "inner",
    )
    end = (F.col("sample.start") + F.col("size")).alias("end")
    byte_range = F.struct("anchor", "anchor_bytes", "digest", "sample.start", end)
    ranges_by_key = materialize(
        unresolved.groupBy("sample.key").agg(F.collect_list(byte_range).alias("cut"))
    )
    slices = slice_byte_ranges(
        F.col("data"), F.col("cut.start"), F.col("cut.end")
    ).alias("data")
    segments = texts.join(ranges_by_key, "key").select(
        F.inline(F.arrays_zip("cut", slices))
    )
    return materialize(
        segments.select(
            "cut.anchor", "cut.anchor_bytes", "cut.digest", "data"
        ).distinct()
    )


def _group_ranges_by_key(window_ranges: DataFrame) -> DataFrame:
    return (
        window_ranges.distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    )


def _merge_into_byte_spans(ranges: Column, length: int) -> Column:
    """Merge sorted, disjoint ranges of window start offsets into maximal byte spans."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["last"] + length < right["first"], F.lit(True))

    opening_ranges = F.filter(
        ranges, lambda current, index: has_gap(F.get(ranges, index - 1), current)
    )
    closing_ranges = F.filter(
        ranges, lambda current, index: has_gap(current, F.get(ranges, index + 1))
    )
    ends = F.transform(closing_ranges["last"], lambda last: last + length)
    return F.arrays_zip(opening_ranges["first"].alias("start"), ends.alias("end"))


def _split_into_segments(
    length: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["data"]):
            data, text_offsets = b"".join(texts), sizes_to_offsets(
                np.array([len(text) for text in texts])
            )
            if len(data) < length:
                continue
            run_starts, anchors, recurrences = _find_anchor_runs(data, length, gram)
            text_indices, starts, ends = _split_runs(run_starts, text_offsets, length)
            digests = [
                blake2b(data[start : end + length - 1], digest_size=16).digest()
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"][rows].take(text_indices),
                    "start": (starts - text_offsets[text_indices]).astype(np.int32),
                    "size": (ends - starts + length - 1).astype(np.int32),
                    "anchor": anchors[
                        np.searchsorted(run_starts, starts, side="right") - 1
                    ].view(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                    "recurs": np.searchsorted(recurrences, ends - 1)
                    > np.searchsorted(recurrences, starts),
                }
            )


def _find_anchor_runs(
    data: bytes, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start offset and anchor, and the offsets of the windows after which an anchor recurs.

    An anchor recurs when its n-gram leaves the window and an identical n-gram becomes the minimum.
    Only then can a run contain two identical windows.
    """
    run_starts, anchors, recurrences = [], [], []
    for batch_start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        hashes = _BYTE_HASHES.take(
            np.frombuffer(
                data[batch_start : batch_start + WINDOWS_PER_BATCH + length], np.uint8
            )
        )
        for level, step in enumerate(_doubling_steps(gram)):
            hashes = (
                hashes[:-step] * (_BYTE_HASHES[level] | np.uint64(1)) + hashes[step:]
            )
        min_hashes = hashes
        for step in _doubling_steps(length - gram + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        change_indices = np.flatnonzero(
            np.concatenate([[batch_start == 0], ~is_unchanged])
        )
        run_starts.append(batch_start + change_indices)
        anchors.append(min_hashes[change_indices])
        recurrences.append(
            batch_start
            + np.flatnonzero(
                is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
            )
        )
    return (
        np.concatenate(run_starts),
        np.concatenate(anchors),
        np.concatenate(recurrences),
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a span from 1 to `width`, at most doubling it each time."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def _split_runs(
    run_starts: np.ndarray, text_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into segments of at most `length` windows within one text; return text indices, starts and ends."""
    window_ends = np.maximum(text_offsets[1:] - length + 1, text_offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, text_offsets, window_ends]))
    text_indices = np.searchsorted(text_offsets, boundaries[:-1], side="right") - 1
    run_indices, chunk_indices = expand_run_lengths(
        np.where(
            boundaries[:-1] < window_ends[text_indices],
            -(-np.diff(boundaries) // length),
            0,
        )
    )
    starts = boundaries[run_indices] + chunk_indices * length
    return (
        text_indices[run_indices],
        starts,
        np.minimum(starts + length, boundaries[run_indices + 1]),
    )


def _find_repeats_by_anchor(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[bytes, int, int]]:
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        _, digests, segments = zip(*rows)
        text = b"".join(segments)
        is_window_start = b"".join(
            b"\1" * (len(segment) - length + 1) + b"\0" * (length - 1)
            for segment in segments
        )
        duplicate_mask = bytearray(len(text))
        for previous, current in pairwise(
            [suffix for suffix in build_suffix_array(text) if is_window_start[suffix]]
        ):
            if text.startswith(text[previous : previous + length], current):
                duplicate_mask[previous] = duplicate_mask[current] = 1
        offset = 0
        for digest, segment in zip(digests, segments):
            segment_mask = duplicate_mask[offset : offset + len(segment)] + b"\0"
            end = 0
            while (first := segment_mask.find(1, end)) >= 0:
                end = segment_mask.find(0, first)
                yield digest, first, end - 1
            offset += len(segment)
