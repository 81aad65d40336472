"""Find benchmark passages in training documents, and remove the passages or the documents.

The benchmark's word n-gram hashes are broadcast and probed with every n-gram of every document. Each
match is verified against the actual words to rule out hash collisions. The documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from proxyledger.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    HashSet,
    TokenizedTexts,
    expand_run_lengths,
    iter_text_slices,
    iter_ngram_hashes,
)
from proxyledger.llm.corpus import broadcast, unpack_with_text, pack_row, remove_spans
from proxyledger.sources.scratch import materialize

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_FINDING_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for benchmark n-gram matching and the contamination threshold."""

    window_words: int = 13
    """N-gram length in words. A shorter, non-empty item is treated as a single n-gram."""
    percent: int = 5
    """Minimum percentage of words in matching n-grams for a document to count as contaminated."""
    index_bytes: int = 8 << 20
    """Approximate bytes of benchmark text broadcast per pass. A larger benchmark takes more passes."""


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids`, byte `spans` and a `contaminated` flag per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A null
    text has no words. Items that share an `item_id` are listed once. Items with a null `item_id` still
    match, but are omitted from `item_ids`.
    """
    scanned = _scan_documents(documents.select("doc_id", "text"), benchmark, config)
    return scanned.select(
        "row.doc_id", "finding.*", _is_contaminated(config).alias("contaminated")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows unchanged."""
    return (
        _scan_documents(documents, benchmark, config)
        .where(~_is_contaminated(config))
        .select("row.*")
    )


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return all rows with the matched spans removed from `text`. A null text stays null."""
    text = F.col("row.text")
    spans = F.col("finding.spans")
    cleaned_text = F.when(
        F.size(spans) > 0, remove_spans(text.cast("binary"), spans).cast("string")
    ).otherwise(text)
    return unpack_with_text(_scan_documents(documents, benchmark, config), cleaned_text)


class NgramIndex:
    """An index of benchmark n-grams, keyed by length and hash."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        self._item_ids = item_ids
        self._words = TokenizedTexts.split(texts, ASCII_NON_ALPHANUMERIC)
        self._by_length: dict[int, tuple[HashSet, np.ndarray]] = {}
        lengths = np.minimum(self._words.counts, window_words)
        for length, hashes in iter_ngram_hashes(self._words.hashes(), window_words):
            item_idx, positions = expand_run_lengths(
                np.where(lengths == length, self._words.counts - length + 1, 0)
            )
            if len(item_idx):
                starts = self._words.bounds[item_idx] + positions
                self._by_length[length] = (
                    HashSet(hashes[starts]),
                    starts[np.argsort(hashes[starts])],
                )

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, slice, frozenset[str | None]]]:
        """Yield the text index, word slice and benchmark item IDs of each verified n-gram match."""
        item_ids_by_phrase: dict[bytes, frozenset[str | None]] = {}
        for length, hashes in iter_ngram_hashes(
            words.hashes(), max(self._by_length, default=0)
        ):
            if length not in self._by_length:
                continue
            starts, positions = self._by_length[length][0].find(hashes)
            for text_idx, start, position in zip(
                words.text_of(starts).tolist(), starts.tolist(), positions.tolist()
            ):
                if start + length > words.bounds[text_idx + 1]:
                    continue
                phrase = words.phrase(start, length)
                if phrase not in item_ids_by_phrase:
                    item_ids_by_phrase[phrase] = self._items_with(
                        phrase, length, position
                    )
                if item_ids_by_phrase[phrase]:
                    yield text_idx, slice(start, start + length), item_ids_by_phrase[
                        phrase
                    ]

    def _items_with(
        self, phrase: bytes, length: int, position: int
    ) -> frozenset[str | None]:
        hash_set, starts = self._by_length[length]
        candidates = starts[
            position : np.searchsorted(
                hash_set.hashes, hash_set.hashes[position], side="right"
            )
        ]
        matches = [
            start for start in candidates if self._words.phrase(start, length) == phrase
        ]
        return frozenset(
            self._item_ids[item_idx] for item_idx in self._words.text_of(matches)
        )


def _is_contaminated(config: OverlapConfig) -> Column:
    n_hit = F.col("finding.n_hit")
    return (n_hit > 0) & (100 * n_hit >= config.percent * F.col("finding.n_words"))


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each document as a `row` struct, with its benchmark matches in `finding`."""
    scanned = documents.select(
        pack_row(), F.lit(None).cast(from_arrow_type(_FINDING_TYPE)).alias("finding")
    )
    broadcast_index = None
    for index in _build_benchmark_indexes(benchmark, config):
        if broadcast_index:
            scanned = materialize(scanned)
            broadcast_index.destroy()
        broadcast_index = broadcast(documents.sparkSession, index)
        scanned = scanned.withColumn("finding", _update_finding(broadcast_index))
    return scanned


def _build_benchmark_indexes(
    benchmark: DataFrame, config: OverlapConfig
) -> Iterator[NgramIndex]:
    """Yield one index per hash partition of the benchmark, each small enough to collect and broadcast."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    total_bytes = items.select(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    num_partitions = math.ceil(total_bytes / config.index_bytes)
    for partition in range(num_partitions):
        rows = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), num_partitions) == partition
            )
            .distinct()
            .collect()
        )
        yield NgramIndex(
            [row.item_id for row in rows],
            [bytes(row.text) for row in rows],
            config.window_words,
        )


def _update_finding(index: Broadcast[NgramIndex]) -> Column:
    @F.arrow_udf(from_arrow_type(_FINDING_TYPE))
    def scan_windows(texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        batch_findings = (
            _match_texts(index.value, batch, prior_findings[rows].to_pylist())
            for rows, batch in iter_text_slices(texts)
        )
        return pa.array(
            [finding for findings in batch_findings for finding in findings],
            _FINDING_TYPE,
        )

    return scan_windows("row.text", "finding")


def _match_texts(
    index: NgramIndex, texts: list[bytes], prior_findings: list[dict | None]
) -> list[tuple]:
    """Match each text against `index` and merge the result with its findings from earlier passes."""
    words = TokenizedTexts.split(texts, ASCII_NON_ALPHANUMERIC)
    match_mask = np.zeros(len(words.starts), bool)
    item_ids_by_text: dict[int, set[str | None]] = {}
    for text_idx, finding in enumerate(prior_findings):
        if finding and finding["n_hit"]:
            item_ids_by_text[text_idx] = set(finding["item_ids"])
            for span in finding["spans"]:
                match_mask[
                    slice(
                        *np.searchsorted(
                            words.starts,
                            words.offsets[text_idx] + [span["start"], span["end"]],
                        )
                    )
                ] = True
    for text_idx, word_slice, item_ids in index.occurrences(words):
        match_mask[word_slice] = True
        item_ids_by_text.setdefault(text_idx, set()).update(item_ids)

    findings = [(n_words, 0, [], []) for n_words in words.counts.tolist()]
    for text_idx, item_ids in item_ids_by_text.items():
        text_mask = match_mask[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        offset = words.offsets[text_idx]
        edges = words.bounds[text_idx] + np.flatnonzero(
            np.diff(text_mask, prepend=False, append=False)
        )
        spans = zip(
            (words.starts[edges[::2]] - offset).tolist(),
            (words.ends[edges[1::2] - 1] - offset).tolist(),
        )
        findings[text_idx] = (
            len(text_mask),
            int(text_mask.sum()),
            sorted(item_ids - {None}),
            list(spans),
        )
    return findings
