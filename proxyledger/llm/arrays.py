"""Executor-side array helpers for size-bounded batching and vectorized tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield whole texts in slices of about `slice_bytes` to bound task memory. Nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, end), texts[start:end].to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from zip(
                *(column.to_pylist() for column in batch[start : start + 512].columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, payload_column: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Group tuples into record batches, bounded by row count and by the byte size of `payload_column`."""
    payload_idx = schema.names.index(payload_column) if payload_column else None
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += (
            128 if payload_idx is None else 128 + len(row[payload_idx] or b"")
        )
        if buffered_bytes >= 4 * SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text `t` has words `bounds[t]:bounds[t + 1]` and starts at byte `offsets[t]`."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], separators: bytes) -> TokenizedTexts:
        """Lowercase ASCII letters and split the texts into words on spaces and `separators`."""
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        starts, ends = np.ascontiguousarray(
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1).reshape(-1, 2).T
        )
        offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def phrase(self, start: int, length: int) -> bytes:
        """Return `length` consecutive words from index `start`, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def prefixes(self, length: int) -> np.ndarray:
        """Return the first `length` bytes (at most eight) of each word as an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8) + lengths.view(np.uint64) * GOLDEN_RATIO)
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, chunk_idx = expand_run_lengths((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[word_idx]
        chunk_offsets = 8 * (chunk_idx + 1)
        chunks = self._load(
            self.starts[word_idx] + chunk_offsets,
            np.minimum(lengths[word_idx] - chunk_offsets, 8),
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return hashes

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[lengths]


def iter_ngram_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length up to `max_length` with its n-gram hashes by start word. N-grams can cross text boundaries."""
    hashes = word_hashes
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * GOLDEN_RATIO + word_hashes[length:]


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter that rejects most non-members without a binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes)
        bits = min(len(hashes).bit_length() + 7, 24)
        self._shift = np.uint64(64 - bits)
        self._bitmap = np.zeros(1 << bits, bool)
        self._bitmap[self._bit_of(hashes)] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of the `probes` found in the set, and the first position of each in `hashes`."""
        candidates = np.flatnonzero(self._bitmap[self._bit_of(probes)])
        positions = np.minimum(
            np.searchsorted(self.hashes, probes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]

    def _bit_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
