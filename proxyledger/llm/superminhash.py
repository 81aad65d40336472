"""Vectorized shingling and SuperMinHash signatures (Ertl, "SuperMinHash", 2017) for batches of texts."""

from __future__ import annotations

import numpy as np

from proxyledger.llm.arrays import (
    GOLDEN_RATIO,
    WHITE_SPACE,
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    expand_run_lengths,
    iter_ngram_hashes,
)

# Divisible by most band widths, and small enough for a slot index to fit in one byte.
SIGNATURE_SIZE = 252

_EMPTY_SLOT = np.iinfo(np.uint32).max


def compute_shingle_sets(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the size of each set."""
    words = TokenizedTexts.split(texts, WHITE_SPACE)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    text_indices, positions = expand_run_lengths(shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    shingles = np.empty(len(text_indices), np.uint64)
    for length, hashes in iter_ngram_hashes(words.hashes(), shingle_words):
        for index in np.flatnonzero(shingle_lengths == length).tolist():
            shingles[offsets[index] : offsets[index + 1]] = np.sort(
                hashes[words.bounds[index] :][: shingle_counts[index]]
            )
    is_distinct = (positions == 0) | (shingles != np.roll(shingles, 1))
    return mix64(shingles[is_distinct]), np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, num_slots: int = SIGNATURE_SIZE
) -> np.ndarray:
    """Return `num_slots` values per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element generates its own Fisher-Yates permutation of the slots and gives the slot at rank `j`
    the candidate value `j + r`, with `r` uniform in [0, 1); each slot keeps its minimum. A single element
    therefore rarely determines many slots, which reduces variance. Step `j` is vectorized across elements.
    A set stops early once it has no empty slots, since later candidates are always larger.
    """
    signatures = np.full((len(set_sizes), num_slots), _EMPTY_SLOT, np.uint32)
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    # Large sets fill every slot in the first step, so run it before allocating permutations to save memory.
    slots, values = _shuffle_step(elements, 0, num_slots)
    np.minimum.at(signatures.ravel(), set_indices * num_slots + slots, values)
    is_active_set = (set_sizes > 0) & (signatures.max(axis=1) == _EMPTY_SLOT)
    elements = elements[is_active_set[set_indices]]
    set_indices = set_indices[is_active_set[set_indices]]
    permutations = np.tile(np.arange(num_slots, dtype=np.uint8), len(elements))
    permutation_offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        if not len(elements):
            break
        swap_indices, values = _shuffle_step(elements, rank, num_slots)
        slots = permutations[permutation_offsets + swap_indices]
        permutations[permutation_offsets + swap_indices] = permutations[
            permutation_offsets + rank
        ]
        np.minimum.at(signatures.ravel(), set_indices * num_slots + slots, values)
        has_empty_slot = signatures[is_active_set].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.all():
            is_active_set[np.flatnonzero(is_active_set)] = has_empty_slot
            is_active_element = is_active_set[set_indices]
            elements = elements[is_active_element]
            set_indices = set_indices[is_active_element]
            permutation_offsets = permutation_offsets[is_active_element]
    return signatures


def choose_band_width(similarity: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width that meets `max_false_negative_rate` at `similarity`, or 1 if none does."""
    widths = range(1, SIGNATURE_SIZE + 1)
    return max(
        (
            w
            for w in widths
            if (1 - similarity**w) ** (SIGNATURE_SIZE // w) <= max_false_negative_rate
        ),
        default=1,
    )


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return one 64-bit key per signature and LSH band of `width` slots, salted to avoid collisions across bands."""
    num_sets, num_slots = signatures.shape
    slot_hashes = mix64(
        signatures | np.arange(num_slots, dtype=np.uint64) << np.uint64(32)
    )
    return (
        slot_hashes[:, : num_slots - num_slots % width]
        .reshape(num_sets, -1, width)
        .sum(axis=2)
        .view(np.int64)
    )


def _shuffle_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index for `rank`, and the candidate value for the slot at that index."""
    fraction_bits, index_bits = (
        mix64(elements + np.array([rank + 1], np.uint64) * GOLDEN_RATIO)
        .view(np.uint32)
        .reshape(-1, 2)
        .T
    )
    return rank + (index_bits.astype(np.int64) * (num_slots - rank) >> 32), np.uint32(
        rank << 24
    ) | fraction_bits >> np.uint32(8)
