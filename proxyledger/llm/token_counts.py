"""Count tokens with a unigram vocabulary, using a trie to share Viterbi scores across common prefixes.

Texts are split into pre-tokens at boundaries that no vocabulary piece can span, so the result is
unaffected. Each task builds a trie from the distinct pre-tokens in a few megabytes of text. A prefix's
best forward score is independent of what follows, so it is computed once per node, and each
pre-token's terminal node holds its token count. No shuffle is required.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from proxyledger.llm.arrays import (
    sizes_to_offsets,
    expand_run_lengths,
    iter_text_slices,
)
from proxyledger.llm.corpus import broadcast

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
TRIE_TEXT_BYTES = 3 << 20
# Scores are summed as fixed-point integers so ties do not depend on floating-point rounding.
SCORE_UNIT = 1e-6
# Out-of-vocabulary characters score this much lower than the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
# With this many active pre-tokens or fewer, a scalar loop is faster than one array operation per byte.
NARROW_LEVEL_THRESHOLD = 16

_NO_PIECE = -1
_INFINITE_COST = 1 << 62


class UnigramVocabulary:
    """Vocabulary pieces and their log-probabilities, stored in a trie keyed by each piece's reversed bytes."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.unknown_cost = round((UNKNOWN_PENALTY - min(scores.values())) / SCORE_UNIT)
        self.inside_piece = np.zeros((256, 256), bool)
        transitions: dict[int, int] = {}
        costs = {}
        for piece, score in scores.items():
            piece_bytes, state = list(piece.replace(SPACE_MARK, " ").encode()), 0
            self.inside_piece[piece_bytes[:-1], piece_bytes[1:]] = True
            for byte in reversed(piece_bytes):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            costs[state] = round(-score / SCORE_UNIT)
        self._steps, self._targets = np.array(sorted(transitions.items())).T.copy()
        self.costs = np.array(
            [costs.get(state, _NO_PIECE) for state in range(len(transitions) + 1)]
        )

    def step(self, states: np.ndarray, preceding_bytes: np.ndarray) -> np.ndarray:
        """Return each state's transition on the preceding byte, or 0 if no piece has the resulting suffix."""
        transition_keys = states << 8 | preceding_bytes
        indices = np.minimum(
            np.searchsorted(self._steps, transition_keys), len(self._steps) - 1
        )
        return np.where(
            self._steps[indices] == transition_keys, self._targets[indices], 0
        )


def read_piece_scores(
    model_file: str, model_dir: str | None = None
) -> dict[str, float]:
    """Read text pieces and log-probabilities from a SentencePiece model in `model_dir` (default: TOKENIZER_DIR).

    Unigram models store log-probabilities directly. BPE models store merge ranks, which are converted
    to probabilities using Zipf's law, so the token counts only approximate those of the BPE tokenizer.
    """
    model = SentencePieceProcessor(
        model_file=str(Path(model_dir or os.environ["TOKENIZER_DIR"], model_file))
    )
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(model.get_piece_size())
        if not any(is_special(id_) for is_special in special_token_checks)
    ]
    scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return each row's `doc_id` with the `n_tokens` and `log_likelihood` of its most likely segmentation.

    As in SentencePiece, a space is prepended to each text, the space marker is treated as a space, and
    out-of-vocabulary characters fall back to one token per byte. Ties are broken by fewest tokens.
    Null or empty text has zero tokens.
    """
    broadcast_vocabulary = broadcast(documents.sparkSession, vocabulary)

    @F.arrow_udf("n_tokens long, log_likelihood double")
    def compute_token_stats(texts: pa.Array) -> pa.Array:
        totals = np.empty((2, len(texts)), np.int64)
        for rows, chunk in iter_text_slices(texts, TRIE_TEXT_BYTES):
            totals[:, rows] = _compute_token_counts_and_costs(
                chunk, broadcast_vocabulary.value
            )
        return pa.StructArray.from_arrays(
            [totals[0], -totals[1] * SCORE_UNIT], ["n_tokens", "log_likelihood"]
        )

    return documents.select(
        "doc_id", compute_token_stats("text").alias("tokens")
    ).select("doc_id", "tokens.*")


class _Trie(NamedTuple):
    """Array-backed trie in which node 0 is the root and parents precede their children.

    Nodes from `levels[-1]` onward hold the tails of long entries.
    """

    parents: np.ndarray
    last_bytes: np.ndarray
    levels: list[int]
    terminals: np.ndarray


def _compute_token_counts_and_costs(
    texts: list[bytes], vocabulary: UnigramVocabulary
) -> list[np.ndarray]:
    texts = [
        b" " + text.replace(SPACE_MARK.encode(), b" ") if text else b""
        for text in texts
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.inside_piece.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    entry_indices = pre_tokens.indices.to_numpy()
    representative_indices = np.empty(len(pre_tokens.dictionary), np.int64)
    representative_indices[entry_indices] = np.arange(len(entry_indices))
    trie = _build_trie(
        data, boundaries[representative_indices], boundaries[representative_indices + 1]
    )
    first_pre_tokens = np.searchsorted(boundaries, text_offsets)
    entry_metrics = (
        node_values[trie.terminals]
        for node_values in _viterbi_forward(trie, vocabulary)
    )
    return [
        np.diff(sizes_to_offsets(values[entry_indices])[first_pre_tokens])
        for values in entry_metrics
    ]


def _build_trie(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> _Trie:
    """Build a trie of all `data[start:end]` entries, one level at a time."""
    parents = [np.zeros(1, np.int64)]
    last_bytes = [np.zeros(1, np.int64)]
    levels = [1]
    terminals = np.zeros(len(starts), np.int64)
    active_entries = np.arange(len(starts))
    while len(active_entries) > NARROW_LEVEL_THRESHOLD:
        edges, child_indices = np.unique(
            terminals[active_entries] << 8 | data[starts], return_inverse=True
        )
        parents.append(edges >> 8)
        last_bytes.append(edges & 255)
        terminals[active_entries] = levels[-1] + child_indices
        levels.append(levels[-1] + len(edges))
        has_more_bytes = starts + 1 < ends
        active_entries = active_entries[has_more_bytes]
        starts = starts[has_more_bytes] + 1
        ends = ends[has_more_bytes]
    entry_indices, positions = expand_run_lengths(ends - starts)
    parents.append(
        np.where(
            positions == 0,
            terminals[active_entries][entry_indices],
            levels[-1] + np.arange(len(entry_indices)) - 1,
        )
    )
    last_bytes.append(data[starts[entry_indices] + positions])
    terminals[active_entries] = levels[-1] + np.cumsum(ends - starts) - 1
    return _Trie(np.concatenate(parents), np.concatenate(last_bytes), levels, terminals)


def _viterbi_forward(
    trie: _Trie, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and cost of the best segmentation of each node's prefix."""
    token_counts = np.zeros(len(trie.parents), np.int64)
    costs = np.full(len(trie.parents), _INFINITE_COST)
    costs[0] = 0
    for level_start, level_end in pairwise(trie.levels):
        for nodes, predecessors, piece_costs in _iter_suffix_matches(
            trie, np.arange(level_start, level_end), vocabulary
        ):
            candidate_costs = costs[predecessors] + piece_costs
            candidate_counts = token_counts[predecessors] + 1
            is_better = (candidate_costs < costs[nodes]) | (
                (candidate_costs == costs[nodes])
                & (candidate_counts < token_counts[nodes])
            )
            costs[nodes[is_better]], token_counts[nodes[is_better]] = (
                candidate_costs[is_better],
                candidate_counts[is_better],
            )
    tail_nodes = np.arange(trie.levels[-1], len(trie.parents))
    for chunk in np.array_split(tail_nodes, len(tail_nodes) // 50_000 + 1):
        edges = np.concatenate(
            [
                np.stack(matches, axis=1)
                for matches in _iter_suffix_matches(trie, chunk, vocabulary)
            ]
        )
        for node, predecessor, piece_cost in edges[np.argsort(edges[:, 0])].tolist():
            candidate = costs[predecessor] + piece_cost, token_counts[predecessor] + 1
            costs[node], token_counts[node] = min(
                (costs[node], token_counts[node]), candidate
            )
    return token_counts, costs


def _iter_suffix_matches(
    trie: _Trie, nodes: np.ndarray, vocabulary: UnigramVocabulary
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (nodes, predecessor nodes, token costs) for every possible final token of the nodes' prefixes."""
    is_continuation_byte = trie.last_bytes[nodes] & 0xC0 == 0x80
    yield nodes, trie.parents[nodes], np.where(
        is_continuation_byte, 0, vocabulary.unknown_cost
    )
    predecessors = nodes
    states = np.zeros(len(nodes), np.int64)
    while len(nodes):
        states = vocabulary.step(states, trie.last_bytes[predecessors])
        predecessors = trie.parents[predecessors]
        is_piece = vocabulary.costs[states] != _NO_PIECE
        yield nodes[is_piece], predecessors[is_piece], vocabulary.costs[
            states[is_piece]
        ]
        is_active = (states > 0) & (predecessors > 0)
        nodes = nodes[is_active]
        predecessors = predecessors[is_active]
        states = states[is_active]
