"""Mix the sources of a corpus according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output
shard samples its per-source block counts from a multinomial distribution. A source's draws are numbered
sequentially and mapped to block indexes by a pseudorandom permutation that changes each epoch. The
block index is then used to join blocks to their output slots. Only sizes and ranges are shuffled until
the text is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.llm.arrays import mix64, iter_rows, expand_run_lengths
from proxyledger.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    evaluate_once,
    document_key,
    unpack_with_text,
    pack_row,
    text_or_empty,
    working_space,
)
from proxyledger.operators.ordered import sum_before, with_running_aggregates
from proxyledger.sources.scratch import materialize

# Targets are computed on the driver, which collects one row per source.
MAX_SOURCES = 100_000
FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixConfig:
    """Settings for source sampling and output layout."""

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    """Weight by source (0 if missing), or a sequence assigned round-robin to sources in code point order, null last."""
    total_share: float = 1.0
    """The size of the mix as a multiple of the corpus size."""
    max_epochs: int = 1
    """Maximum times a word can be sampled. A source's shortfall is redistributed to the others by weight."""
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


class MixPlan(NamedTuple):
    """A sampling plan. `key` is the join key between both tables and the input documents."""

    documents: DataFrame
    """Columns: key, doc_id, source, size, source_size, target."""
    pieces: DataFrame
    """Maps a document's `n_words` starting at `first_word` to `offset` in block (`shard`, `slot`), per `epoch`."""


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Assign word ranges to output slots. Each source contributes its target, rounded to a whole word.

    Words are delimited by ASCII whitespace; a null or wordless text is never sampled. A null source is
    treated as a separate source. Rows are deduplicated on `doc_id`, `source` and `text`. The plan
    depends only on the rows and the config, not on how the rows are partitioned.
    """
    spark = documents.sparkSession
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    with working_space(spark) as materialize_result:
        doc_sizes = materialize(
            documents.select(
                _mix_document_key(),
                "doc_id",
                F.col("source").cast("string"),
                word_count,
            ).distinct()
        )
        source_sizes = _collect_source_sizes(doc_sizes)
        weights = _get_source_weights(list(source_sizes), config)
        targets = allocate_capped_targets(
            list(source_sizes.values()), weights, config.total_share, config.max_epochs
        )
        rows = zip(
            range(len(source_sizes)), source_sizes, source_sizes.values(), targets
        )
        sources = create_local_dataframe(
            spark, rows, "source_no long, name string, source_size long, target double"
        )
        with_targets = doc_sizes.join(
            F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")
        with_order = with_targets.withColumn(
            "order", F.xxhash64("key", F.lit(config.seed))
        )
        sort_key = F.struct("order", "key")
        range_bucket = F.shiftright("order", 54)
        doc_offsets = materialize_result(
            with_running_aggregates(
                with_order,
                ["source_no"],
                sort_key,
                range_bucket,
                start=sum_before("size"),
            ).drop("order")
        )
    supply = _SourceAllocation(
        np.array(list(source_sizes.values()), np.int64),
        np.rint(targets).astype(np.int64),
        config,
    )
    slots = spark.range(supply.shards).mapInArrow(
        partial(_fill_shards, supply),
        "shard long, slot long, source_no long, epoch long, block long, filled long",
    )
    assignments = _split_into_block_pieces(doc_offsets, config.block_words).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    n_words = F.least("n_words", F.col("filled") - F.col("offset")).alias("n_words")
    pieces = assignments.select(
        "key",
        "doc_id",
        "source",
        "epoch",
        "shard",
        "slot",
        "offset",
        "first_word",
        n_words,
    )
    return MixPlan(
        doc_offsets.select("key", "doc_id", "source", "size", "source_size", "target"),
        pieces.filter("n_words > 0"),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled, with repeats) and `source` per document."""
    sampled_counts = plan.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
    with_counts = plan.documents.join(sampled_counts, "key", "left")
    return with_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def build_mixed_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Build training blocks (`shard`, `slot`, `source`, `words`). Only a source's last block per epoch can be short."""
    piece = F.struct("shard", "slot", "source", "offset", "first_word", "n_words")
    pieces_by_doc = plan.pieces.groupBy("key").agg(
        F.collect_list(piece).alias("pieces")
    )
    texts = (
        documents.select(_mix_document_key(), "text")
        .dropDuplicates(["key"])
        .join(pieces_by_doc, "key")
    )
    pieces_with_words = texts.select(
        F.inline(_attach_words_to_pieces(F.col("text"), WORD_PATTERN))
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "words")))
    return pieces_with_words.groupBy("shard", "slot", "source").agg(
        F.flatten(sorted_pieces["words"]).alias("words")
    )


def build_mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the sampled documents with all their columns, one row per epoch in which each is sampled.

    If an epoch samples only some of a document's blocks, the row contains only the words in those blocks.
    """
    pieces_by_epoch = plan.pieces.groupBy("key", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("pieces"),
        F.sum("n_words").alias("taken"),
    )
    samples = pieces_by_epoch.join(plan.documents.select("key", "size"), "key")
    sampled_docs = (
        documents.select(_mix_document_key(), pack_row())
        .dropDuplicates(["key"])
        .join(samples, "key")
    )
    excerpt = F.array_join(
        F.flatten(
            _attach_words_to_pieces(
                F.col("row.text"), f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"
            )["words"]
        ),
        "",
    )
    return unpack_with_text(
        sampled_docs,
        F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(excerpt),
    )


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total_share: float, max_epochs: int
) -> list[float]:
    """Allocate `total_share` of the total size by weight, capping each source at `max_epochs` times its size."""
    targets = [0.0] * len(sizes)
    remaining_words = total_share * sum(sizes)
    remaining_weight = math.fsum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(
                remaining_words * weights[source] / remaining_weight,
                max_epochs * sizes[source],
            )
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute_indexes(
    indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of `range(count)`, using a Feistel network with cycle walking."""
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + np.uint64(round_idx)) + right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= counts[pending]]
    return values.astype(np.int64)


class _SourceAllocation:
    """The size and sampling target of each source, in words and in blocks."""

    def __init__(
        self, sizes: np.ndarray, target_words: np.ndarray, config: MixConfig
    ) -> None:
        self.sizes = sizes
        self.owed = target_words
        self.recipe = config
        self.blocks = -(-sizes // config.block_words)
        full_epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
        self.quotas = full_epochs * self.blocks - (-remainder // config.block_words)
        self.shards = -(-int(self.quotas.sum()) // config.shard_blocks)

    def draws_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts drawn by all earlier shards and by this shard.

        The shard range is bisected repeatedly, sampling the first half's counts from the range's combined
        quota. Any task can therefore compute any shard independently, and the counts sum to the quotas.
        """
        start = 0
        end = self.shards
        prior_counts = np.zeros_like(self.quotas)
        counts = self.quotas
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.recipe.seed, start, end])
            sampled = np.zeros_like(counts)
            while (
                shortfall := (middle - start) * self.recipe.shard_blocks - sampled.sum()
            ):
                remaining = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(shortfall, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                end, counts = middle, sampled
            else:
                start = middle
                prior_counts = prior_counts + sampled
                counts = counts - sampled
        return prior_counts, counts


def _fill_shards(
    supply: _SourceAllocation, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_words = supply.recipe.block_words
    seed = supply.recipe.seed
    for (shard,) in iter_rows(batches):
        prior_counts, counts = supply.draws_of(shard)
        source_idx, draw_idx = expand_run_lengths(counts)
        epoch, position = np.divmod(
            prior_counts[source_idx] + draw_idx, supply.blocks[source_idx]
        )
        size = supply.sizes[source_idx]
        full_blocks = supply.sizes[source_idx] // block_words
        keys = mix64(
            mix64(
                mix64(source_idx.astype(np.uint64) + np.uint64(1))
                + epoch.astype(np.uint64)
            )
            + np.uint64(seed)
        )
        # Keep a source's partial block last, so the number of words before any draw can be computed.
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute_indexes(
            position[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_in_epoch = (
            np.minimum(size, supply.owed[source_idx] - epoch * size)
            - position * block_words
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(source_idx), shard),
                "slot": np.random.default_rng([seed, shard, shard + 1]).permutation(
                    len(source_idx)
                ),
                "source_no": source_idx,
                "epoch": epoch,
                "block": block,
                "filled": np.minimum(remaining_in_epoch, block_words),
            }
        )


def _mix_document_key() -> Column:
    return document_key(F.col("source").isNull(), "source", "text").alias("key")


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    rows = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source)))


def _get_source_weights(
    sources: Sequence[str | None], config: MixConfig
) -> list[float]:
    if isinstance(config.weights, Mapping):
        return [config.weights.get(source, 0) for source in sources]
    return [weight for _, weight in zip(sources, cycle(config.weights))]


def _split_into_block_pieces(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per source block that it overlaps."""
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    piece_end = F.least(end, block_start + block_words)
    exploded = doc_offsets.filter(F.col("size") > 0).withColumn(
        "block", F.explode(blocks)
    )
    return exploded.withColumns(
        {
            "offset": piece_start - block_start,
            "first_word": piece_start - start,
            "n_words": piece_end - piece_start,
        }
    )


def _attach_words_to_pieces(text: Column, word_pattern: str) -> Column:
    """Return the `pieces` column with a `words` field added to each piece."""

    def attach_words(words: Column) -> Column:
        def slice_words(piece: Column) -> Column:
            return F.slice(
                words,
                (piece["first_word"] + 1).cast("int"),
                piece["n_words"].cast("int"),
            )

        return F.transform(
            "pieces", lambda piece: piece.withField("words", slice_words(piece))
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(word_pattern), 0), attach_words
    )
