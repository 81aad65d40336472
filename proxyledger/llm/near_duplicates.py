"""Group near-duplicate documents using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first.
LSH buckets with the same minimum document id (the pivot) form a candidate group. Each task verifies one
bounded block of a candidate group and returns only a spanning forest, which connects even a very large
cluster of near-duplicates in linear time. Components that remain disconnected are then compared across
blocks, so no candidate is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.llm.arrays import (
    rows_to_batches,
    sizes_to_offsets,
    mix64,
    iter_rows,
    expand_run_lengths,
    iter_text_slices,
)
from proxyledger.llm.corpus import pack_row, working_space
from proxyledger.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    compute_shingle_sets,
    compute_signatures,
)
from proxyledger.operators.graphs import connected_components
from proxyledger.operators.joins import lookup, spread
from proxyledger.operators.ordered import top_n_per_key
from proxyledger.sources.scratch import materialize

# Verification cost can be quadratic in the number of documents in a block, regardless of their length.
DOCUMENTS_PER_BLOCK = 1024

_SKETCH_SCHEMA = "doc_id long, n_shingles long, n_bytes long, digest_1 long, digest_2 long, bands array<long>"
_SHINGLE_DOC_COLUMNS = ("doc_id", "n_shingles")
_BANDS_TYPE = pa.list_(pa.int64())
_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "linked_id": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and blocking settings for near-duplicate detection."""

    percent: int = 80
    """Minimum Jaccard similarity of two documents' shingle sets, as a percentage."""
    shingle_words: int = 5
    miss_chance: float = 1e-5
    """Maximum LSH false negative probability for a pair at the threshold; it falls steeply above it."""
    block_bytes: int = 1 << 20
    """Approximate bytes of text from a candidate group to verify at once."""


def find_near_duplicate_groups(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the minimum connected id) and a `kept` flag for each `doc_id`.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    counts as one shingle; a null or blank text has no shingles and matches nothing. Rows that share an id
    are treated as one document, with the edges of all its texts. Rows with a null id are excluded.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna(subset="doc_id")
    with working_space(documents.sparkSession) as persist_result:
        sketches = materialize(
            texts.mapInArrow(partial(_compute_sketches, likeness), _SKETCH_SCHEMA)
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        digest_cols = ["digest_1", "digest_2"]
        aggregations = (
            F.min("doc_id").alias("first_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.first("bands").alias("bands"),
        )
        distinct_sets = materialize(non_empty.groupBy(*digest_cols).agg(*aggregations))
        exact_matches = lookup(
            non_empty.select("doc_id", *digest_cols),
            distinct_sets.select("first_id", *digest_cols),
            digest_cols,
            "inner",
        )
        similarity_edges = _find_similarity_edges(
            texts, _build_candidate_groups(distinct_sets), likeness
        )
        roots = connected_components(
            exact_matches.select("doc_id", "first_id").union(similarity_edges)
        )
        shingle_counts = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return persist_result(
            _with_component(shingle_counts, roots).withColumn(
                "kept", F.col("doc_id") == F.col("component_id")
            )
        )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the minimum id in each near-duplicate group, with all its columns.

    Rows that share an id are deduplicated by keeping the first text in code point order. Rows with a
    null id belong to no group and are deduplicated by exact text.
    """
    duplicate_ids = (
        find_near_duplicate_groups(documents, likeness)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    fallback_key = F.when(F.col("doc_id").isNull(), F.sha2("text", 256)).alias(
        "unnamed_text"
    )
    rows = documents.select("doc_id", fallback_key, pack_row()).join(
        duplicate_ids, "doc_id", "anti"
    )
    return top_n_per_key(
        rows, ["doc_id", "unnamed_text"], ["row.text"], places=1
    ).select("row.*")


def _build_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return (pivot, doc_id, n_bytes) rows such that any two documents that share a band also share a pivot."""
    banded = distinct_sets.select(
        F.col("first_id").alias("doc_id"), "n_bytes", F.explode("bands").alias("band")
    )
    buckets = banded.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("members")
    )
    pivots = materialize(buckets.filter(F.col("members") > 1).drop("members"))
    return materialize(
        lookup(banded, pivots, ["band"], "inner")
        .select("pivot", "doc_id", "n_bytes")
        .distinct()
    )


def _find_similarity_edges(
    texts: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges with the same connectivity as the verified pairs in each candidate group."""
    texts = materialize(
        texts.join(
            materialize(members.select("doc_id").distinct()), "doc_id", "semi"
        ).distinct()
    )
    n_blocks = F.ceil(_load(likeness) / likeness.block_bytes).alias("blocks")
    block_counts = materialize(members.groupBy("pivot").agg(n_blocks))
    members = lookup(members, block_counts, ["pivot"], "inner")
    is_pivot = F.col("doc_id") == F.col("pivot")
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_assign_block("blocks"))
    )
    tiles = members.withColumn("block", F.explode(block_ids)).select(
        F.array("pivot", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("component_id"),
    )
    edges = _verify_candidate_pairs(tiles, texts, likeness)
    if block_counts.filter(F.col("blocks") > 1).isEmpty():
        return edges
    roots = connected_components(edges)
    unresolved = _find_unresolved_members(
        _with_component(members.filter(F.col("blocks") > 1), roots), likeness
    )
    if unresolved.isEmpty():
        return roots
    unresolved = _find_unresolved_members(
        unresolved.join(
            _find_prunable_members(unresolved, texts, likeness), "doc_id", "anti"
        ),
        likeness,
    )
    return roots.union(
        _verify_candidate_pairs(_build_cross_block_tiles(unresolved), texts, likeness)
    )


def _find_unresolved_members(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return members of multi-component candidate groups, with the largest component (`main`) and block counts."""
    members = materialize(members.select("pivot", "doc_id", "n_bytes", "component_id"))
    components = members.groupBy("pivot", "component_id").agg(
        _load(likeness).alias("load")
    )
    block_layout = components.groupBy("pivot").agg(
        F.max(F.struct("load", "component_id"))["component_id"].alias("main"),
        F.ceil(F.max("load") / likeness.block_bytes).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / likeness.block_bytes).alias(
            "stray_blocks"
        ),
    )
    return lookup(
        members,
        materialize(block_layout.filter(F.col("stray_blocks") > 0)),
        ["pivot"],
        "inner",
    )


def _find_prunable_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return members with too many unique shingles to reach the threshold, e.g. those sharing only a passage."""
    documents = texts.join(members.select("doc_id"), "doc_id", "semi")
    schema = "shingle long, holders long, doc_id long, n_shingles long"
    partial_counts = documents.mapInArrow(
        partial(_count_shingle_doc_frequencies, likeness), schema
    ).groupBy("shingle")
    doc_freqs = partial_counts.agg(
        F.sum("holders").alias("holders"),
        *(F.max(name).alias(name) for name in _SHINGLE_DOC_COLUMNS),
    )
    unique_counts = (
        doc_freqs.filter(F.col("holders") == 1).groupBy(*_SHINGLE_DOC_COLUMNS).count()
    )
    prunable = unique_counts.filter(
        100 * F.col("count") > (100 - likeness.percent) * F.col("n_shingles")
    )
    multi_text_ids = documents.groupBy("doc_id").count().filter(F.col("count") > 1)
    return prunable.select("doc_id").join(multi_text_ids, "doc_id", "anti")


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block outside the main component with every block. Main blocks are already connected."""
    is_outside_main = F.col("component_id") != F.col("main")
    main_block = F.col("stray_blocks") + _assign_block("main_blocks")
    block = F.when(is_outside_main, _assign_block("stray_blocks")).otherwise(main_block)
    n_partners = F.col("stray_blocks") + F.when(
        is_outside_main, F.col("main_blocks")
    ).otherwise(0)
    replicated = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.array("pivot", F.least(block, "partner"), F.greatest(block, "partner"))
    return replicated.select(tile.alias("tile"), "doc_id", "component_id")


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    tiles_with_text = lookup(tiles, texts, ["doc_id"], "inner").select(
        "tile", "doc_id", "component_id", "text"
    )
    sorted_tiles = spread(tiles_with_text, ["tile"]).sortWithinPartitions(
        "tile", "doc_id"
    )
    edges = sorted_tiles.mapInArrow(
        lambda batches: rows_to_batches(
            _find_edges_in_tiles(likeness, batches), _EDGE_SCHEMA
        ),
        "doc_id long, linked_id long",
    )
    return materialize(edges)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _load(likeness: SimilarityConfig) -> Column:
    """Sum member sizes in bytes, counting each as at least `block_bytes // DOCUMENTS_PER_BLOCK`."""
    return F.sum(
        F.greatest("n_bytes", F.lit(likeness.block_bytes // DOCUMENTS_PER_BLOCK))
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(block_count_col))


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    band_width = choose_band_width(likeness.percent / 100, likeness.miss_chance)
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            shingles, sizes = compute_shingle_sets(texts, likeness.shingle_words)
            bands = compute_band_keys(compute_signatures(shingles, sizes), band_width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_shingles": sizes,
                    "n_bytes": [len(text) for text in texts],
                    "digest_1": _sum_per_set(shingles, sizes),
                    "digest_2": _sum_per_set(mix64(shingles), sizes),
                    "bands": pa.FixedSizeListArray.from_arrays(
                        bands.ravel(), bands.shape[1]
                    ).cast(_BANDS_TYPE),
                }
            )


def _count_shingle_doc_frequencies(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct shingle per batch slice, with its document frequency and one document containing it."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            shingles, sizes = compute_shingle_sets(texts, likeness.shingle_words)
            distinct, first_indices, doc_freqs = np.unique(
                shingles.view(np.int64), return_index=True, return_counts=True
            )
            doc_indices = expand_run_lengths(sizes)[0][first_indices]
            doc_ids = batch["doc_id"][row_slice].take(doc_indices)
            yield pa.record_batch(
                [distinct, doc_freqs, doc_ids, sizes[doc_indices]],
                ["shingle", "holders", *_SHINGLE_DOC_COLUMNS],
            )


def _find_edges_in_tiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    for _, tile_rows in groupby(iter_rows(batches), itemgetter(0)):
        _, _, component_ids, texts = zip(*tile_rows)
        merged_ids = _merge_components(np.array(component_ids), list(texts), likeness)
        yield from {
            (old_id, new_id)
            for old_id, new_id in zip(component_ids, merged_ids.tolist())
            if old_id != new_id
        }


def _merge_components(
    components: np.ndarray, texts: list[bytes], likeness: SimilarityConfig
) -> np.ndarray:
    """Run union-find over the similar pairs in `texts`, skipping pairs that are already connected."""
    shingles, sizes = compute_shingle_sets(texts, likeness.shingle_words)
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shared_ids = shingle_ids[is_shared]
    n_shared = _sum_per_set(is_shared, sizes)
    offsets = sizes_to_offsets(n_shared)
    probe_mask = np.zeros(len(doc_freqs), bool)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (overlap > 0) & (
            100 * overlap >= likeness.percent * (size_sum - overlap)
        )

    candidates = np.flatnonzero(meets_threshold(n_shared, sizes + n_shared))
    for next_index, probe in enumerate(candidates.tolist(), 1):
        others = candidates[next_index:][
            components[candidates[next_index:]] != components[probe]
        ]
        others = others[
            meets_threshold(
                np.minimum(n_shared[others], n_shared[probe]),
                sizes[others] + sizes[probe],
            )
        ]
        if not len(others):
            continue
        probe_shingles = shared_ids[offsets[probe] : offsets[probe + 1]]
        other_indices, positions = expand_run_lengths(n_shared[others])
        probe_mask[probe_shingles] = True
        overlap = _sum_per_set(
            probe_mask[shared_ids[offsets[others][other_indices] + positions]],
            n_shared[others],
        )
        probe_mask[probe_shingles] = False
        matched_components = components[
            [probe, *others[meets_threshold(overlap, sizes[others] + sizes[probe])]]
        ]
        components[np.isin(components, matched_components)] = matched_components.min()
    return components


def _sum_per_set(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values.astype(np.int64))[sizes_to_offsets(sizes)])
