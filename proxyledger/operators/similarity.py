"""An exact Jaccard similarity self-join that avoids comparing every pair of sets with a common item.

It uses prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With items in ascending frequency order, two sets with an overlap of `k`
share an item followed by at least `k - 1` more in both. Sets are therefore joined only on their rarer
items, and near-universal items generate no candidates. Extending the prefix by two items guarantees three
matches (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012), which avoids most verifications.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.operators.joins import lookup, spread
from proxyledger.operators.ordered import sum_before, with_running_aggregates
from proxyledger.sources.scratch import materialize

ITEMS_PER_CHUNK = 20_000
SETS_PER_LANE = 2_000
BLOCKS_PER_FREQUENCY = 16
PREFIX_MATCHES = 3


def find_similar_sets(
    memberships_df: DataFrame,
    threshold: Fraction,
    min_overlap: int = 1,
    min_size: int = 1,
) -> DataFrame:
    """Return all set pairs with at least `min_overlap` common items and a Jaccard similarity of at least `threshold`.

    `memberships_df` has two columns, set name and item, and may contain duplicates. Sets with fewer than
    `min_size` items are excluded. The result has `set_a`, `set_b`, `shared` and `similarity`, with `set_a < set_b`.
    """
    distinct_df = materialize(memberships_df.toDF("name", "item").distinct())
    sizes_df = materialize(
        distinct_df.groupBy("name")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= max(min_size, min_overlap))
    )
    with_sizes_df = lookup(distinct_df, sizes_df, ["name"], "inner")
    frequencies_df = (
        with_sizes_df.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    # Numeric IDs sort, join and intersect much faster than strings. Materialize them so a retry cannot change them.
    item_ids_df = materialize(
        frequencies_df.withColumn("number", F.monotonically_increasing_id())
    )
    shared_items_df = lookup(with_sizes_df, item_ids_df, ["item"], "inner").withColumn(
        "item", F.col("number")
    )
    shared_items_df = materialize(shared_items_df.drop("number"))

    max_set_size = sizes_df.agg(F.max("size")).first()[0] or 1
    pairs_df = _count_shared(
        _generate_candidate_pairs(shared_items_df, threshold, min_overlap),
        shared_items_df,
        -(-max_set_size // ITEMS_PER_CHUNK),
    )
    return pairs_df.filter(
        _meets_similarity_threshold(
            F.col("shared"), F.col("sizes"), threshold, min_overlap
        )
    ).select(
        F.least("small", "large").alias("set_a"),
        F.greatest("small", "large").alias("set_b"),
        "shared",
        (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"),
    )


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction, min_overlap: int
) -> Column:
    return (overlap >= min_overlap) & (
        overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
    )


def _generate_candidate_pairs(
    shared_items_df: DataFrame, threshold: Fraction, min_overlap: int
) -> DataFrame:
    """Return the set pairs that pass the prefix and positional filters."""
    block = F.struct(
        -F.col("frequency"), F.pmod(F.hash("item"), F.lit(BLOCKS_PER_FREQUENCY))
    )
    ranked_df = with_running_aggregates(
        shared_items_df, ["name"], "item", block, commoner=sum_before(F.lit(1))
    )
    overlap_bound = F.least(F.col("commoner") + PREFIX_MATCHES, "size")
    size = F.col("size")
    num_salts = F.ceil(F.col("frequency") / SETS_PER_LANE).cast("int")
    prefix_entry = F.struct("size", "name", overlap_bound.alias("reach"))
    prefixes_df = materialize(
        ranked_df.filter(
            _meets_similarity_threshold(
                overlap_bound, size + overlap_bound, threshold, min_overlap
            )
        )
    )

    # The smaller set of a pair must match a larger fraction of its items, so its prefix is shorter.
    large_df = prefixes_df.select(
        "item",
        F.pmod(F.hash("name"), num_salts).alias("lane"),
        prefix_entry.alias("large"),
    )
    small_df = prefixes_df.filter(
        _meets_similarity_threshold(overlap_bound, 2 * size, threshold, min_overlap)
    ).select(
        "item",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane"),
        prefix_entry.alias("small"),
    )
    size_sum = F.col("small.size") + F.col("large.size")
    passes_positional_filter = _meets_similarity_threshold(
        F.least("small.reach", "large.reach"), size_sum, threshold, min_overlap
    )
    return (
        spread(large_df, ["item", "lane"])
        .join(small_df, ["item", "lane"])
        .filter((F.col("small") < F.col("large")) & passes_positional_filter)
        .groupBy(
            F.col("small.name").alias("small"),
            F.col("large.name").alias("large"),
            size_sum.alias("sizes"),
        )
        .count()
        .filter(
            (F.col("count") >= PREFIX_MATCHES)
            | _meets_similarity_threshold(
                F.col("count"), F.col("sizes"), threshold, min_overlap
            )
        )
        .drop("count")
    )


def _count_shared(
    candidates_df: DataFrame, shared_items_df: DataFrame, chunks: int
) -> DataFrame:
    """Compute each pair's intersection size in chunks, so that no row holds an entire large set."""
    chunk_id = F.pmod(F.xxhash64("item"), F.lit(chunks)).alias("chunk")
    item_chunks_df = materialize(
        shared_items_df.groupBy("name", chunk_id).agg(
            F.collect_list("item").alias("items")
        )
    )
    pair_chunks_df = materialize(candidates_df).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    )
    pairs_df = spread(pair_chunks_df, ["small", "large"])
    for side in ("small", "large"):
        side_items_df = item_chunks_df.toDF(side, "chunk", f"{side}_items")
        pairs_df = lookup(
            pairs_df, side_items_df, [side, "chunk"], "inner", key_source=pair_chunks_df
        )
    overlap = F.sum(F.size(F.array_intersect("small_items", "large_items"))).alias(
        "shared"
    )
    return pairs_df.groupBy(candidates_df.columns).agg(overlap)
