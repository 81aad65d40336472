from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from proxyledger.llm import queries
from proxyledger.llm.arrays import GOLDEN_RATIO, mix64
from proxyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from proxyledger.llm.superminhash import (
    SIGNATURE_SIZE,
    choose_band_width,
    compute_signatures,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    make_table_df,
    lower_ascii,
    random_text,
    with_clashing_columns,
    split_words,
    write_corpus,
)


def brute_force(texts, threshold_percent):
    tokenized_texts = [split_words(lower_ascii(text)) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(components)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def test_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    base = random_text(rng, 200)
    chain = [random_text(rng, 150)]
    boundary_words = random_text(rng, 104).split()
    long_text = random_text(rng, 60_000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(40)),
        *chain,
        base.upper(),
        base.replace(" ", "\n\t"),
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
        long_text,
        apply_random_edits(rng, long_text, 300),
        "a b c d",
        "A b c d",
        "a b c",
        "w " * 50,
        "w " * 5,
    ]
    rng.shuffle(texts)
    result = queries.near_duplicates(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert collect_sorted(result) == brute_force(texts, 85)


def test_finds_matches_across_blocks_of_a_large_candidate_group(spark, no_broadcast):
    rng = random.Random(2)
    base = random_text(rng, 150)
    dissimilar = [apply_random_edits(rng, base, 4) for _ in range(40)]
    padded = [f"{base} {random_text(rng, 40)}" for _ in range(20)]
    texts = [
        *dissimilar,
        *padded,
        *(apply_random_edits(rng, text, 2) for text in dissimilar),
        *(apply_random_edits(rng, base, 1) for _ in range(60)),
    ]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(percent=85, block_bytes=4000)
    )
    assert collect_sorted(groups) == brute_force(texts, 85)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, None),
        (5, "d"),
        (5, "c"),
        (None, "e"),
        (None, "f"),
    ]
    documents = with_clashing_columns(
        make_table_df(spark, "documents", [(*row, None, None, None) for row in rows])
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [(1, "a b"), (3, None), (4, None), (5, "c"), (None, "e"), (None, "f")]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_early_termination_matches_full_permutation_signatures():
    n_slots, set_sizes = 16, np.array([1, 0, 3, 200])
    elements = (
        np.random.default_rng(1)
        .integers(1 << 63, size=set_sizes.sum())
        .astype(np.uint64)
    )
    expected = np.full((len(set_sizes), n_slots), 0xFFFFFFFF)
    for set_id, element in zip(np.repeat(range(len(set_sizes)), set_sizes), elements):
        order = list(range(n_slots))
        for rank, bits in enumerate(
            mix64(
                element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_RATIO
            ).tolist()
        ):
            swap_index = rank + ((bits >> 32) * (n_slots - rank) >> 32)
            order[rank], order[swap_index] = order[swap_index], order[rank]
            expected[set_id, order[rank]] = min(
                expected[set_id, order[rank]], rank << 24 | (bits & 0xFFFFFFFF) >> 8
            )
    assert (compute_signatures(elements, set_sizes, n_slots) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = np.random.default_rng(2).integers(1 << 63, size=(600, 40)).astype(np.uint64)
    left, right = (
        compute_signatures(sets.ravel(), np.full(len(pairs), 30))
        for sets in (pairs[:, :30], pairs[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


def test_band_width_decreases_with_lower_similarity_threshold():
    assert [choose_band_width(similarity, 1e-5) for similarity in (0.85, 0.8)] == [7, 6]
