from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from proxyledger.llm import queries
from proxyledger.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    build_mixed_blocks,
    build_mixed_documents,
    permute_indexes,
    plan_mix,
    count_sampled_words,
)
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_table_df,
    random_text,
    with_clashing_columns,
    split_words,
    write_corpus,
)

RECIPE = MixConfig(
    weights={"a": 1, "b": 4, None: 2},
    total_share=1.1,
    max_epochs=2,
    block_words=16,
    shard_blocks=10,
)


def reference_capped_allocation(sizes, weights, total, max_epochs):
    """Allocate the total by weight, repeatedly capping sources at `max_epochs` and redistributing the remainder."""
    capped = set()
    while True:
        remaining = total - sum(max_epochs * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            name: (
                max_epochs * sizes[name]
                if name in capped
                else remaining * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {
                name for name in sizes if targets[name] > max_epochs * sizes[name]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def documents(spark):
    """Create documents in which every word is unique and encodes its document ID."""
    rng = random.Random(1)
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(rng.randint(0, 70)))
        for doc_id in range(120)
    ]
    rows = [
        (doc_id, text, None, ["a", "a", "b", None, "unlisted"][doc_id % 5], len(text))
        for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(
        make_table_df(
            spark, "documents", [*rows, rows[2], (None, None, None, "a", None)]
        )
    )


def test_query_meets_source_targets_within_epoch_cap(spark, tmp_path):
    rng = random.Random(2)
    sources = ["", "Z", "a", "src10", "src2", "é", "￿", "😀", None]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
        *(random_text(rng, rng.randint(1, 900)) for _ in range(150)),
    ]
    rows = [
        (doc_id, text, None, rng.choice(sources[1:]) if text else "", None)
        for doc_id, text in enumerate(texts)
    ]
    sizes = {
        source: sum(len(split_words(row[1])) for row in rows if row[3] == source)
        for source in sources
    }
    targets = reference_capped_allocation(
        sizes, dict(zip(sources, [3, 1, 2] * 3)), 1.5 * sum(sizes.values()), 2
    )
    mixed = (
        queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (doc_id, len(split_words(text)), sizes[source], pytest.approx(targets[source]))
        for doc_id, text, _, source, _ in rows
    ]
    assert [row[:4] for row in mixed] == expected
    assert all(0 <= row.taken <= 2 * row.size for row in mixed)
    for source in sources:
        assert sum(row.taken for row in mixed if row.source == source) == pytest.approx(
            targets[source], abs=0.51
        )


def test_blocks_and_documents_contain_exactly_the_sampled_words(documents):
    plan = plan_mix(documents, RECIPE)
    blocks = build_mixed_blocks(documents, plan).collect()
    mixed_df = build_mixed_documents(documents, plan)
    word_counts = Counter(word for block in blocks for word in block.words)
    assert set(word_counts.values()) == {1, 2}
    sampled_counts = {
        row.doc_id: row.taken
        for row in count_sampled_words(plan).collect()
        if row.taken
    }
    assert (
        Counter(int(word.partition(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 10) for i in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 5
    assert {block.source for block in blocks} == {"a", "b", None}
    assert mixed_df.dtypes == documents.dtypes
    rows = mixed_df.collect()
    assert Counter(word for row in rows for word in row.text.split()) == word_counts
    assert all(row.n_chars == len(row.text) for row in rows)


def test_plan_is_deterministic_and_source_counts_vary_by_shard(documents):
    pieces = plan_mix(documents, RECIPE).pieces
    assert collect_sorted(pieces) == collect_sorted(
        plan_mix(documents.repartition(5), RECIPE).pieces
    )
    counts = Counter(
        shard
        for shard, _ in set(
            collect_sorted(pieces.filter("source = 'b'"), "shard", "slot")
        )
    )
    assert len(set(counts.values())) > 2


def test_targets_respect_epoch_cap_when_total_is_unreachable():
    assert allocate_capped_targets(
        [10, 100, 0, 50], [1, 1, 1, 0], total_share=3, max_epochs=2
    ) == [20, 200, 0, 0]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_permutations_contain_every_index_once(count):
    keys = (np.full(count, key, np.uint64) for key in (7, 99))
    first, second = (
        permute_indexes(np.arange(count), np.full(count, count), key) for key in keys
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 16 or (first != second).mean() > 0.5
