from __future__ import annotations

import random
import zlib
from functools import cache
from itertools import accumulate, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from proxyledger.llm import queries
from proxyledger.llm.sharding import (
    assign_shards,
    compute_minimax_boundaries,
    write_shards,
)
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_table_df,
    random_text,
    with_clashing_columns,
    write_corpus,
)


def min_shard_capacity(sizes, n_shards):
    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return min_capacity(0, n_shards)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.one_of(st.integers(1, 30), st.integers(1, 900)), max_size=25),
    st.integers(1, 7),
)
def test_boundaries_are_optimal_with_lazily_fetched_groups(sizes, n_shards):
    offsets = list(accumulate(sizes, initial=0))

    def fetch_groups(positions):
        return [
            (start, end)
            for start, end in pairwise(offsets)
            if any(start <= pos <= end for pos in positions)
        ]

    boundaries = compute_minimax_boundaries(offsets[-1], n_shards, [], fetch_groups)
    assert (
        len(boundaries) == n_shards
        and boundaries == sorted(boundaries)
        and set(boundaries) <= set(offsets)
    )
    assert max(
        end - start for start, end in pairwise([*boundaries, offsets[-1]])
    ) == min_shard_capacity(sizes, n_shards)


def test_query_colocates_identical_texts_and_assigns_sequential_slots(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 60)) for _ in range(3000)),
        *[random_text(rng, 30)] * 1500,
    ]
    corpus_dir = write_corpus(tmp_path, documents=make_document_rows(texts))
    rows = queries.balanced_shards(spark, corpus_dir).orderBy("doc_id").collect()
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(*row[:4], row.grown_shard) for row in rows] == [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in enumerate(encoded_texts)
    ]
    assert len({(text, row.shard) for text, row in zip(texts, rows)}) == len(set(texts))
    shards = [[row for row in rows if row.shard == shard] for shard in range(24)]
    assert all(
        shard_rows
        and sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    assert (
        max(sum(row.size for row in shard_rows) for shard_rows in shards)
        == 1500 * rows[-1].size
    )


def test_shards_are_balanced_on_sample_data(spark, data_root):
    shards = queries.balanced_shards(spark, data_root / "sf0.1").groupBy("shard")
    sizes = [size for _, size in shards.sum("size").collect()]
    assert len(sizes) == 24 and max(sizes) < 1.1 * min(sizes)


def test_write_shards_handles_duplicate_rows_and_fewer_groups_than_shards(
    spark, tmp_path
):
    rows = [
        (1, "a" * 1_000_000),
        (1, "a" * 1_000_000),
        (None, None),
        (None, None),
        (2, ""),
    ]
    documents = with_clashing_columns(
        make_table_df(spark, "documents", [(*row, None, None, None) for row in rows])
    )
    sharded = assign_shards(documents, 5)
    assert sorted(sharded.columns) == sorted(documents.columns)
    write_shards(sharded, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot", "size", "group"
    ) == [
        (0, 0, 1_000_008, "theirs"),
        (0, 1, 1_000_008, "theirs"),
        (1, 0, 8, "theirs"),
        (1, 1, 8, "theirs"),
        (1, 2, 8, "theirs"),
    ]
