from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from proxyledger.llm import queries
from proxyledger.llm.repeats import remove_duplicate_substrings
from proxyledger.llm.suffix_array import build_suffix_array
from tests.comparing import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    make_table_df,
    random_text,
    with_clashing_columns,
    write_corpus,
)


def brute_force(texts, length):
    """Yield the number of removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    for data in encoded_texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        yield sum(removed for removed, _ in groupby(mask)), bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


@given(st.one_of(st.binary(max_size=200), st.text("ab", max_size=200).map(str.encode)))
def test_suffix_array_matches_naive_sort(text):
    assert build_suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    passage = random_text(rng, 200)
    long_text = random_text(rng, 15_000)
    min_length_text = "".join(rng.choices("abcdef", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, rng.randint(0, 90))
            + passage[rng.randint(0, 600) :]
            + random_text(rng, 30)
            for _ in range(12)
        ),
        *[random_text(rng, 150)] * 3,
        f"1{min_length_text}2",
        f"3{min_length_text}4",
        f"5{min_length_text[::-1][:399]}6{min_length_text[::-1][:399]}7",
        "y" * 400,
        "z" * 401,
        "abc" * 3000,
        long_text + long_text[30_000:35_000],
        long_text[100:300],
        long_text[300:600],
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            n_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (n_spans, remaining) in enumerate(brute_force(texts, 400))
        for size in [len((texts[doc_id] or "").encode())]
    ]
    assert (
        collect_sorted(
            queries.repeated_strings(
                spark, write_corpus(tmp_path, documents=make_document_rows(texts))
            )
        )
        == expected
    )


@pytest.mark.parametrize("length, array_bytes", [(1, 1 << 20), (12, 1 << 20), (26, 60)])
def test_result_is_independent_of_skewed_anchor_splitting(
    spark, no_broadcast, length, array_bytes
):
    rng = random.Random(2)
    fragments = ["".join(rng.choices("ab", k=rng.randint(1, 20))) for _ in range(12)]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(60)
    ] + ["q"]
    result = (
        remove_duplicate_substrings(
            make_documents_df(spark, texts), length, array_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(len(row.spans), row.kept) for row in result] == list(
        brute_force(texts, length)
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (None, "abcdefgh"),
        (None, "xxabcdefyy"),
        (1, "klmnop"),
        (1, "klmnop"),
        (2, "qrstuv"),
        (2, "12abcde"),
    ]
    documents = with_clashing_columns(
        make_table_df(spark, "documents", [(*row, None, None, None) for row in rows])
    )
    expected = [
        (None, b"gh"),
        (None, b"xxyy"),
        (1, b""),
        (1, b""),
        (2, b"qrstuv"),
        (2, b"12"),
    ]
    assert collect_sorted(
        remove_duplicate_substrings(documents, 5), "doc_id", "kept"
    ) == sort_rows(expected)
