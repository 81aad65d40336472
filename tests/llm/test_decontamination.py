from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from proxyledger.llm import queries
from proxyledger.llm.arrays import ASCII_NON_ALPHANUMERIC, TokenizedTexts
from proxyledger.llm.decontamination import (
    OverlapConfig,
    NgramIndex,
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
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
    write_corpus,
)


def brute_force(texts, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in enumerate(map(tokenize, texts)):
        matches = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        n_matched_words = len(
            {position for span in matches for position in range(*span)}
        )
        ids = sorted(
            {
                str(id_)
                for start, end in matches
                for id_ in ngram_index[words[start:end]]
                if id_ is not None
            }
        )
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        yield doc_id, len(words), n_matched_words, len(
            ids
        ), digest, n_matched_words > 0 and 20 * n_matched_words >= len(words)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    items = [(item_id, random_text(rng, 30)) for item_id in range(8, 14)]
    items += [
        (2, items[0][1]),
        (3, "Short, Item!"),
        (3, "same id"),
        (4, None),
        (5, "?!"),
        (None, "no id here"),
    ]
    ngram = " ".join(items[1][1].split()[5:18])
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, 50)} {items[i][1][rng.randint(0, 120) :]} {items[i + 1][1]}"
            for i in range(5)
        ),
        f"{random_text(rng, 247)} {ngram}",
        f"{random_text(rng, 248)} {ngram}",
        ngram.title().replace(" ", "_--\n"),
        ngram.rpartition(" ")[0],
        ngram.rpartition(" ")[2],
        "a SHORT item, no id here, same id",
        f"{random_text(rng, 200_000)} {ngram}",
    ]
    return texts, items


def test_query_matches_brute_force(spark, tmp_path, corpus):
    texts, items = corpus
    folder = write_corpus(
        tmp_path, documents=make_document_rows(texts), benchmark=items
    )
    assert collect_sorted(queries.benchmark_contamination(spark, folder)) == list(
        brute_force(texts, items)
    )


def test_multi_pass_matches_single_pass_when_benchmark_exceeds_broadcast_limit(
    spark, corpus
):
    documents = make_documents_df(spark, corpus[0][:-1])
    benchmark = make_table_df(spark, "benchmark", corpus[1])
    multi_pass_df = find_contamination(
        documents, benchmark, OverlapConfig(index_bytes=500)
    )
    assert collect_sorted(multi_pass_df) == collect_sorted(
        find_contamination(documents, benchmark)
    )


def test_removes_contaminated_passages_or_documents(spark):
    rows = [
        (1, "é, The Answer; is 42!", 21),
        (1, "é, The Answer; is 42!", 21),
        (None, "clean", -1),
        (2, None, None),
    ]
    full_rows = [(doc_id, text, None, None, n_chars) for doc_id, text, n_chars in rows]
    documents = with_clashing_columns(make_table_df(spark, "documents", full_rows))
    benchmark = make_table_df(spark, "benchmark", [(1, "the answer is")])
    cleaned_df = remove_benchmark_passages(documents, benchmark)
    filtered_df = drop_contaminated(documents, benchmark)
    assert cleaned_df.dtypes == filtered_df.dtypes == documents.dtypes
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_chars") == sort_rows(
        [(1, "é,  42!", 7)] * 2 + rows[2:]
    )
    assert collect_sorted(filtered_df, "doc_id", "text", "n_chars") == sort_rows(
        rows[2:]
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda tokens: np.zeros(len(tokens.starts), np.uint64)
    )
    index = NgramIndex(["a", "b"], [b"one two", b"three four"], window_words=2)
    tokens = TokenizedTexts.split(
        [b"five six", b"zero three four"], ASCII_NON_ALPHANUMERIC
    )
    assert list(index.occurrences(tokens)) == [(1, slice(3, 5), {"b"})]
