"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.llm import queries
from proxyledger.llm.arrays import sigmoid
from proxyledger.llm.boosting import (
    fit_calibration,
    fit_trees,
    build_margin_sql,
    predict_margins,
)
from proxyledger.llm.pii import find_personal_data, fit_span_model, redact
from proxyledger.llm.pii_examples import generate_synthetic_examples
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


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 8 <= len(digits) <= 15,
    ),
}


def find_reference_spans(text):
    return {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    }


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    return generate_synthetic_examples(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, *(random_text(rng, 9) for _ in range(200))]
        ),
        examples=10_000,
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_span_model(examples.filter("doc_id < 8000"))


def test_confirmed_spans_match_reference_detectors(spark, tmp_path):
    rng = random.Random(2)
    cards = ["4111111111111111", "4111 1111-1111 1111"]
    fragments = [
        *"@.._-+  (é😀\n1a",
        "0",
        "255",
        "256",
        "a@b.c",
        "1.2.",
        "+1 555 ",
        *cards,
    ]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "0001.2.3.4.5.6.7.8", "x@y.z " * 5000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)]
    corpus_dir = write_corpus(tmp_path, documents=make_document_rows(texts))
    result = queries.personal_data(spark, corpus_dir).orderBy("doc_id").collect()
    for text, row in zip(texts, result, strict=True):
        spans_by_kind = find_reference_spans(text).values()
        spans = [span for kind_spans in spans_by_kind for span in kind_spans]
        assert row[1:6] == (
            *map(len, spans_by_kind),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ), text
        assert set(spans) <= set(row.spans.split(","))


def test_redacts_format_variants_and_preserves_non_pii(spark, model):
    redactions = {
        "😀 write to jane [at] example [dot] org now": "😀 write to [EMAIL] now",
        "reach us on (415) 555-0132 or +1 415 555 0199.": "reach us on [PHONE] or [PHONE].",
        "paid with 3782 822463 10005 from 2001:db8:85a3::8a2e:370:7334": "paid with [CARD] from [IP]",
        "password=9f86d081884c7d659a and a@b.test": "password=[SECRET] and [EMAIL]",
        "phone: 4155550132": "phone: [PHONE]",
        "﻿host 192.0.2.1﻿": "﻿host [IP]﻿",
    }
    non_pii_texts = [None, "", "order 4155550132", "on 2024-03-15 we met at noon. Then"]
    non_pii_texts += ["commit 9f86d081884c7d659a", "v 2.0"]
    rows = [
        (None, text, None, None, None) for text in [*redactions, *non_pii_texts] * 2
    ]
    documents = with_clashing_columns(make_table_df(spark, "documents", rows))
    redacted = redact(documents, model)
    assert redacted.dtypes == documents.dtypes
    assert collect_sorted(redacted, "text") == sort_rows(
        (text,) for text in [*redactions.values(), *non_pii_texts] * 2
    )


def test_held_out_precision_and_recall(examples, model):
    held_out = examples.filter("doc_id >= 8000")
    expected, predicted = (
        set(
            collect_sorted(
                df.select("doc_id", F.inline("spans")), "doc_id", "kind", "start", "end"
            )
        )
        for df in (held_out, find_personal_data(held_out, model))
    )
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_long_repetitive_text_does_not_overflow_stack(spark, model):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "+1" + "(" * 200_000,
    ]
    spans = (
        find_personal_data(make_documents_df(spark, texts), model)
        .select("doc_id", F.inline("spans"))
        .filter("confirmed")
    )
    assert collect_sorted(spans, "doc_id", "kind", "start", "end") == [
        (3, "email", 0, 200_003)
    ]


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(1).integers(0, 6, (500, 3))
    labels = (features[:, 0] > 1) & (features[:, 1] < 3)
    forest = fit_trees(features, labels, trees=10, depth=2)
    assert ((predict_margins(forest, features) > 0) == labels).all()
    margins = create_local_dataframe(
        spark, features.tolist(), "a int, b int, c int"
    ).selectExpr(build_margin_sql(forest, "abc"))
    assert [row[0] for row in margins.collect()] == pytest.approx(
        predict_margins(forest, features)
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(len(log_odds)) < sigmoid(log_odds)
    assert fit_calibration(4 * log_odds - 2, labels) == pytest.approx(
        (0.25, 0.5), abs=0.05
    )
