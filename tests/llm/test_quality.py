from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.llm import queries
from proxyledger.llm.corpus import read_table
from proxyledger.llm.quality import (
    RiskConfig,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
)
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_table_df,
    random_text,
    with_clashing_columns,
    split_words,
    write_corpus,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(
    spark, tmp_path
):
    rng = random.Random(1)
    passage = random_text(rng, 25)
    long_text = random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(
                rng.choices([*"abB  \n", "\r\n", "#|", "😀"], k=rng.randint(0, 400))
            )
            for _ in range(80)
        ),
        random_text(rng, 49),
        random_text(rng, 50),
        f"{passage} {random_text(rng, 50)} {passage}",
        f"{passage} {random_text(rng, 49)} {passage}",
        f"{long_text}\n{long_text}",
        "a a a a",
    ]
    result = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert [row[:8] for row in collect_sorted(result)] == [
        (doc_id, *brute_force(text)) for doc_id, text in enumerate(texts)
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (1, 100), (7, 7), (12, 300), (950, 20_000)]
    actual = (
        create_local_dataframe(spark, cases, "k long, n long")
        .select(binomial_cdf(F.col("k"), F.col("n"), 0.05))
        .collect()
    )
    expected = [
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(
        list(map(float, expected)), rel=1e-8
    )


def test_calibrated_cutoffs_bound_false_rejection_rate(spark):
    """Good documents have a known `excess` distribution. Bad ones overlap it, which favors overly strict cutoffs."""
    rng = random.Random(2)
    labels = [(doc_id, doc_id % 2, None) for doc_id in range(40_000)]
    rows = [
        (doc_id, doc_id // 1000, 2 ** rng.uniform(-2, 2) * (1 if is_good else 2), False)
        for doc_id, is_good, _ in labels
    ]
    metrics = create_local_dataframe(
        spark, rows, "doc_id long, stratum int, excess double, base_failed boolean"
    )
    cutoffs = calibrate_cutoffs(
        metrics, make_table_df(spark, "labels", labels), RiskConfig(0.1, 0.95)
    ).collect()
    assert len(cutoffs) == 40
    assert all(
        (2 - math.log2(row.cutoff)) / 4 <= 0.1 and row.p_value <= 0.05 / 40
        for row in cutoffs
    )
    assert any(row.good_rejected for row in cutoffs) and all(
        row.bad_rejected > 90 for row in cutoffs
    )


def test_strata_with_few_labels_get_no_cutoff(spark):
    rng = random.Random(3)
    strata = ["en"] * 150 + [None] * 150 + ["rare"] * 30
    texts = [
        random_text(rng, 60).replace(" ", " " if doc_id % 10 else "## ")
        for doc_id in range(len(strata))
    ]
    rows = [
        (doc_id, texts[doc_id], lang, None, None) for doc_id, lang in enumerate(strata)
    ]
    labels = [
        (doc_id, int(doc_id % 10 > 0), None) for doc_id in range(len(rows))
    ] * 4 + [(None, 1, 1), (1, None, None)]
    documents = with_clashing_columns(
        make_table_df(spark, "documents", rows + rows[300:] * 4)
    )
    evaluated = evaluate_quality(documents, make_table_df(spark, "labels", labels))
    assert evaluated.count() == documents.count()
    assert collect_sorted(evaluated.filter("not kept"), "doc_id", "worst_rule") == [
        (doc_id, "symbols") for doc_id in range(0, 300, 10)
    ]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    documents, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), 4) == 0
    evaluated = evaluate_quality(documents, labels.filter(~is_held_out)).filter(
        "not base_failed"
    )
    evaluated = evaluated.join(labels.filter(is_held_out), "doc_id")
    pass_rates = dict(
        evaluated.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
