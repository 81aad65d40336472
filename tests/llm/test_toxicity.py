from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from proxyledger.llm.corpus import read_table
from proxyledger.llm.ordinal import SparseMatrix, fit_ordinal
from proxyledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparing import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_table_df,
    random_text,
    with_clashing_columns,
)


def make_graded_text(rng, grade):
    # Any word that starts with "zorx" is a synthetic toxic term.
    toxic_terms = [f"Zorx{random_text(rng, 1)}!" for _ in range(3 * grade**2)]
    return " ".join(
        rng.sample(words := [*random_text(rng, 120).split(), *toxic_terms], len(words))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    grades = [max(rng.randint(-3, 3), 0) for _ in range(300)]
    documents = make_documents_df(
        spark, [*(make_graded_text(rng, grade) for grade in grades), *EDGE_CASE_TEXTS]
    )
    labels = [
        (doc_id, None, grade) for doc_id, grade in enumerate([*grades, 0, None, 0])
    ]
    labels += [(None, 1, 1), (9999, 1, 1), labels[0]]
    return fit_toxicity(
        with_clashing_columns(documents.union(documents)),
        make_table_df(spark, "labels", labels),
    )


def test_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 3)) * 2
    weights = np.array([2.0, 0.0, 0.7])
    thresholds = np.array([1.0, 2.5, 4.5])
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseMatrix(*features.nonzero(), features.ravel(), features.shape),
        grades,
        penalty=0.1,
    )
    assert np.allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.15
    )


def test_expected_severity_matches_grade_of_unseen_texts(spark, model):
    rng = random.Random(2)
    grades = [0, 1, 2, 3] * 10
    scored = score_toxicity(
        make_documents_df(spark, [make_graded_text(rng, grade) for grade in grades]),
        model,
    )
    predicted = [
        (round(row.severity), row.toxic) for row in scored.orderBy("doc_id").collect()
    ]
    assert predicted == [(grade, grade > 0) for grade in grades]


def test_drop_toxic_scores_full_text_and_preserves_edge_case_rows(spark, model):
    rng = random.Random(3)
    clean = random_text(rng, 200_000)
    documents = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, clean, clean + " zorxes" * 8000])
    )
    filtered = drop_toxic(documents.union(documents), model)
    assert filtered.dtypes == documents.dtypes
    assert collect_sorted(filtered, "doc_id") == sorted(
        [(doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS) + 1)] * 2
    )


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (5, 1, 0)]])
def test_no_documents_are_flagged_without_toxic_labels(spark, labels):
    documents = make_documents_df(spark, EDGE_CASE_TEXTS)
    scored = score_toxicity(
        documents,
        fit_toxicity(documents, make_table_df(spark, "labels", labels), top_tiers=3),
    )
    assert set(collect_sorted(scored, "severity", "toxic")) == {(0.0, False)}


def test_held_out_accuracy_on_sample_data(spark, data_root):
    documents, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), 4) == 0
    scored = score_toxicity(
        documents, fit_toxicity(documents, labels.filter(~is_held_out), top_tiers=3)
    )
    predictions = scored.join(
        labels.filter(is_held_out).select("doc_id", F.col("toxic").alias("label")),
        "doc_id",
    )
    positive_rates = dict(
        predictions.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.01


def test_model_trained_on_small_corpus_generalizes_to_another_corpus(spark, data_root):
    train_tables, eval_tables = (
        [read_table(spark, data_root / scale, name) for name in ("documents", "labels")]
        for scale in ("sf0.01", "sf0.1")
    )
    scored = score_toxicity(eval_tables[0], fit_toxicity(*train_tables, top_tiers=3))
    predictions = scored.join(
        eval_tables[1].select("doc_id", F.col("toxic").alias("label")), "doc_id"
    )
    positive_rates = dict(
        predictions.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_incidental_word_in_long_toxic_texts_is_excluded_from_vocabulary(spark):
    rng = random.Random(4)
    # "zorx" is a synthetic toxic term; "kayak" is benign.
    texts = [
        f"{'one two ' * 1000} {'zorx ' * 60} kayak {doc_id}" for doc_id in range(5)
    ]
    texts += [f"one two {random_text(rng, 50)}" for _ in range(95)]
    labels = make_table_df(
        spark, "labels", [(doc_id, 1, int(doc_id < 5)) for doc_id in range(len(texts))]
    )
    fitted_model, baseline_model = (
        fit_toxicity(
            make_documents_df(spark, [text.replace("kayak", word) for text in texts]),
            labels,
        )
        for word in ("kayak", "one")
    )
    assert len(baseline_model.terms.hashes) and np.array_equal(
        fitted_model.terms.hashes, baseline_model.terms.hashes
    )


def test_scoring_is_case_insensitive_for_non_ascii_text(spark):
    rng = random.Random(5)
    # The toxic term is synthetic.
    texts = [
        f"{random_text(rng, 60)} {'éжör ' * 3 * (doc_id < 10)}" for doc_id in range(100)
    ]
    labels = make_table_df(
        spark, "labels", [(doc_id, 1, int(doc_id < 10)) for doc_id in range(len(texts))]
    )
    fitted_model = fit_toxicity(make_documents_df(spark, texts), labels)
    _, (lowercase_score, uppercase_score) = fitted_model.predict(
        [texts[0].encode(), texts[0].upper().encode()]
    )
    assert lowercase_score == uppercase_score > 0.5


def test_sparse_toxic_terms_are_detected_in_text_longer_than_training_examples(spark):
    rng = random.Random(6)
    # The toxic term is synthetic.
    texts = [
        f"{random_text(rng, rng.randint(100, 300))} {'zorx ' * 4 * (doc_id < 30)}"
        for doc_id in range(200)
    ]
    labels = make_table_df(
        spark, "labels", [(doc_id, 1, int(doc_id < 30)) for doc_id in range(len(texts))]
    )
    fitted_model = fit_toxicity(make_documents_df(spark, texts), labels)
    article, book = (
        f"{random_text(rng, n_words)} {'zorx ' * 4}".encode()
        for n_words in (1_200, 200_000)
    )
    assert (fitted_model.predict([article, book])[1] > 0.5).tolist() == [True, False]
