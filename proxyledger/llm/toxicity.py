"""Score document toxicity with a cumulative-link ordinal regression on sparse text features.

A text's terms are its words and their byte prefixes, which match inflected and unseen forms. Spark
counts terms in a bounded sample of labelled documents and selects those associated with toxicity; the
regression is fitted on that small matrix. Scoring reads each full text once and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    HashSet,
    TokenizedTexts,
    mix64,
    iter_text_slices,
)
from proxyledger.llm.corpus import document_key, sample_by_id, working_space
from proxyledger.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from proxyledger.sources.scratch import materialize

PREFIX_BYTES = range(3, 8)
# G-test critical value: a term independent of the labels exceeds it with a probability of at most about 1%.
MIN_G_STATISTIC = 6.6
# In a large sample even common terms are significant, so also require this toxic-to-clean frequency ratio.
MIN_LIFT = 3
# Term presence is quantized to this many integer steps, so that sums do not depend on summation order.
PRESENCE_STEPS = 64
# Added to each text's word count for length normalization; roughly the length of a typical document.
PIVOT_WORDS = 900

_ENCODED_SCHEMA = "key binary, grade int, terms array<long>, values array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: term weights, the sorted `grades`, and a threshold between each pair of adjacent grades."""

    terms: HashSet
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and its probability of a grade above 0."""
        exceedance = exceedance_probabilities(
            _extract_features(texts, self.terms).times(self.weights), self.thresholds
        )
        probabilities = -np.diff(exceedance, axis=1, prepend=1, append=0)
        return probabilities @ self.grades, probabilities @ (self.grades > 0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    top_tiers: int = 1,
    sample_size: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model on at most `sample_size` labelled documents, sampled by a hash of `doc_id`.

    `grade_column` in `labels` is 0 for non-toxic documents and increases with severity. Binary labels
    carry no severity information; for those, `top_tiers` splits the highest grade into that many
    quantile bins, by each document's weighted density of discriminative terms.

    Labels with a null id or grade are ignored. Texts are deduplicated, keeping their highest grade.
    With fewer than two distinct grades, the model predicts the only observed grade, or 0 if there is none.
    """
    with working_space(documents.sparkSession):
        grade_labels = labels.select(
            "doc_id", F.col(grade_column).cast("int").alias("grade")
        )
        sample = _sample_labelled_documents(documents, grade_labels, sample_size)
        terms = HashSet(_select_discriminative_terms(sample, max_terms))
        table = (
            sample.mapInArrow(partial(_encode_features, terms), _ENCODED_SCHEMA)
            .toArrow()
            .sort_by("key")
            .combine_chunks()
        )
    grades = table["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return ToxicityModel(
            terms,
            np.zeros(len(terms.hashes)),
            np.zeros(0),
            np.array([grades.max(initial=0)]),
        )
    columns = table["terms"].chunk(0)
    values = table["values"].chunk(0)
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    features = SparseMatrix(*coo_arrays, (len(grades), len(terms.hashes)))
    model = _fit_model(terms, features, grades, penalty)
    if top_tiers > 1:
        density = features.times(model.weights)
        is_top_grade = grades == grades.max()
        tiers = np.searchsorted(
            np.quantile(density[is_top_grade], np.arange(1, top_tiers) / top_tiers),
            density,
        )
        model = _fit_model(terms, features, grades + is_top_grade * tiers, penalty)
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `severity` (the expected grade), `toxic_chance` and a `toxic` flag for each input row.

    A text that is null or contains no words has no terms, and gets the model's lowest severity.
    """
    scored = documents.select(
        "doc_id", _build_prediction_column(model).alias("prediction")
    ).select("doc_id", "prediction.*")
    return scored.withColumn("toxic", F.col("toxic_chance") > threshold)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, leaving the rest unchanged."""
    return documents.filter(
        _build_prediction_column(model)["toxic_chance"] <= threshold
    )


def _build_prediction_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("severity double, toxic_chance double")
    def predict_severity(texts: pa.Array) -> pa.Array:
        predictions = np.empty((2, len(texts)))
        for row_slice, text_batch in iter_text_slices(texts):
            predictions[:, row_slice] = model.predict(text_batch)
        return pa.StructArray.from_arrays(
            list(predictions), ["severity", "toxic_chance"]
        )

    return predict_severity("text")


def _fit_model(
    terms: HashSet, features: SparseMatrix, grades: np.ndarray, penalty: float
) -> ToxicityModel:
    levels, ranks = np.unique(grades, return_inverse=True)
    return ToxicityModel(terms, *fit_ordinal(features, ranks, penalty), levels)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    max_grades = labels.dropna().groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_labels = materialize(
        documents.select("doc_id").join(max_grades, "doc_id").distinct()
    )
    sampled_labels = sample_by_id(matched_labels, sample_size)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    key = F.min(document_key("text")).alias("key")
    return materialize(texts.groupBy("text").agg(key, F.max("grade").alias("grade")))


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most significantly overrepresented in toxic documents, by a G-test on document counts.

    A document contributes a fractional count for a term with low density. Otherwise a few long toxic
    texts would make every rare word that they happen to share look significant.
    """
    labelled_texts = sample.select("text", (F.col("grade") > 0).alias("flagged"))
    n_toxic, n_clean = labelled_texts.select(
        F.count_if("flagged"), F.count_if(~F.col("flagged"))
    ).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint64)
    partial_counts = labelled_texts.mapInArrow(
        _count_terms, "term long, toxic long, clean long"
    )
    doc_frequencies = (
        (F.sum(label) / PRESENCE_STEPS).alias(label) for label in ("toxic", "clean")
    )
    counts = partial_counts.groupBy("term").agg(*doc_frequencies)

    def compute_partial_g(toxic_count: Column, clean_count: Column) -> Column:
        pooled_rate = (toxic_count + clean_count) / (n_toxic + n_clean)
        cells = (toxic_count, n_toxic), (clean_count, n_clean)
        return sum(
            F.when(
                observed > 0, 2 * observed * F.log(observed / (pooled_rate * n_docs))
            ).otherwise(0.0)
            for observed, n_docs in cells
        )

    g_statistic = compute_partial_g(F.col("toxic"), F.col("clean")) + compute_partial_g(
        n_toxic - F.col("toxic"), n_clean - F.col("clean")
    )
    high_lift_terms = counts.filter(
        F.col("toxic") * n_clean > MIN_LIFT * F.col("clean") * n_toxic
    )
    top_terms = (
        high_lift_terms.filter(g_statistic >= MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)


def _words(texts: list[bytes]) -> TokenizedTexts:
    """Tokenize texts after Unicode lowercasing, so that terms are case-insensitive in every script."""
    return TokenizedTexts.split(
        [text.decode(errors="replace").lower().encode() for text in texts],
        ASCII_NON_ALPHANUMERIC,
    )


def _iter_term_hashes(tokens: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield an array of per-token hashes for whole words, then one for each prefix length."""
    yield tokens.hashes()
    prefixes = tokens.prefixes(max(PREFIX_BYTES))
    for length in PREFIX_BYTES:
        yield mix64(prefixes << np.uint64(64 - 8 * length) | np.uint64(length))


def _term_density(
    term_counts: np.ndarray, n_words: np.ndarray, pivot_words: int = 0
) -> np.ndarray:
    """Return log1p of the term frequency per 100 words, adding `pivot_words` to both 100 and `n_words`."""
    return np.log1p((100 + pivot_words) * term_counts / (n_words + pivot_words))


def _extract_features(texts: list[bytes], terms: HashSet) -> SparseMatrix:
    """Compute each text's term densities with pivoted length normalization (Singhal, Buckley and Mitra, 1996).

    In a text of typical length the raw count dominates, so harmless padding does not hide a few
    insults. In a very long text the rate dominates, so incidental matches do not accumulate.
    """
    tokens = _words(texts)
    n_columns = max(len(terms.hashes), 1)
    flat_indices = [
        tokens.text_of(token_idx) * n_columns + term_idx
        for token_idx, term_idx in map(terms.find, _iter_term_hashes(tokens))
    ]
    cells, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(cells, n_columns)
    densities = _term_density(counts, tokens.counts[rows], PIVOT_WORDS)
    return SparseMatrix(rows, columns, densities, (len(texts), len(terms.hashes)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            tokens = _words(texts)
            token_doc_idx = np.repeat(np.arange(len(texts)), tokens.counts)
            is_toxic = batch["flagged"][row_slice].to_numpy(zero_copy_only=False)
            for hashes in _iter_term_hashes(tokens):
                terms, token_term_idx = np.unique(hashes, return_inverse=True)
                cells, term_counts = np.unique(
                    token_term_idx * len(texts) + token_doc_idx, return_counts=True
                )
                term_idx, doc_idx = np.divmod(cells, len(texts))
                presence = np.rint(
                    PRESENCE_STEPS
                    * np.minimum(_term_density(term_counts, tokens.counts[doc_idx]), 1)
                )
                toxic_counts, clean_counts = (
                    np.bincount(
                        term_idx, presence * (is_toxic[doc_idx] == label)
                    ).astype(np.int64)
                    for label in (True, False)
                )
                yield pa.record_batch(
                    {
                        "term": terms.view(np.int64),
                        "toxic": toxic_counts,
                        "clean": clean_counts,
                    }
                )


def _encode_features(
    terms: HashSet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            features = _extract_features(texts, terms)
            offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][row_slice],
                    "grade": batch["grade"][row_slice],
                    "terms": pa.ListArray.from_arrays(offsets, features.columns),
                    "values": pa.ListArray.from_arrays(offsets, features.values),
                }
            )
