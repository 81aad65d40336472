"""Detect and redact PII using high-recall candidate generation, boosted trees and calibrated thresholds.

Spans that match a strict pattern and pass its validator are always accepted. Looser patterns generate
many more candidates, which may overlap those spans and each other. Boosted trees score the candidates on
format and context features, and a span is accepted if its calibrated probability reaches the threshold for
its kind. The trees are fitted on a bounded sample and compiled to SQL, so inference uses only DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.llm.arrays import sigmoid
from proxyledger.llm.boosting import (
    Tree,
    fit_calibration,
    fit_trees,
    build_margin_sql,
    predict_margins,
)
from proxyledger.llm.corpus import (
    slice_byte_ranges,
    document_key,
    unpack_with_text,
    pack_row,
    text_or_empty,
    working_space,
)
from proxyledger.llm.pii_candidates import KINDS, find_candidate_spans, span_features
from proxyledger.sources.scratch import materialize

# Hold out about one in N labelled documents for calibration.
HOLDOUT_EVERY = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over `span_features`, with calibration coefficients and a probability threshold per kind."""

    forest: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_span_model(
    labelled: DataFrame,
    precision: float = 0.98,
    sample_size: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 4,
) -> SpanModel:
    """Fit a model on at most `sample_size` hash-sampled candidates from (doc_id, text, spans).

    `spans` lists the `kind`, `start` and `end` of all PII in a text, and a candidate is positive if it
    matches one exactly. Each kind's threshold is the lowest probability, at least 0.5, that achieves
    `precision` on its holdout candidates. If none does, the model predicts no spans of that kind.
    """
    features = span_features()
    key = document_key("text").alias("key")
    with working_space(labelled.sparkSession):
        labelled = materialize(
            labelled.select(key, text_or_empty().alias("text"), "spans")
        )
        join_keys = ["key", "kind", "start", "end"]
        ground_truth = (
            labelled.select("key", F.inline("spans"))
            .select(*join_keys, F.lit(1).alias("is_right"))
            .distinct()
        )
        candidates = find_candidate_spans(labelled).join(
            ground_truth, join_keys, "left"
        )
        is_holdout = (F.pmod(F.xxhash64("key"), HOLDOUT_EVERY) == 0).cast("int")
        sample = candidates.orderBy(F.xxhash64(*join_keys)).limit(sample_size)
        rows = sample.select(
            F.array(is_holdout, F.zeroifnull("is_right"), *features.values())
        ).collect()
    dataset = np.array(sorted(row[0] for row in rows), float).reshape(
        -1, len(features) + 2
    )
    training = dataset[dataset[:, 0] == 0]
    holdout = dataset[dataset[:, 0] == 1]
    forest = fit_trees(training[:, 2:], training[:, 1], n_trees, max_depth)
    margins = predict_margins(forest, holdout[:, 2:])
    labels = holdout[:, 1] == 1
    slope, intercept = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    kind_masks = {
        kind: holdout[:, 2 + list(features).index(f"is_{kind}")] == 1 for kind in KINDS
    }
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], precision)
        for kind, mask in kind_masks.items()
    }
    return SpanModel(forest, slope, intercept, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and `spans` (`start`, `end`, `kind`, `confirmed`, `chance`) in text order for each input row.

    Offsets are zero-based, end-exclusive and measured in code points. Confirmed spans are always kept, even
    if they overlap; a predicted span is dropped if another span contains it. A null or empty text has no spans.
    """
    return _with_spans(documents, F.struct("doc_id").alias("row"), model).select(
        "row.doc_id", "spans"
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`. Keep all rows; null text stays null."""
    text = F.col("row.text")
    outer_spans = F.filter("spans", lambda span: span["end"] > span["covered"])
    annotated = _with_spans(documents, pack_row(), model).select(
        "row", outer_spans.alias("spans")
    )
    placeholders = F.transform(
        "spans.kind", lambda kind: F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    )
    gap_starts = F.array_prepend("spans.end", 0)
    gap_ends = F.array_append("spans.start", F.length(text))
    parts = F.zip_with(
        _slice_text_ranges(text, gap_starts, gap_ends),
        placeholders,
        lambda gap, placeholder: F.concat_ws("", gap, placeholder),
    )
    return unpack_with_text(
        annotated, F.when(F.size("spans") > 0, F.array_join(parts, "")).otherwise(text)
    )


def _slice_text_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Slice `text` by code point ranges. Fixed-width UTF-32 avoids scanning from the start for each slice."""
    byte_offsets = (
        F.transform(offsets, lambda offset: 4 * offset) for offsets in (starts, ends)
    )
    bom = F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be"))
    segments = slice_byte_ranges(F.encode(text, "UTF-32"), *byte_offsets)
    return F.transform(
        segments, lambda segment: F.decode(F.concat(bom, segment), "UTF-32")
    )


def _with_spans(documents: DataFrame, row: Column, model: SpanModel) -> DataFrame:
    """Return `row` with its detected `spans`. A span's `covered` is the maximum end offset of the preceding spans."""
    key = document_key("text").alias("key")
    with working_space(documents.sparkSession) as persist_result:
        scored = materialize(
            _score_candidates(
                find_candidate_spans(
                    documents.select(key, text_or_empty().alias("text"))
                ),
                model,
            )
        )
        thresholds = F.create_map(
            *(F.lit(item) for pair in model.thresholds.items() for item in pair)
        )
        accepted = scored.filter(
            F.col("confirmed") | (F.col("chance") >= thresholds[F.col("kind")])
        )
        span_window = Window.partitionBy("key").orderBy(
            "start", *map(F.desc, ("end", "confirmed", "chance")), "kind"
        )
        max_previous_end = F.zeroifnull(
            F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        selected = accepted.withColumn("covered", max_previous_end).filter(
            F.col("confirmed") | (F.col("end") > F.col("covered"))
        )
        span = F.struct("start", "end", "kind", "confirmed", "chance", "covered")
        spans = persist_result(
            selected.groupBy("key").agg(
                F.sort_array(F.collect_list(span)).alias("spans")
            )
        )
    return (
        documents.select(key, row)
        .join(spans, "key", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def _score_candidates(candidates: DataFrame, model: SpanModel) -> DataFrame:
    features = span_features()
    log_odds = (
        model.slope * F.expr(build_margin_sql(model.forest, list(features)))
        + model.intercept
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("chance")
    return candidates.withColumns(features).select(
        "key", "kind", "start", "end", "confirmed", probability
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        if (accepted := probabilities >= threshold).any() and labels[
            accepted
        ].mean() >= precision:
            return float(threshold)
    return math.inf
