"""Corpus queries that run each operator with its production settings on full tables from a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.llm.corpus import read_table, text_or_empty
from proxyledger.llm.decontamination import find_contamination
from proxyledger.llm.mixing import MixConfig, plan_mix, count_sampled_words
from proxyledger.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from proxyledger.llm.pii import find_personal_data, fit_span_model
from proxyledger.llm.pii_candidates import VALIDATED_KINDS, KINDS
from proxyledger.llm.pii_examples import generate_synthetic_examples
from proxyledger.llm.quality import evaluate_quality
from proxyledger.llm.repeats import remove_duplicate_substrings
from proxyledger.llm.sharding import assign_shards
from proxyledger.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    read_piece_scores,
)
from proxyledger.llm.toxicity import fit_toxicity, score_toxicity
from proxyledger.llm.warc import list_captures, read_archives, write_archives
from proxyledger.sources.scratch import scratch_scope, create_scratch_folder

MIX_CONFIG = MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
NUM_SHARDS = 24
SEVERITY_TIERS = 3
VOCABULARY_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, cycling source weights 3, 1, 2."""
    return count_sampled_words(
        plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans that pass strict validation."""
    documents = read_table(spark, data_dir, "documents")
    detections = find_personal_data(
        documents, fit_span_model(generate_synthetic_examples(documents))
    )
    confirmed_spans = F.filter("spans", lambda span: span["confirmed"])
    count_columns = (
        F.size(_filter_spans_by_kind(confirmed_spans, kind))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in VALIDATED_KINDS
    )
    return detections.select(
        "doc_id",
        *count_columns,
        F.sha2(_format_spans(confirmed_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(confirmed_spans)).cast("long").alias("n_added"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (harmless) to 3, and a toxicity flag."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels"), top_tiers=SEVERITY_TIERS
    )
    return score_toxicity(documents, model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% five-word shingle similarity and pick one to retain per group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes base rules and its language's certified cutoff."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "excess",
        "worst_rule",
        "cutoff",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a public 32,000-piece vocabulary from TOKENIZER_DIR."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        UnigramVocabulary(read_piece_scores(VOCABULARY_FILE)),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list each page's payload and record type."""
    with scratch_scope() as persist_result:
        path = f"{create_scratch_folder(spark, 'archives').path}/pages"
        write_archives(read_table(spark, data_dir, "pages"), path)
        return persist_result(list_captures(read_archives(spark, path)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag contamination at a 5% threshold."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_sha256 = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards, co-locating identical texts."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, ["doc_id", checksum]
    )
    # Shards are balanced by bytes, so a row has no stable assignment when the shard count grows.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=400
    )
    n_removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed,
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


QUERIES = (
    source_mix,
    personal_data,
    toxicity_grades,
    near_duplicates,
    quality_verdicts,
    token_counts,
    archived_pages,
    benchmark_contamination,
    balanced_shards,
    repeated_strings,
)


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by kind and then by start."""
    by_kind = F.concat(*(_filter_spans_by_kind(spans, kind) for kind in KINDS))
    entries = F.transform(
        by_kind, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
