"""Build training shards from raw documents: filter toxic, duplicate and contaminated ones, then mix and shard.

Each stage takes a SparkSession, the previous stage's output and the corpus directory, which contains the `labels`
and `benchmark` tables. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxyledger.llm.corpus import read_table
from proxyledger.llm.decontamination import drop_contaminated
from proxyledger.llm.mixing import build_mixed_documents, plan_mix
from proxyledger.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from proxyledger.llm.queries import MIX_CONFIG, SEVERITY_TIERS, NUM_SHARDS
from proxyledger.llm.sharding import assign_shards
from proxyledger.llm.toxicity import drop_toxic, fit_toxicity
from proxyledger.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted on the labelled subset. No-op if there are no toxic labels."""
    return drop_toxic(
        docs,
        fit_toxicity(
            docs, read_table(spark, sf_dir, "labels"), top_tiers=SEVERITY_TIERS
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (80% five-word shingle similarity). Documents with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document into zero to two rows, trimmed to the sampled blocks. Drop documents with no words."""
    return build_mixed_documents(docs, plan_mix(docs, MIX_CONFIG))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `shard` and `slot` columns. Identical texts are assigned to the same shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs
