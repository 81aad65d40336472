"""Corpus table access, column expressions and scratch storage shared by the operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.session import default_setting
from proxyledger.sources.scratch import scratch_scope

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key(*content_cols: Column | str) -> Column:
    """Build a non-null key of up to 16 bytes that identifies a document even if `doc_id` is null or duplicated."""
    parts = F.col("doc_id"), F.xxhash64(*content_cols)
    return F.unhex(F.concat_ws("", *(F.lpad(F.hex(part), 16, "0") for part in parts)))


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows by `doc_id` hash. A prefilter limits the final task's input to a few times `size`."""
    hash_fraction = F.pmod(F.xxhash64("doc_id"), 1 << 52) / (1 << 52)
    return (
        df.filter(hash_fraction < (2 * size + 100) / max(df.count(), 1))
        .orderBy(hash_fraction, "doc_id")
        .limit(size)
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Reverse `pack_row`, replacing `text`. If `n_chars` exists, recompute it where the text changed."""
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in packed.schema["row"].dataType.names:
        length = F.length("new_text").cast(
            packed.schema["row"].dataType["n_chars"].dataType
        )
        is_unchanged = F.col("new_text").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return (
        packed.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without recomputing or copying `value` for each element of an array function in `func`."""
    return F.transform(F.array(value), func)[0]


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove `spans` from `data`. Spans must be disjoint (start, end) byte ranges in ascending order."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(data)))
    return F.array_join(
        slice_byte_ranges(data, starts, ends).cast("array<string>"), ""
    ).cast("binary")


def slice_byte_ranges(data: Column, starts: Column, ends: Column) -> Column:
    """Return a slice of `data` for each [start, end) byte range."""

    def extract_slices(value: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(value, start + 1, end - start)
        )

    return evaluate_once(data, extract_slices)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that deletes each step's shuffle files as soon as its table is written."""
    with default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        with scratch_scope() as materialize_result:
            yield materialize_result


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object to all executors, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
