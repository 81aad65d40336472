"""Compact the small files produced by frequent loads.

Each row is assigned to an output file by its position in the input files. This avoids sorting a whole
partition in one task, distributes duplicate rows evenly, and allows one writer task per output file.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.functions.clock import period_index
from proxyledger.operators.joins import lookup
from proxyledger.schemas import TRAFFIC, Table
from proxyledger.sources.scratch import materialize, scratch_scope
from proxyledger.sources.store import Partition, RowCountError, TableStore

ROWS_PER_FILE = 5_000_000


def compact(
    store: TableStore, table: Table = TRAFFIC, rows_per_file: int = ROWS_PER_FILE
) -> set[Partition]:
    """Rewrite and return the partitions that have more files than needed or a file exceeding `rows_per_file`.

    The old files are retired only after the new files' row counts are verified to match.
    """
    partition_keys = list(table.folder_types)
    with scratch_scope(), store.run() as run_id:
        if not store.folders(table):
            return set()
        file_counts_df = materialize(
            count_rows_by_file(store.scan(table), partition_keys)
        )
        to_compact = _find_partitions_to_compact(
            file_counts_df, partition_keys, rows_per_file
        )
        if to_compact:
            assigned_df = _with_file_no(
                store.scan(table, store.folders(table, to_compact)),
                file_counts_df,
                partition_keys,
                rows_per_file,
            )
            num_tasks = _get_writer_task_count(
                store, to_compact.values(), rows_per_file
            )
            store.drop(table, to_compact)
            store.append(
                table,
                assigned_df.repartition(num_tasks, *partition_keys, "file_no"),
                shuffle=False,
                rows_per_file=rows_per_file,
            )
            written_counts_df = (
                store.scan(table, store.folders(table, run_id=run_id))
                .groupBy(partition_keys)
                .count()
            )
            if _collect_partition_counts(written_counts_df) != to_compact:
                raise RowCountError(f"compacting {table.name} would change its rows")
    return set(to_compact)


def count_rows_by_file(scan_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return scan_df.groupBy(*keys, F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows")
    )


def _find_partitions_to_compact(
    file_counts_df: DataFrame, partition_keys: Sequence[str], rows_per_file: int
) -> dict[Partition, int]:
    needs_compaction = (F.count("*") > F.ceil(F.sum("rows") / rows_per_file)) | (
        F.max("rows") > rows_per_file
    )
    partitions_df = file_counts_df.groupBy(*partition_keys).agg(
        F.sum("rows"), needs_compaction.alias("untidy")
    )
    return _collect_partition_counts(partitions_df.filter("untidy").drop("untidy"))


def _with_file_no(
    scan_df: DataFrame,
    file_counts_df: DataFrame,
    partition_keys: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    rows_before = F.sum("rows").over(
        Window.partitionBy(*partition_keys).orderBy("file")
    ) - F.col("rows")
    indexed_df = scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row_no"),
    )
    with_offsets_df = lookup(
        indexed_df, file_counts_df.select("file", rows_before.alias("offset")), ["file"]
    )
    return with_offsets_df.withColumn(
        "file_no", period_index(F.col("offset") + F.col("row_no"), rows_per_file)
    )


def _get_writer_task_count(
    store: TableStore, partition_row_counts: Collection[int], rows_per_file: int
) -> int:
    """Use one task per `rows_per_file` rows or per core, whichever is more, capped at the number of output files."""
    num_output_files = sum(
        math.ceil(row_count / rows_per_file) for row_count in partition_row_counts
    )
    min_tasks = math.ceil(sum(partition_row_counts) / rows_per_file)
    return min(
        num_output_files, max(min_tasks, store.spark.sparkContext.defaultParallelism)
    )


def _collect_partition_counts(counts_df: DataFrame) -> dict[Partition, int]:
    return {
        tuple(partition): row_count for *partition, row_count in counts_df.collect()
    }
