"""Helpers that control how partitioned tables are distributed across tasks and files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import estimate_input_bytes
from proxyledger.session import default_setting, get_advisory_partition_bytes

# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 4
PARALLEL_LISTING_THRESHOLD = 512
FILE_OPEN_COST_BYTES = 256 * 1024


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Shuffle rows so that a small partition gets one file and a large one is written by many tasks.

    Rebalancing is size-based. An input below the advisory partition size has no partition worth
    splitting, and file creation dominates its write time, so it is repartitioned across all cores instead.
    """
    if partition_cols and estimate_input_bytes(
        df
    ) * SHUFFLE_EXPANSION_FACTOR <= get_advisory_partition_bytes(df.sparkSession):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return df.hint("rebalance", *partition_cols)


def rows_per_folder(folder_keys: DataFrame) -> tuple[dict[tuple, int], bool]:
    """Return the row count per partition folder, and whether writing without a shuffle would produce few files."""
    with_task_df = folder_keys.withColumn("task", F.spark_partition_id())
    task_counts_df = with_task_df.groupBy(with_task_df.columns).count()
    stats = (
        task_counts_df.groupBy(folder_keys.columns)
        .agg(F.sum("count"), F.count("*"), F.max("task"))
        .collect()
    )
    num_files = sum(row[-2] for row in stats)
    num_tasks = max((row[-1] + 1 for row in stats), default=0)
    return {tuple(row[:-3]): row[-3] for row in stats}, num_files <= 2 * (
        num_tasks + len(stats)
    )


def driver_side_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List a moderate number of folders on the driver instead of launching one task per folder."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    return default_setting(spark, config_key, str(PARALLEL_LISTING_THRESHOLD))


def size_based_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack files into scan tasks by their actual size.

    The default open cost of 4 MiB per file gives every task the same number of small files. This
    causes skew, because one task gets all the files of the busiest proxy.
    """
    return default_setting(
        spark, "spark.sql.files.openCostInBytes", str(FILE_OPEN_COST_BYTES)
    )
