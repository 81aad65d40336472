"""Read and restore access logs stored as text files.

A log folder contains one subfolder per proxy, `numproxy=<n>`, so one job can load any number of
proxies. An inbox is the streaming source and contains one such log folder per delivery, `batch_no=<n>`.
Every line includes its `file_path`. Batch reads also add the columns needed to derive its line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe, union_all
from proxyledger.sources.filesystem import NO_SIDECAR_FILE_OPTIONS, Location
from proxyledger.sources.scratch import create_scratch_folder

# Split on line feeds only. By default Spark would also split on a carriage return within a line.
_LINE_END = "\n"
_BOM = "\N{BYTE ORDER MARK}"


def read_log(
    spark: SparkSession, paths: str | Sequence[str], numproxy: int
) -> DataFrame:
    """Read one proxy's log lines, including blank ones, from files, folders or globs. Files may be compressed."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    missing_paths = [path for path in paths if not Location(spark, path).exists()]
    if missing_paths or not paths:
        raise FileNotFoundError(f"no log at {', '.join(missing_paths)}")
    lines_df = spark.read.text(paths, lineSep=_LINE_END, recursiveFileLookup=True)
    return lines_df.select(
        F.lit(numproxy).cast("bigint").alias("numproxy"),
        *_line_and_file_columns(),
        *_position_columns(),
    )


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all proxies in a log folder, each with its `numproxy`."""
    log_root = Location(spark, folder)
    if not log_root.exists():
        raise FileNotFoundError(f"no log folder at {folder}")
    unexpected_entries = [
        name for name in log_root.glob("[^._]*") if not name.startswith("numproxy=")
    ]
    if unexpected_entries:
        raise ValueError(
            f"{unexpected_entries[0]} has no proxy number: log files belong in folders named numproxy=<n>"
        )
    if not log_root.glob("numproxy=*/[^._]*"):
        return create_local_dataframe(spark, [], "numproxy bigint, line string")
    lines_df = spark.read.schema("value string, numproxy bigint").text(
        folder, lineSep=_LINE_END
    )
    return lines_df.select("numproxy", *_line_and_file_columns(), *_position_columns())


def stream_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the lines of files arriving in an inbox, each with its `batch_no` and `numproxy`."""
    # By default Spark skips files last modified more than a week before the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    lines_df = reader.schema("value string, batch_no int, numproxy bigint").text(
        inbox, lineSep=_LINE_END
    )
    return lines_df.select("batch_no", "numproxy", *_line_and_file_columns())


def restore_log_files(
    archive: DataFrame, folders: Sequence[str] = ("numproxy",)
) -> Location:
    """Write archived lines back to text files in a scratch folder so that they can be reloaded."""
    target = create_scratch_folder(archive.sparkSession, "logs")
    lines_df = archive.select(*folders, "line")
    has_bom = F.col("line").startswith(_BOM)
    # The few lines with a BOM are shuffled into one file per folder, and the first of them starts that file.
    row_number = F.row_number().over(
        Window.partitionBy(*folders, has_bom).orderBy("line")
    )
    _write_lines(
        union_all(
            [
                lines_df.filter(~has_bom),
                lines_df.filter(has_bom).withColumn("place", row_number),
            ]
        ),
        folders,
        target,
    )
    return target


def restore_named_files(archive: DataFrame) -> Location:
    """Restore archived lines as a log folder with one `<file_id>.log` per source file, preserving line order."""
    spark = archive.sparkSession
    staging = create_scratch_folder(spark, "files")
    target = create_scratch_folder(spark, "logs")
    partition_cols = ("numproxy", "file_id")
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("line_no")
    )
    _write_lines(archive.withColumn("place", row_number), partition_cols, staging)
    for path in staging.glob("numproxy=*/file_id=*/part-*"):
        proxy_folder, file_folder, _ = path.split("/")
        (target / proxy_folder).make_folder()
        (staging / path).rename_to(
            target / f"{proxy_folder}/{file_folder.removeprefix('file_id=')}.log"
        )
    return target


def restore_deliveries(archive: DataFrame) -> dict[int, Location]:
    """Restore archived lines as one log folder per delivery, in ascending `batch_no` order."""
    restored_root = restore_log_files(archive, ("batch_no", "numproxy"))
    batch_numbers = sorted(
        int(name.removeprefix("batch_no=")) for name in restored_root.glob("batch_no=*")
    )
    return {
        batch_no: restored_root / f"batch_no={batch_no}" for batch_no in batch_numbers
    }


def _write_lines(lines_df: DataFrame, folders: Sequence[str], target: Location) -> None:
    """Write partitioned text files, doubling a BOM at the start of a file because readers strip the first one."""
    line = F.col("line")
    escaped_line = F.when(
        (F.col("place") == 1) & line.startswith(_BOM), F.concat(F.lit(_BOM), line)
    ).otherwise(line)
    output_df = lines_df.sortWithinPartitions(
        *folders, F.asc_nulls_last("place")
    ).select(*folders, escaped_line)
    output_df.write.mode("append").options(**NO_SIDECAR_FILE_OPTIONS).partitionBy(
        list(folders)
    ).text(target.path, lineSep=_LINE_END)


def _line_and_file_columns() -> list[Column]:
    return [F.col("value").alias("line"), F.col("_metadata.file_path")]


def _position_columns() -> list[Column]:
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return [split_start, F.monotonically_increasing_id().alias("read_order")]
