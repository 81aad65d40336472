"""Data quality checks for delivered log files, warehouse consistency and loader runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe, union_all
from proxyledger.functions.clock import (
    HOUR_MS,
    UTC,
    epoch_seconds_to_date,
    period_index,
    period_start,
)
from proxyledger.functions.text import digest
from proxyledger.operators.dimensions import Members, stack_by_kind, stack_members
from proxyledger.operators.joins import lookup, spread
from proxyledger.operators.measures import sum_if, sum_columns
from proxyledger.operators.ordered import (
    max_before,
    sum_before,
    time_block,
    with_running_aggregates,
)
from proxyledger.operators.parsing import (
    BLANK,
    classify_lines,
    is_rejected,
    is_valid,
    parse_records,
)
from proxyledger.operators.summaries import daily_totals
from proxyledger.schemas import AUDIT_MESSAGE
from proxyledger.sources.scratch import materialize

LINES_PER_BLOCK = 50_000
FILES_PER_BLOCK = 500
OVERLONG_RUN_S = 900


def profile_log_files(raw_logs: DataFrame) -> DataFrame:
    """Profile each log file: line counts by category, duplicates, time range and out-of-order records."""
    line_digest = F.when(is_valid(), digest("line")).alias("line_digest")
    lines = materialize(
        classify_lines(raw_logs).select(
            "file_id", "line_no", "verdict", "ts_ms", line_digest
        )
    )
    file_stats = lines.groupBy("file_id").agg(
        F.count("*").alias("lines_read"),
        F.count_if(F.col("verdict") == BLANK).alias("blank"),
        F.count_if(is_rejected()).alias("rejected"),
        F.count("ts_ms").alias("valid"),
        (F.count("ts_ms") - F.count_distinct("line_digest")).alias("repeated"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )
    block = period_index("line_no", LINES_PER_BLOCK)
    delay_ms = F.col("latest_ms") - F.col("ts_ms")
    late_record_stats = (
        with_running_aggregates(
            lines.filter(is_valid()),
            ["file_id"],
            "line_no",
            block,
            latest_ms=max_before("ts_ms"),
        )
        .filter(delay_ms > 0)
        .groupBy("file_id")
        .agg(F.count("*").alias("late"), F.max(delay_ms).alias("max_delay_ms"))
    )
    return file_stats.join(late_record_stats, "file_id", "left").fillna(
        0, ["late", "max_delay_ms"]
    )


def find_file_overlaps(raw_logs: DataFrame) -> DataFrame:
    """Find each proxy's file pairs that share valid lines and classify them as `same`, `contained` or `overlap`.

    Lines are pre-aggregated by the combination of files that contain them, so pairs are generated once
    per combination rather than once per line. Large combinations are never collected into one row or task.
    """
    line_hashes = materialize(
        parse_records(raw_logs)
        .select("numproxy", "file_id", digest("line").alias("text"))
        .distinct()
    )
    pairs = _file_pairs(
        materialize(
            lookup(
                line_hashes,
                _file_combinations(line_hashes),
                ["numproxy", "text"],
                "inner",
            )
        )
    )
    overlaps = pairs.groupBy("numproxy", "file_a", "file_b").agg(
        *sum_columns("shared_lines")
    )
    line_counts = line_hashes.groupBy("file_id").count()
    relation = (
        F.when(F.col("shared_lines") == F.greatest("lines_a", "lines_b"), "same")
        .when(F.col("shared_lines") == F.least("lines_a", "lines_b"), "contained")
        .otherwise("overlap")
    )
    return (
        overlaps.join(line_counts.toDF("file_a", "lines_a"), "file_a")
        .join(line_counts.toDF("file_b", "lines_b"), "file_b")
        .select(
            "numproxy",
            "file_a",
            "file_b",
            "lines_a",
            "lines_b",
            "shared_lines",
            relation.alias("relation"),
        )
    )


def summary_verdicts(
    traffic: DataFrame, summary: DataFrame, time_zone: str = UTC
) -> DataFrame:
    """Reconcile request bytes against both summary grains per proxy and day, in the summary's time zone."""
    request_bytes = F.col("request_bytes")
    user_bytes = F.col("par1_bytes")
    site_bytes = F.col("par2_bytes")
    verdict = (
        F.when(request_bytes.isNull(), "no_requests")
        .when(user_bytes.isNull() & site_bytes.isNull(), "not_summarised")
        .when(user_bytes.isNull() | site_bytes.isNull(), "grain_missing")
        .when((user_bytes == site_bytes) & (user_bytes == request_bytes), "ok")
        .when(
            (user_bytes == site_bytes) & (user_bytes - request_bytes == request_bytes),
            "doubled",
        )
        .otherwise("differs")
    )
    totals = daily_totals(traffic, summary, time_zone).filter(
        F.coalesce(request_bytes, user_bytes, site_bytes).isNotNull()
    )
    return totals.select(
        "numproxy",
        F.col("day").alias("utc_day"),
        request_bytes,
        user_bytes,
        site_bytes,
        verdict.alias("verdict"),
    )


def check_referential_integrity(traffic: DataFrame, members: Members) -> DataFrame:
    """Count each dimension's members, duplicate names, unused members, and null or dangling foreign keys."""
    all_members = stack_members(members)
    foreign_keys = stack_by_kind(
        traffic,
        {dimension.kind: dimension.id_column for dimension in members},
        "member_id",
    )
    is_dangling = F.col("member_id").isNotNull() & F.col("member_name").isNull()
    reference_stats = (
        foreign_keys.groupBy("kind", "member_id")
        .count()
        .join(all_members, ["kind", "member_id"], "full")
        .groupBy("kind")
        .agg(
            F.count("member_name").alias("members"),
            F.count_if(F.col("count").isNull()).alias("unused_members"),
            sum_if(F.col("member_id").isNull(), "count").alias("null_rows"),
            sum_if(is_dangling, "count").alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_ids"),
        )
    )
    name_stats = all_members.groupBy("kind", "member_name").agg(
        (F.count("*") > 1).cast("bigint").alias("repeated_names")
    )
    all_kinds = create_local_dataframe(
        traffic.sparkSession,
        [(dimension.kind,) for dimension in members],
        "kind string",
    )
    metrics = sum_columns(
        "members",
        "repeated_names",
        "unused_members",
        "null_rows",
        "dangling_rows",
        "dangling_ids",
    )
    return (
        union_all([reference_stats, name_stats, all_kinds])
        .groupBy(F.col("kind").alias("dimension"))
        .agg(*metrics)
        .fillna(0)
    )


def run_history(
    load_runs: DataFrame, slow_threshold_s: int = OVERLONG_RUN_S
) -> DataFrame:
    """Summarize loader runs per day: total, unfinished and slow runs, longest duration, and lines read and added."""
    pattern = rf"\A{AUDIT_MESSAGE}\z".format(
        read="([0-9]{1,15})", added="([0-9]{1,15})"
    )
    lines_read, lines_added = (
        F.zeroifnull(F.regexp_extract("message", pattern, group).try_cast("bigint"))
        for group in (1, 2)
    )
    duration = F.when(
        F.max("dateend") >= F.col("datestart"), F.max("dateend") - F.col("datestart")
    )
    return (
        load_runs.groupBy("datestart", "message")
        .agg(duration.alias("duration_s"))
        .groupBy(epoch_seconds_to_date("datestart").alias("utc_day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("duration_s").isNull()).alias("unfinished"),
            F.count_if(F.col("duration_s") > slow_threshold_s).alias("overlong"),
            F.max("duration_s").alias("longest_s"),
            F.sum(lines_read).alias("lines_read"),
            F.sum(lines_added).alias("added"),
        )
    )


def find_traffic_gaps(traffic: DataFrame, gap_threshold_ms: int = HOUR_MS) -> DataFrame:
    """Find each proxy's traffic gaps longer than `gap_threshold_ms` and count other proxies' requests during them."""
    period = period_start("ts_ms", gap_threshold_ms).alias("period")
    # A gap within one period cannot exceed the threshold, so only each period's first and last requests are needed.
    periods = traffic.groupBy("numproxy", period).agg(
        F.min("ts_ms").alias("until_ms"), F.max("ts_ms").alias("last_ms")
    )
    previous_request_ms = F.lag("last_ms").over(
        Window.partitionBy("numproxy").orderBy("period")
    )
    gaps = periods.select("numproxy", previous_request_ms.alias("from_ms"), "until_ms")
    gaps = materialize(
        gaps.filter(F.col("until_ms") - F.col("from_ms") > gap_threshold_ms)
    )

    # Subtract cumulative counts: requests before the gap's end minus requests at or before its start.
    # Exact timestamps are only needed in periods that contain a gap boundary.
    bounds = gaps.withColumn(
        "ts_ms", F.explode(F.array(F.col("from_ms") + 1, "until_ms"))
    )
    boundary_periods = materialize(
        bounds.select(period, F.lit(True).alias("near_bound")).distinct()
    )
    request_times = lookup(
        traffic.select("ts_ms", period), boundary_periods, ["period"]
    ).select(
        F.when(F.col("near_bound"), F.col("ts_ms"))
        .otherwise(F.col("period"))
        .alias("ts_ms"),
        F.lit(1).alias("n"),
    )
    timeline = materialize(
        union_all([request_times, bounds.select("ts_ms")])
        .groupBy("ts_ms")
        .agg(F.count("n").alias("n"))
    )
    cumulative_counts = with_running_aggregates(
        timeline, [], "ts_ms", time_block(), earlier=sum_before("n")
    )
    signed_count = F.when(
        F.col("ts_ms") == F.col("until_ms"), F.col("earlier")
    ).otherwise(-F.col("earlier"))
    return (
        bounds.join(cumulative_counts, "ts_ms")
        .groupBy(gaps.columns)
        .agg(F.sum(signed_count).alias("other_requests"))
    )


def _file_combinations(line_hashes: DataFrame) -> DataFrame:
    """Group lines that occur in multiple files by the exact set of files containing them.

    Each row has the file count (`files`), line count (`shared_lines`) and a representative line hash (`text`).
    A set is identified by its size and the XOR of its file IDs' 128-bit hashes, which avoids collecting it.
    """
    file_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "file_id")) for seed in (1, 2))
    )
    file_sets = line_hashes.groupBy("numproxy", "text").agg(
        F.count("*").alias("files"), file_set_hash.alias("holders")
    )
    by_file_set = file_sets.filter(F.col("files") > 1).groupBy(
        "numproxy", "files", "holders"
    )
    return materialize(
        by_file_set.agg(
            F.min("text").alias("text"), F.count("*").alias("shared_lines")
        ).drop("holders")
    )


def _file_pairs(members: DataFrame) -> DataFrame:
    """Generate all file pairs within each combination, with `file_a` < `file_b`.

    The self-join is partitioned by pairs of file blocks to split large combinations across tasks.
    """
    num_blocks = F.ceil(F.col("files") / FILES_PER_BLOCK)
    file_block = F.pmod(F.xxhash64("file_id"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def build_join_side(suffix: str, other_suffix: str, *extra_cols: str) -> DataFrame:
        block_cols = file_block.alias(f"block_{suffix}"), all_blocks.alias(
            f"block_{other_suffix}"
        )
        return members.select(
            "numproxy",
            "text",
            F.col("file_id").alias(f"file_{suffix}"),
            *block_cols,
            *extra_cols,
        )

    join_keys = ["numproxy", "text", "block_a", "block_b"]
    pairs = spread(build_join_side("a", "b", "shared_lines"), join_keys).join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return pairs.filter(F.col("file_a") < F.col("file_b"))
