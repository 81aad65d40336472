"""Dry runs that preview a load or summary refresh without modifying any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe, union_all
from proxyledger.functions.clock import day_of, epoch_seconds_to_date
from proxyledger.operators.dimensions import Members, stack_by_kind, stack_members
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import volume_aggregates
from proxyledger.operators.parsing import BLANK, is_rejected, is_valid, parse_records
from proxyledger.operators.resume import (
    REQUEST_KEY_COLUMNS,
    get_high_water_marks,
    filter_new_records,
)
from proxyledger.plans.load import parse_for_load
from proxyledger.schemas import STAGING, SUMMARY, TRAFFIC
from proxyledger.sources.scratch import materialize
from proxyledger.sources.tables import Tables


def load_outcome(lines: DataFrame, traffic: DataFrame, members: Members) -> DataFrame:
    """Return the per-proxy audit counts, added bytes and new member count that loading `lines` would produce."""
    parsed = materialize(parse_for_load(lines).drop("line"))
    new_records = materialize(
        filter_new_records(parsed.filter(is_valid()), traffic, members).drop(
            "site", "http_method", "mime"
        )
    )
    line_counts = parsed.groupBy("numproxy").agg(
        F.count("*").alias("lines_read"),
        F.count_if(F.col("verdict") == BLANK).alias("blank"),
        F.count_if(is_rejected()).alias("rejected"),
        F.count_if(is_valid()).alias("valid"),
    )
    member_names = stack_by_kind(
        new_records,
        {dim.kind: dim.name_column for dim in members},
        "member_name",
        "numproxy",
    )
    new_members = member_names.distinct().join(
        stack_members(members), ["kind", "member_name"], "anti"
    )
    return (
        line_counts.join(
            new_records.groupBy("numproxy").agg(*volume_aggregates()),
            "numproxy",
            "left",
        )
        .join(
            new_members.groupBy("numproxy").agg(F.count("*").alias("unseen_names")),
            "numproxy",
            "left",
        )
        .fillna(0)
        .withColumnsRenamed({"requests": "added", "total_bytes": "added_bytes"})
        .withColumn("skipped", F.col("valid") - F.col("added"))
        .select(
            "numproxy",
            "lines_read",
            "blank",
            "rejected",
            "skipped",
            "added",
            "added_bytes",
            "unseen_names",
        )
    )


def find_dropped_late_requests(archive: DataFrame, tables: Tables) -> DataFrame:
    """Summarise the distinct, never-stored requests that per-batch loads would skip as below the high-water mark.

    Most skipped records are harmless duplicates. These would be lost: late-arriving lines, out-of-order
    files and records that follow a forward clock jump. Each is counted in the first batch that contains it.
    """
    records = materialize(parse_records(archive).select("batch_no", *STAGING.columns))
    prior_batches = (
        Window.partitionBy("numproxy")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_water_marks = materialize(
        records.groupBy("numproxy", "batch_no")
        .agg(F.max("ts_ms").alias("latest_ms"))
        .join(get_high_water_marks(tables.latest_requests()), "numproxy", "left")
        .select(
            "numproxy",
            "batch_no",
            F.greatest("mark_ms", F.max("latest_ms").over(prior_batches)).alias(
                "mark_ms"
            ),
        )
    )
    first_seen = records.groupBy(STAGING.columns).agg(
        F.min("batch_no").alias("batch_no")
    )
    with_marks = lookup(
        first_seen,
        high_water_marks,
        ["numproxy", "batch_no"],
        "inner",
        key_source=records,
    )
    late_records = materialize(
        with_marks.filter("ts_ms < mark_ms").select(
            "batch_no", "mark_ms", *REQUEST_KEY_COLUMNS
        )
    )
    start_days = dict(
        late_records.groupBy("numproxy")
        .agg(day_of(F.min("ts_ms"), tables.time_zone))
        .collect()
    )
    existing_keys = (
        tables.read_from(TRAFFIC, start_days, other_proxies=False)
        .select(*REQUEST_KEY_COLUMNS)
        .distinct()
    )
    return (
        lookup(late_records, existing_keys, REQUEST_KEY_COLUMNS, "anti")
        .groupBy("batch_no", "numproxy", "mark_ms")
        .agg(
            *volume_aggregates(),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )


def preview_refresh(tables: Tables) -> DataFrame:
    """Return the partitions a refresh would rebuild, with counts of summary rows discarded and requests read.

    Covers each proxy's last summarised day onward, in the tables' time zone, excluding expired days.
    """
    start_days = tables.last_summarised_days()
    time_zone = tables.time_zone
    summaries = tables.read_from(SUMMARY, start_days).withColumn(
        "day", epoch_seconds_to_date("ts_s", time_zone)
    )
    requests = tables.read_from(TRAFFIC, start_days).withColumn(
        "day", day_of("ts_ms", time_zone)
    )
    aggregates = F.count("ts_s").alias("discarded_rows"), F.count("ts_ms").alias(
        "requests"
    )
    counts = (
        union_all([summaries, requests]).groupBy("numproxy", "day").agg(*aggregates)
    )
    return counts.join(
        create_local_dataframe(tables.spark, tables.sealed_days(), SUMMARY.folder_ddl),
        ["numproxy", "day"],
        "anti",
    )
