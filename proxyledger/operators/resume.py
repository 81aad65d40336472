"""Find resume points and new records for incremental loads.

Log files are rotated, appended to and redelivered, so file offsets are unreliable. Each proxy's
progress is instead tracked by a high-water mark: the latest timestamp among its stored requests.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe, union_all
from proxyledger.functions.clock import UTC, date_to_epoch_seconds
from proxyledger.operators.dimensions import Members, decode
from proxyledger.operators.joins import lookup, repeat_rows
from proxyledger.schemas import STAGING

# Columns that identify a request in both a log line and a stored row whose IDs may be missing.
REQUEST_KEY_COLUMNS = ("numproxy", "ts_ms", "sizeinbytes", "site")


def get_high_water_marks(traffic_df: DataFrame) -> DataFrame:
    return traffic_df.groupBy("numproxy").agg(F.max("ts_ms").alias("mark_ms"))


def filter_at_high_water_marks(
    traffic_df: DataFrame, high_water_marks: Mapping[int, int]
) -> DataFrame:
    """Return the requests at each proxy's high-water mark, using predicate pushdown to skip other data."""
    proxy_mark_keys = [
        f"{numproxy}/{mark_ms}" for numproxy, mark_ms in high_water_marks.items()
    ]
    return traffic_df.filter(
        F.col("ts_ms").isin(list(high_water_marks.values()))
        & F.concat_ws("/", "numproxy", "ts_ms").isin(proxy_mark_keys)
    )


def filter_new_records(
    records_df: DataFrame, traffic_df: DataFrame, members: Members
) -> DataFrame:
    """Return the records after their proxy's high-water mark, plus any occurrences at the mark not yet stored.

    `traffic_df` only needs to contain each proxy's latest requests.
    """
    high_water_marks = dict(get_high_water_marks(traffic_df).collect())
    incoming_df = lookup(
        records_df.select(STAGING.columns),
        _high_water_marks_to_df(traffic_df.sparkSession, high_water_marks),
        ["numproxy"],
    )
    stored_at_mark_df = decode(
        filter_at_high_water_marks(traffic_df, high_water_marks), members
    )
    net_counts_df = (
        incoming_df.filter(F.col("ts_ms") == F.col("mark_ms"))
        .drop("mark_ms")
        .withColumn("copies", F.lit(1))
        .unionByName(stored_at_mark_df.withColumn("copies", F.lit(-1)))
        .groupBy(STAGING.columns)
        .agg(F.sum("copies").alias("copies"))
    )
    after_mark_df = incoming_df.filter(
        F.col("mark_ms").isNull() | (F.col("ts_ms") > F.col("mark_ms"))
    )
    return after_mark_df.select(STAGING.columns).unionByName(
        repeat_rows(net_counts_df, "copies")
    )


def find_resume_points(
    latest_df: DataFrame,
    pending_df: DataFrame,
    last_summary_days: Mapping[int, date],
    time_zone: str = UTC,
) -> DataFrame:
    """Return each proxy's high-water mark and refresh cutoff, with request counts at the mark and since the cutoff.

    `latest_df` holds each proxy's latest requests, and `pending_df` those on or after its last summary day.
    """
    spark = latest_df.sparkSession
    high_water_marks = dict(get_high_water_marks(latest_df).collect())
    summary_days_df = create_local_dataframe(
        spark, last_summary_days.items(), "numproxy bigint, day date"
    )
    metric_dfs = [
        _high_water_marks_to_df(spark, high_water_marks),
        filter_at_high_water_marks(latest_df, high_water_marks).select(
            "numproxy", F.lit(1).alias("at_mark")
        ),
        summary_days_df.select(
            "numproxy", date_to_epoch_seconds("day", time_zone).alias("refresh_from_s")
        ),
        pending_df.select("numproxy", F.lit(1).alias("pending")),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("numproxy")
        .agg(
            F.max("mark_ms").alias("mark_ms"),
            F.count("at_mark").alias("rows_at_mark"),
            F.max("refresh_from_s").alias("refresh_from_s"),
            F.count("pending").alias("pending_requests"),
        )
    )


def _high_water_marks_to_df(
    spark: SparkSession, high_water_marks: Mapping[int, int]
) -> DataFrame:
    return create_local_dataframe(
        spark, high_water_marks.items(), "numproxy bigint, mark_ms bigint"
    )
