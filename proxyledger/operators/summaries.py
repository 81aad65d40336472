"""Build the two stored summaries of the request table.

Each is a single hash aggregation with a map-side combine, so a hot login or site causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.frames import union_all
from proxyledger.functions.clock import (
    UTC,
    day_of,
    epoch_seconds_to_date,
    epoch_second,
    hour_start_s,
    to_local_ms,
)
from proxyledger.functions.urls import site_key
from proxyledger.schemas import SITE_GRAIN, SUMMARY, USER_GRAIN


def aggregate_user_grain(traffic_df: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Sum bytes per proxy, local hour, site key, login, address and status, with each group's earliest second."""
    hour = hour_start_s(to_local_ms("ts_ms", time_zone)).alias("hour_s")
    groups = traffic_df.groupBy(
        "numproxy",
        hour,
        site_key("site").alias("site"),
        "login_id",
        "ip_id",
        "status_id",
    )
    return groups.agg(
        epoch_second(F.min("ts_ms")).alias("ts_s"),
        F.sum("sizeinbytes").alias("sizeinbytes"),
    )


def aggregate_site_grain(traffic_df: DataFrame) -> DataFrame:
    """Sum bytes across users per proxy, second and URL, then map URLs to site keys, which can yield duplicate rows."""
    totals_df = traffic_df.groupBy(
        epoch_second("ts_ms").alias("ts_s"), "numproxy", "site"
    ).agg(F.sum("sizeinbytes").alias("sizeinbytes"))
    all_users_id = F.lit(0).cast("bigint")
    grain_columns = {
        "par": F.lit(SITE_GRAIN),
        "login_id": all_users_id,
        "ip_id": all_users_id,
        "status_id": F.lit(None).cast("bigint"),
        "site": site_key("site"),
    }
    return totals_df.withColumns(grain_columns).select(SUMMARY.columns)


def summarise(traffic_df: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Return the union of both grains. Each grain covers all bytes, so filter on `par` to avoid double counting."""
    user_grain_df = aggregate_user_grain(traffic_df, time_zone).withColumn(
        "par", F.lit(USER_GRAIN)
    )
    return user_grain_df.select(SUMMARY.columns).unionByName(
        aggregate_site_grain(traffic_df)
    )


def daily_totals(
    traffic_df: DataFrame, summary_df: DataFrame, time_zone: str = UTC
) -> DataFrame:
    """Count requests and sum request and per-grain bytes by proxy and `day`. A sum over no rows is null."""
    dated_requests_df = traffic_df.select(
        "numproxy",
        day_of("ts_ms", time_zone).alias("day"),
        F.col("sizeinbytes").alias("request_bytes"),
    )
    dated_summary_df = summary_df.select(
        "numproxy",
        epoch_seconds_to_date("ts_s", time_zone).alias("day"),
        "par",
        "sizeinbytes",
    )
    return (
        union_all([dated_requests_df, dated_summary_df])
        .groupBy("numproxy", "day")
        .agg(
            F.count("request_bytes").alias("requests"),
            F.sum("request_bytes").alias("request_bytes"),
            F.sum(F.when(F.col("par") == USER_GRAIN, F.col("sizeinbytes"))).alias(
                "par1_bytes"
            ),
            F.sum(F.when(F.col("par") == SITE_GRAIN, F.col("sizeinbytes"))).alias(
                "par2_bytes"
            ),
        )
    )
