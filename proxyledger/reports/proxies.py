"""Reports on proxy usage over time and cache efficiency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe, union_all
from proxyledger.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    HOURS_PER_WEEK,
    day_of,
    epoch_second,
    format_hour,
    date_to_epoch_seconds,
    week_start_date,
    period_index,
    period_start,
    to_local_ms,
    week_hour,
)
from proxyledger.functions.statuses import extract_http_code, is_cache_hit, is_denied
from proxyledger.functions.urls import normalize_content_type
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import (
    host,
    sum_if,
    sum_columns,
    utc_day,
    volume_aggregates,
)
from proxyledger.operators.ordered import time_block, with_previous

REPORT_TIME_ZONES = ("Europe/Berlin", "Asia/Kolkata")
CACHE_TTLS_S = (60, 600, 3_600, 86_400, 604_800)
BILLING_SLOT_MS = 5 * MINUTE_MS
BILLING_PERCENTILE = 95


def volume_by_local_hour(
    traffic: DataFrame, time_zones: Sequence[str] = REPORT_TIME_ZONES
) -> DataFrame:
    """Aggregate volume per time zone, proxy and local hour. The hour repeated when DST ends is merged into one row."""
    local_hours = [
        F.struct(
            F.lit(zone).alias("time_zone"),
            period_start(to_local_ms("ts_ms", zone), HOUR_MS).alias("hour"),
        )
        for zone in time_zones
    ]
    return (
        traffic.select("*", F.inline(F.array(*local_hours)))
        .groupBy("time_zone", "numproxy", "hour")
        .agg(
            format_hour("hour").alias("hour_label"),
            date_to_epoch_seconds(day_of("hour"), F.col("time_zone")).alias(
                "day_start_s"
            ),
            epoch_second(F.min("ts_ms")).alias("ts_s"),
            *volume_aggregates(),
        )
        .drop("hour")
    )


def volume_cube(traffic: DataFrame) -> DataFrame:
    """Aggregate volume and distinct clients over a cube of proxy, HTTP method and content type."""
    cube_cols = ["numproxy", "http_method", "content_type"]
    # Pre-aggregate requests by client because the cube expands each input row into eight.
    by_client = (
        traffic.withColumn("content_type", normalize_content_type("mime"))
        .groupBy(*cube_cols, "ip_id")
        .agg(*volume_aggregates())
    )
    cube = by_client.cube(*cube_cols).agg(
        *sum_columns("requests", "total_bytes"),
        F.count_distinct("ip_id").alias("clients"),
    )
    # A cube over empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row = create_local_dataframe(
        traffic.sparkSession,
        [(0, 0, 0)],
        "requests bigint, total_bytes bigint, clients bigint",
    )
    return (
        union_all([cube, zero_row])
        .groupBy(cube_cols)
        .agg(*sum_columns(*zero_row.columns))
    )


def volume_by_hour_of_week(traffic: DataFrame) -> DataFrame:
    """Return each proxy's volume for all 168 hours of the week, with mean bytes per calendar occurrence of the weekday."""
    by_hour = traffic.groupBy("numproxy", week_hour("ts_ms").alias("slot")).agg(
        F.struct(*volume_aggregates()).alias("volume")
    )
    by_proxy = by_hour.groupBy("numproxy").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "volume"))).alias("week")
    )
    date_range = traffic.select(
        F.struct(
            day_of(F.min("ts_ms")).alias("first"), day_of(F.max("ts_ms")).alias("last")
        )
    )
    weekday = period_index("slot", 24).cast("int")
    first_occurrence = F.date_add(
        "span.first", F.pmod(weekday - F.weekday("span.first"), F.lit(7))
    )
    weekday_count = period_index(F.datediff("span.last", first_occurrence), 7) + 1
    slot_volume = F.col("week")[F.col("slot")]
    total_bytes = F.zeroifnull(slot_volume["total_bytes"])
    return (
        by_proxy.withColumn("span", date_range.scalar())
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .select(
            "numproxy",
            (weekday + 1).alias("iso_weekday"),
            (F.col("slot") - weekday * 24).alias("utc_hour"),
            F.zeroifnull(slot_volume["requests"]).alias("requests"),
            total_bytes.alias("total_bytes"),
            F.try_divide(total_bytes, weekday_count).alias("mean_bytes"),
        )
    )


def daily_cache_hit_ratios(traffic: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute request and byte hit ratios per proxy and day, excluding CONNECT tunnels and denied requests."""
    outcomes = statuses.filter(~is_denied("httpstatus")).select(
        "status_id", is_cache_hit("httpstatus").alias("is_hit")
    )
    cacheable = traffic.filter(F.col("http_method") != "CONNECT")
    return (
        lookup(cacheable, outcomes, ["status_id"], "inner")
        .groupBy("numproxy", utc_day())
        .agg(
            *volume_aggregates(),
            F.count_if("is_hit").alias("hits"),
            sum_if(F.col("is_hit"), "sizeinbytes").alias("hit_bytes"),
        )
        .withColumn("hit_ratio", F.col("hits") / F.col("requests"))
        .withColumn("byte_hit_ratio", F.try_divide("hit_bytes", "total_bytes"))
    )


def refetches_by_host(
    traffic: DataFrame, statuses: DataFrame, lookback_ms: int = HOUR_MS
) -> DataFrame:
    """Aggregate upstream fetches and refetches per host.

    A refetch has the same size as the proxy's previous fetch of the URL and occurs within `lookback_ms` of it.
    """
    miss_statuses = statuses.filter(F.col("httpstatus") == "TCP_MISS/200").select(
        "status_id"
    )
    http_gets = traffic.filter(F.col("http_method") == "GET").select(
        "numproxy", "site", "ts_ms", "sizeinbytes", "status_id"
    )
    fetches = (
        lookup(http_gets, miss_statuses, ["status_id"], "inner")
        .groupBy("numproxy", "site", "ts_ms", "sizeinbytes")
        .count()
    )
    order_cols = ["ts_ms", "sizeinbytes"]
    is_refetch = (F.col("previous.sizeinbytes") == F.col("sizeinbytes")) & (
        F.col("ts_ms") - F.col("previous.ts_ms") <= lookback_ms
    )
    refetch_count = F.when(is_refetch, F.col("count")).otherwise(F.col("count") - 1)
    return (
        with_previous(
            fetches, ["numproxy", "site"], order_cols, time_block(), order_cols
        )
        .groupBy(host())
        .agg(
            F.sum("count").alias("fetches"),
            F.sum(F.col("count") * F.col("sizeinbytes")).alias("fetched_bytes"),
            F.sum(refetch_count).alias("refetches"),
            F.sum(refetch_count * F.col("sizeinbytes")).alias("refetched_bytes"),
        )
    )


def savings_by_lifetime(
    traffic: DataFrame, statuses: DataFrame, lifetimes_s: Sequence[int] = CACHE_TTLS_S
) -> DataFrame:
    """Compute best-case cache savings per proxy and TTL, assuming the TTL resets on every access.

    Only GET requests with HTTP 200 responses are included. The cache key includes both URL and response size,
    so a new size for a URL is a miss.
    """
    ok_statuses = statuses.filter(extract_http_code("httpstatus") == "200").select(
        "status_id"
    )
    cache_key = ["numproxy", "site", "sizeinbytes"]
    http_gets = lookup(
        traffic.filter(F.col("http_method") == "GET"),
        ok_statuses,
        ["status_id"],
        "inner",
    )
    access_counts = http_gets.groupBy(*cache_key, "ts_ms").count()
    idle_ms = F.col("ts_ms") - F.col("previous.ts_ms")
    hits = F.when(idle_ms <= F.col("lifetime_s") * SECOND_MS, F.col("count")).otherwise(
        F.col("count") - 1
    )
    return (
        with_previous(access_counts, cache_key, ["ts_ms"], time_block(), ["ts_ms"])
        .withColumn(
            "lifetime_s", F.explode(F.lit(list(lifetimes_s)).cast("array<bigint>"))
        )
        .groupBy("numproxy", "lifetime_s")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(F.col("count") * F.col("sizeinbytes")).alias("total_bytes"),
            F.sum(hits).alias("possible_hits"),
            F.sum(hits * F.col("sizeinbytes")).alias("saved_bytes"),
        )
    )


def billed_bandwidth(traffic: DataFrame) -> DataFrame:
    """Compute each proxy's weekly 95th-percentile and peak bytes per five-minute slot. Empty slots count as 0."""
    slots_per_week = HOURS_PER_WEEK * HOUR_MS // BILLING_SLOT_MS
    percentile_rank = -(-slots_per_week * BILLING_PERCENTILE // 100)
    by_slot = traffic.groupBy(
        "numproxy", period_start("ts_ms", BILLING_SLOT_MS).alias("slot_ms")
    ).agg(F.sum("sizeinbytes").alias("bytes"))
    empty_slots = F.array_repeat(
        F.lit(0).cast("bigint"), (slots_per_week - F.count("*")).cast("int")
    )
    by_week = by_slot.groupBy(
        "numproxy", week_start_date(day_of("slot_ms")).alias("week_start")
    ).agg(
        F.count("*").alias("busy_slots"),
        F.sort_array(F.concat(F.collect_list("bytes"), empty_slots)).alias("ascending"),
    )
    billed_bytes = F.element_at("ascending", percentile_rank)
    return by_week.select(
        "numproxy",
        "week_start",
        "busy_slots",
        billed_bytes.alias("p95_bytes"),
        F.element_at("ascending", -1).alias("peak_bytes"),
        (
            billed_bytes.cast("double") * 8 / (BILLING_SLOT_MS // SECOND_MS * 1_000_000)
        ).alias("p95_mbit"),
    )
