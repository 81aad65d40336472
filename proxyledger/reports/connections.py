"""Reports based on request duration, which is only available in the raw logs.

All reports use valid lines with a usable elapsed time, deduplicated across deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    hour_start_s,
    period_index,
    period_start,
)
from proxyledger.operators.measures import sum_columns
from proxyledger.operators.ordered import (
    exact_percentiles,
    sum_before,
    time_block,
    with_running_aggregates,
)
from proxyledger.operators.parsing import deduplicate_lines, parse_records
from proxyledger.sources.scratch import materialize

RESPONSE_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}


def peak_connections(raw_logs: DataFrame) -> DataFrame:
    """Return connections opened, peak concurrency and the time the peak was first reached, per proxy and hour."""

    def build_event(at_ms: Column, delta: int) -> Column:
        return F.struct(at_ms.alias("at_ms"), F.lit(delta).alias("change"))

    connections = deduplicate_lines(
        parse_records(raw_logs).filter(F.col("elapsed_ms") > 0), "ts_ms", "elapsed_ms"
    )
    start_ms = F.col("ts_ms") - F.col("elapsed_ms")
    # The zero-delta event samples the concurrency carried over into the hour, which may be that hour's peak.
    events = F.array(
        build_event(start_ms, 1),
        build_event(F.col("ts_ms"), -1),
        build_event(period_start(start_ms, HOUR_MS), 0),
    )
    deltas = materialize(
        connections.select("numproxy", F.inline(events))
        .groupBy("numproxy", "at_ms")
        .agg(*sum_columns("change"), F.count_if(F.col("change") > 0).alias("opened"))
    )
    running_totals = with_running_aggregates(
        deltas,
        ["numproxy"],
        "at_ms",
        time_block("at_ms"),
        open_before=sum_before("change"),
    )
    concurrency = F.col("open_before") + F.col("change")
    peak = F.max(
        F.struct(concurrency.alias("level"), (-F.col("at_ms")).alias("earliness"))
    )
    return (
        running_totals.groupBy("numproxy", hour_start_s("at_ms").alias("hour_s"))
        .agg(
            *sum_columns("opened"),
            peak["level"].alias("peak_open"),
            (-peak["earliness"]).alias("peak_ms"),
        )
        .filter(F.col("opened") > 0)
    )


def response_times(raw_logs: DataFrame) -> DataFrame:
    """Compute exact response-time percentiles per route and upstream peer, excluding CONNECT tunnels."""
    timed_requests = parse_records(raw_logs).filter(
        F.col("elapsed_ms").isNotNull() & (F.col("http_method") != "CONNECT")
    )
    responses = deduplicate_lines(timed_requests, "upstream", "elapsed_ms").select(
        F.substring_index("upstream", "/", 1).alias("route"),
        F.regexp_extract("upstream", "(?s)/(.*)", 1).alias("peer"),
        "elapsed_ms",
    )
    block = period_index("elapsed_ms", MINUTE_MS)
    percentiles = exact_percentiles(
        responses, ["route", "peer"], "elapsed_ms", block, RESPONSE_PERCENTILES
    )
    return percentiles.withColumnRenamed("n", "requests")


def throughput_by_minute(raw_logs: DataFrame) -> DataFrame:
    """Aggregate transfers and bytes per proxy and minute, prorating each transfer's bytes over its duration.

    Each transfer is split into three intervals: its first minute, its last, and the full minutes in between.
    Identical intervals are aggregated before being exploded into minutes to limit fan-out from long transfers.
    """

    def build_interval(
        first_minute: Column, last_minute: Column, active_ms_per_minute: Column
    ) -> Column:
        bytes_per_minute = F.col("sizeinbytes") * (
            active_ms_per_minute / (end_ms - start_ms)
        )
        return F.struct(
            first_minute.alias("first"),
            last_minute.alias("last"),
            bytes_per_minute.alias("flow_bytes"),
        )

    timed_requests = parse_records(raw_logs).filter(F.col("elapsed_ms").isNotNull())
    transfers = deduplicate_lines(timed_requests, "ts_ms", "elapsed_ms", "sizeinbytes")
    start_ms = F.col("ts_ms") - F.col("elapsed_ms")
    end_ms = F.greatest(F.col("ts_ms"), start_ms + 1)
    start_minute = period_index(start_ms, MINUTE_MS)
    end_minute = period_index(end_ms - 1, MINUTE_MS)
    intervals = F.array(
        build_interval(
            start_minute,
            start_minute,
            F.least(end_ms, (start_minute + 1) * MINUTE_MS) - start_ms,
        ),
        build_interval(start_minute + 1, end_minute - 1, F.lit(MINUTE_MS)),
        build_interval(
            F.greatest(end_minute, start_minute + 1),
            end_minute,
            end_ms - end_minute * MINUTE_MS,
        ),
    )
    return (
        transfers.select("numproxy", F.inline(intervals))
        .filter(F.col("first") <= F.col("last"))
        .groupBy("numproxy", "first", "last")
        .agg(F.count("*").alias("transfers"), *sum_columns("flow_bytes"))
        .withColumn("minute", F.explode(F.sequence("first", "last")))
        .groupBy(
            "numproxy", (F.col("minute") * (MINUTE_MS // SECOND_MS)).alias("minute_s")
        )
        .agg(*sum_columns("transfers", "flow_bytes"))
    )
