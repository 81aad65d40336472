"""Reports that use bounded-size sketches where exact aggregation would shuffle most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.clock import week_start_date
from proxyledger.functions.urls import normalize_content_type
from proxyledger.operators.dimensions import get_signed_in_requests
from proxyledger.operators.measures import host, utc_day
from proxyledger.schemas import Table
from proxyledger.sources.scratch import materialize

VISITOR_SKETCHES = Table(
    "visitor_sketches", "host string, utc_day date, sketch binary", "utc_day date"
)

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# A KLL sketch of this size takes about 100 KiB and has a normalized rank error well under 0.1%.
QUANTILE_SKETCH_SIZE = 4096
SKETCH_MERGE_BUCKETS = 256
SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
COUNTERS_PER_HEAVY_URL = 64


def daily_visitor_sketches(traffic: DataFrame, logins: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of signed-in users per host and day. Sketches can be merged over any date range."""
    visits = get_signed_in_requests(
        traffic.select("login_id", host(), utc_day()), logins
    )
    # Hash the login first because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("login"), SKETCH_PRECISION)
    return visits.groupBy("host", "utc_day").agg(sketch.alias("sketch"))


def estimate_weekly_visitors(sketches: DataFrame) -> DataFrame:
    """Count active days and estimate distinct users per host and week, using only the daily sketches."""
    return sketches.groupBy("host", week_start_date("utc_day").alias("week_start")).agg(
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
    )


def estimate_size_quantiles(traffic: DataFrame) -> DataFrame:
    """Estimate response-size quantiles per proxy and content type. Each estimate is a size observed in its group.

    A large group gets a partial sketch from every scan task, so the merge runs in two stages to avoid
    a single-task bottleneck.
    """
    group_cols = ["numproxy", "content_type"]
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sketch"), F.lit(list(SIZE_QUANTILES.values()))
    )
    return (
        traffic.withColumns(
            {
                "content_type": normalize_content_type("mime"),
                "lane": F.spark_partition_id() % SKETCH_MERGE_BUCKETS,
            }
        )
        .groupBy(*group_cols, "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("sizeinbytes", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy(group_cols)
        .agg(
            F.sum("n").alias("requests"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
        )
    )


def find_heavy_hitter_urls(
    traffic: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return exact counts for URLs that account for at least 1 / `share_denominator` of non-CONNECT requests.

    The first pass counts requests in a fixed number of hash buckets. A heavy hitter's bucket must also meet
    the threshold, and at most `share_denominator` buckets can, so the second pass aggregates only the few
    URLs in those buckets.
    """
    bucket = F.pmod(
        F.xxhash64("site"), F.lit(share_denominator * COUNTERS_PER_HEAVY_URL)
    )
    urls = traffic.filter(F.col("http_method") != "CONNECT").select(
        "site", bucket.alias("counter")
    )
    bucket_counts = materialize(
        urls.groupBy("counter").agg(F.count("*").alias("requests"))
    )
    meets_threshold = (
        F.col("requests") * share_denominator
        >= bucket_counts.select(F.sum("requests")).scalar()
    )
    candidates = urls.join(
        F.broadcast(bucket_counts.filter(meets_threshold).select("counter")), "counter"
    )
    return (
        candidates.groupBy("site")
        .agg(F.count("*").alias("requests"))
        .filter(meets_threshold)
    )
