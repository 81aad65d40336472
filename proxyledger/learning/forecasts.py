"""Predict cache hits and proxy load for a held-out week.

Both models are shrinkage estimators: means with few observations are shrunk towards a pooled
mean. Fitting takes a single aggregation over the requests, and every prediction is interpretable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.functions.clock import (
    DAY_MS,
    HOUR_MS,
    HOURS_PER_WEEK,
    epoch_second,
    period_index,
    period_start,
    week_hour,
)
from proxyledger.functions.statuses import is_cache_hit
from proxyledger.functions.urls import extract_file_extension, extract_path
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import (
    host,
    get_latest_day_start_ms,
    sum_if,
    sum_columns,
)
from proxyledger.sources.scratch import materialize

WEEK_MS = HOURS_PER_WEEK * HOUR_MS

# Feature groupings from coarse to fine, and the prior strength: the request count at which
# a group's observed hit rate gets 50% of the weight.
OBJECT_FEATURE_LEVELS = (
    ("extension", "has_query"),
    ("extension", "has_query", "section"),
    ("extension", "has_query", "section", "host"),
)
HIT_RATE_PRIOR = 100

# Counts above this quantile of a proxy's nonzero hourly counts are capped as bursts, unless they recur every week.
BURST_QUANTILE = 0.98


def predict_cache_hit_probabilities(
    traffic: DataFrame, statuses: DataFrame, test_days: int = 7
) -> DataFrame:
    """Predict the cache hit probability of each GET request in the last `test_days` days, training on earlier days."""
    cutoff_ms = get_latest_day_start_ms(traffic) - (test_days - 1) * DAY_MS
    labels = statuses.select("status_id", is_cache_hit("httpstatus").alias("is_hit"))
    requests = traffic.filter(F.col("http_method") == "GET").select(
        "ts_ms", "numproxy", "site", "status_id"
    )
    features = lookup(requests, labels, ["status_id"], "inner").select(
        "*",
        extract_file_extension(extract_path("site")).alias("extension"),
        F.col("site").contains("?").alias("has_query"),
        F.regexp_extract(extract_path("site"), r"\A/([^/]*)/", 1).alias("section"),
        host(),
    )
    train_groups = features.filter(F.col("ts_ms") < cutoff_ms).groupBy(
        *OBJECT_FEATURE_LEVELS[-1]
    )
    counts = materialize(
        train_groups.agg(F.count("*").alias("seen"), F.count_if("is_hit").alias("hits"))
    )
    global_hit_rate = counts.select(
        F.coalesce(F.sum("hits") / F.sum("seen"), F.lit(0.5))
    ).scalar()
    test_df = features.filter(F.col("ts_ms") >= cutoff_ms)
    scored = test_df.withColumn("hit_chance", global_hit_rate)
    for feature_cols in OBJECT_FEATURE_LEVELS:
        smoothed_rate = (F.col("hits") + F.col("hit_chance") * HIT_RATE_PRIOR) / (
            F.col("seen") + HIT_RATE_PRIOR
        )
        scored = lookup(
            scored,
            counts.groupBy(*feature_cols).agg(*sum_columns("seen", "hits")),
            feature_cols,
            key_source=test_df,
        )
        scored = scored.withColumn(
            "hit_chance", F.coalesce(smoothed_rate, "hit_chance")
        ).drop("seen", "hits")
    return scored.select("ts_ms", "numproxy", "site", "is_hit", "hit_chance")


def forecast_hourly_load(traffic: DataFrame) -> DataFrame:
    """Return actual and forecast hourly request counts per proxy for the seven days before the latest day.

    The model is fitted on earlier days. Each forecast is a weighted average of the proxy's hour-of-week mean
    and a weekday or weekend profile pooled across all proxies. The proxy's mean gets more weight the more
    consistent its deviations from the profile are across weeks. The last training week sets the overall level.
    """
    cutoff_ms = get_latest_day_start_ms(traffic) - WEEK_MS
    proxy_window = Window.partitionBy("numproxy")
    weeks = F.col("weeks")
    slot_mean = F.col("own_mean")
    baseline = F.col("level") * F.col("factor")
    level = F.sum(slot_mean * weeks).over(proxy_window) / F.sum(weeks).over(
        proxy_window
    )
    day_hour = F.col("slot") % 24 + F.when(F.col("slot") >= 5 * 24, 24).otherwise(0)
    slot_stats = materialize(
        _aggregate_by_hour_of_week(traffic, cutoff_ms).withColumns(
            {"level": level, "day_hour": day_hour}
        )
    )
    seasonal_factor = F.try_divide(
        F.sum(slot_mean * weeks), F.sum(F.col("level") * weeks)
    )
    seasonal_profile = slot_stats.groupBy("day_hour").agg(
        F.coalesce(seasonal_factor, F.lit(1.0)).alias("factor")
    )

    noise_variance = F.try_divide(
        F.sum("scatter").over(proxy_window),
        F.sum(F.greatest(weeks - 1, F.lit(0))).over(proxy_window),
    )
    signal_variance = F.greatest(
        F.avg((slot_mean - baseline) ** 2 - F.try_divide("noise", weeks)).over(
            proxy_window
        ),
        F.lit(0.0),
    )
    slot_weight = F.try_divide(
        signal_variance * weeks, signal_variance * weeks + F.col("noise")
    )
    growth_factor = F.try_divide(
        F.sum("latest").over(proxy_window),
        F.sum(F.when(weeks > 0, F.col("typical"))).over(proxy_window),
    )
    return (
        lookup(slot_stats, seasonal_profile, ["day_hour"], "inner")
        .withColumn("noise", noise_variance)
        .withColumn(
            "typical", baseline + F.zeroifnull(slot_weight * (slot_mean - baseline))
        )
        .withColumn("forecast", F.col("typical") * F.zeroifnull(growth_factor))
        .select("numproxy", "hour_s", "requests", "previous_week", "forecast")
    )


def _aggregate_by_hour_of_week(traffic: DataFrame, cutoff_ms: int) -> DataFrame:
    """Compute training statistics and test-week request counts by hour of week for each proxy with training data."""
    hourly_counts = materialize(
        traffic.filter(F.col("ts_ms") < cutoff_ms + WEEK_MS)
        .groupBy("numproxy", period_start("ts_ms", HOUR_MS).alias("hour_ms"))
        .count()
    ).withColumn("slot", week_hour("hour_ms"))
    is_train = F.col("hour_ms") < cutoff_ms
    test_hours = F.sequence(
        F.lit(cutoff_ms).cast("bigint"),
        F.lit(cutoff_ms + WEEK_MS - HOUR_MS),
        F.lit(HOUR_MS),
    )
    slots = (
        hourly_counts.filter(is_train)
        .groupBy("numproxy")
        .agg(
            F.min("hour_ms").alias("first_ms"),
            F.percentile_approx("count", BURST_QUANTILE).alias("busy"),
        )
        .withColumn("slot_ms", F.explode(test_hours))
        .withColumn("slot", week_hour("slot_ms"))
        .withColumn(
            "weeks",
            period_index(F.col("slot_ms") - period_start("first_ms", DAY_MS), WEEK_MS),
        )
    )
    slot_window = Window.partitionBy("numproxy", "slot")
    is_active_every_week = F.count_if(is_train).over(slot_window) == F.col("weeks")
    recurring_count = F.when(
        is_active_every_week, F.min(F.when(is_train, F.col("count"))).over(slot_window)
    )
    is_last_train_week = is_train & (F.col("hour_ms") >= cutoff_ms - WEEK_MS)
    slot_mean = F.try_divide(sum_if(is_train, "usual"), "weeks")
    return (
        slots.join(hourly_counts, ["numproxy", "slot"], "left")
        .withColumn("usual", F.least("count", F.greatest("busy", recurring_count)))
        .groupBy("numproxy", "slot", "weeks", epoch_second("slot_ms").alias("hour_s"))
        .agg(
            sum_if(~is_train, "count").alias("requests"),
            sum_if(is_last_train_week, "count").alias("previous_week"),
            sum_if(is_last_train_week, "usual").alias("latest"),
            slot_mean.alias("own_mean"),
            F.greatest(
                sum_if(is_train, F.col("usual") ** 2) - slot_mean**2 * F.col("weeks"),
                F.lit(0),
            ).alias("scatter"),
        )
    )
