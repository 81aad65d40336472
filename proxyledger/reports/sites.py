"""Reports on traffic destinations: site and host usage, response statuses and search phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.functions.clock import day_of, hour_start_s, week_start_date
from proxyledger.functions.statuses import extract_http_code, is_denied, is_server_error
from proxyledger.functions.urls import (
    decode_search_phrase,
    extract_raw_search_phrase,
    site_key,
)
from proxyledger.operators.dimensions import decode, is_signed_in
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import host, sum_columns, utc_day, volume_aggregates
from proxyledger.operators.ordered import (
    min_before,
    time_block,
    top_n_per_key,
    with_running_aggregates,
)
from proxyledger.schemas import LOGIN, STATUS
from proxyledger.sources.scratch import materialize

STATUS_CLASSES = ("2", "3", "4", "5")


def map_urls_to_site_keys(traffic: DataFrame) -> DataFrame:
    """Return each distinct URL with its default site key, scheme-stripped site key and request count."""
    url_counts = traffic.groupBy("site").agg(F.count("*").alias("requests"))
    key_cols = [
        site_key("site").alias("site_key"),
        site_key("site", strip_scheme=True).alias("bare_key"),
    ]
    return url_counts.select("site", *key_cols, "requests")


def hourly_domain_volume(traffic: DataFrame) -> DataFrame:
    """Aggregate volume across all users per proxy, hour and domain (the scheme-stripped site key)."""
    domain = site_key("site", strip_scheme=True).alias("site_key")
    return traffic.groupBy(
        "numproxy", hour_start_s("ts_ms").alias("hour_s"), domain
    ).agg(*volume_aggregates())


def top_hosts_by_day(
    traffic: DataFrame, logins: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N hosts by bytes per proxy and day, each with its top signed-in user."""
    by_login_id = traffic.groupBy("numproxy", utc_day(), host(), "login_id").agg(
        *volume_aggregates()
    )
    top_user = F.min(F.when(is_signed_in(), F.struct(-F.col("total_bytes"), "login")))
    by_host = (
        decode(by_login_id, {LOGIN: logins})
        .groupBy("numproxy", "utc_day", "host", "login")
        .agg(*sum_columns("requests", "total_bytes"))
        .groupBy("numproxy", "utc_day", "host")
        .agg(
            *sum_columns("requests", "total_bytes"),
            top_user["login"].alias("top_login"),
        )
    )
    top_hosts = top_n_per_key(
        by_host, ["numproxy", "utc_day"], [F.desc("total_bytes"), "host"], top_n
    )
    return top_hosts.select(
        "numproxy", "utc_day", "place", "host", "requests", "total_bytes", "top_login"
    )


def weekly_trends(traffic: DataFrame) -> DataFrame:
    """Classify each host's week-over-week change in bytes as `new`, `gone`, `back`, `up`, `down` or `flat`."""
    by_week = traffic.groupBy(
        host(), week_start_date(day_of("ts_ms")).alias("week")
    ).agg(F.sum("sizeinbytes").alias("bytes"))
    host_window = Window.partitionBy("host").orderBy("week")
    week = F.col("week")
    current_bytes = F.col("bytes")
    previous_bytes = F.lag("bytes").over(host_window)
    is_consecutive = F.lag("week").over(host_window) == F.date_sub(week, 7)
    trend = (
        F.when(previous_bytes.isNull(), "new")
        .when(~is_consecutive, "back")
        .when(current_bytes > previous_bytes, "up")
        .when(current_bytes < previous_bytes, "down")
        .otherwise("flat")
    )
    row_schema = "struct<week_start: date, total_bytes: bigint, previous_bytes: bigint, trend: string>"
    active_row = F.struct(
        week, current_bytes, F.when(is_consecutive, previous_bytes).otherwise(0), trend
    ).cast(row_schema)
    inactive_row = F.struct(
        F.date_add(week, 7), F.lit(0), current_bytes, F.lit("gone")
    ).cast(row_schema)
    is_inactive_next_week = (
        ~F.lead("week").over(host_window).eqNullSafe(F.date_add(week, 7))
    )
    trends = by_week.withColumn(
        "rows",
        F.when(is_inactive_next_week, F.array(active_row, inactive_row)).otherwise(
            F.array(active_row)
        ),
    )
    latest_day = traffic.select(day_of(F.max("ts_ms"))).scalar()
    return trends.select("host", F.inline("rows")).filter(
        F.col("week_start") <= latest_day
    )


def search_phrases(traffic: DataFrame) -> DataFrame:
    """Return the request count, distinct client addresses and first-seen time per search phrase (`q` parameter)."""
    raw_phrases = (
        traffic.filter(F.col("site").contains("?"))
        .groupBy(extract_raw_search_phrase("site").alias("raw"), "ip_id")
        .agg(F.count("*").alias("requests"), F.min("ts_ms").alias("first_ms"))
    )
    phrase = F.explode(F.array(decode_search_phrase(F.col("raw"))))
    return (
        raw_phrases.withColumn("phrase", phrase)
        .filter(F.col("phrase") != "")
        .groupBy("phrase")
        .agg(
            *sum_columns("requests"),
            F.count_distinct("ip_id").alias("clients"),
            F.min("first_ms").alias("first_ms"),
        )
    )


def status_breakdown(traffic: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each host's request counts by HTTP status class, denied request count and server error rate."""
    code_class = F.left(extract_http_code("httpstatus"), F.lit(1))
    status_lookup = statuses.select(
        "status_id",
        F.when(code_class.isin(*STATUS_CLASSES), code_class).alias("code_class"),
        is_denied("httpstatus").alias("is_denied"),
    )
    return (
        decode(traffic.select(host(), "status_id"), {STATUS: status_lookup})
        .groupBy("host")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(F.col("code_class") == digit).alias(f"n_{digit}xx")
                for digit in STATUS_CLASSES
            ),
            F.count_if(F.col("code_class").isNull()).alias("n_other"),
            F.count_if("is_denied").alias("denied"),
        )
        .withColumn("failure_share", F.col("n_5xx") / F.col("requests"))
    )


def outages(traffic: DataFrame, statuses: DataFrame, min_errors: int = 3) -> DataFrame:
    """Find periods of at least `min_errors` consecutive server errors per host, with their recovery times.

    An outage ends at the next success: a 2xx or 3xx response not served from the cache. Responses that are
    neither successes nor server errors don't indicate host availability and are ignored. If a success and
    an error share the same millisecond, the host is considered up.
    """
    is_failure = is_server_error("httpstatus")
    is_success = extract_http_code("httpstatus").rlike("^[23]") & ~F.col(
        "httpstatus"
    ).contains("HIT")
    outcomes = statuses.filter(is_failure | is_success).select(
        "status_id", is_success.alias("is_up")
    )
    responses = lookup(
        traffic.select(host(), "ts_ms", "status_id"), outcomes, ["status_id"], "inner"
    )
    host_states = materialize(
        responses.groupBy("host", "ts_ms").agg(
            F.max("is_up").alias("is_up"), F.count("*").alias("n")
        )
    )
    # Scan in descending time order to find each error's next success, which is the grouping key for its outage.
    next_success = min_before(F.when(F.col("is_up"), F.col("ts_ms")))
    return (
        with_running_aggregates(
            host_states,
            ["host"],
            F.desc("ts_ms"),
            -time_block(),
            recovered_ms=next_success,
        )
        .filter(~F.col("is_up"))
        .groupBy("host", "recovered_ms")
        .agg(
            F.min("ts_ms").alias("from_ms"),
            F.max("ts_ms").alias("last_error_ms"),
            F.sum("n").alias("errors"),
        )
        .filter(F.col("errors") >= min_errors)
        .select("host", "from_ms", "last_error_ms", "recovered_ms", "errors")
    )
