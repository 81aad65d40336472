"""Per-user usage reports. A login stored under multiple IDs is treated as one user in all reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.frames import fits_broadcast, create_local_dataframe, union_all
from proxyledger.functions.addresses import UNKNOWN_SUBNET, subnet_of
from proxyledger.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    day_of,
    epoch_seconds_to_date,
    format_month,
    period_index,
)
from proxyledger.operators.dimensions import (
    decode,
    is_signed_in,
    get_signed_in_requests,
    stack_by_kind,
    stack_members,
)
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import host, sum_columns, utc_day, volume_aggregates
from proxyledger.operators.ordered import (
    magnitude_block,
    sum_before,
    sum_overall,
    top_n_per_key,
    with_running_aggregates,
)
from proxyledger.schemas import ADDRESS, LOGIN, TRAFFIC, USER_GRAIN
from proxyledger.sources.scratch import materialize
from proxyledger.sources.tables import Tables

DAILY_QUOTA_BYTES = 10_000_000


def monthly_usage(tables: Tables) -> DataFrame:
    """Return bytes per month and login, combining the summary table with recent requests.

    Days before each proxy's last summarised day are read from the summary, and the rest from the traffic table.
    If the last summarised day has expired, it is also read from the summary. Dates use the tables' time zone.
    """
    sealed_days = tables.sealed_days()
    time_zone = tables.time_zone
    logins = tables.logins
    first_open_days = {
        numproxy: day + timedelta((numproxy, day) in sealed_days)
        for numproxy, day in tables.last_summarised_days().items()
    }
    cutoffs = create_local_dataframe(
        tables.spark, first_open_days.items(), "numproxy bigint, first_open date"
    )
    user_summary = tables.summary.filter(F.col("par") == USER_GRAIN).withColumn(
        "day", epoch_seconds_to_date("ts_s", time_zone)
    )
    summarised_usage = (
        lookup(user_summary, cutoffs, ["numproxy"], "inner")
        .filter(F.col("day") < F.col("first_open"))
        .select("day", "login_id", F.col("sizeinbytes").alias("summary_bytes"))
    )
    recent_usage = tables.read_from(TRAFFIC, first_open_days).select(
        day_of("ts_ms", time_zone).alias("day"),
        "login_id",
        F.col("sizeinbytes").alias("recent_bytes"),
    )
    byte_sums = sum_columns("summary_bytes", "recent_bytes")
    return (
        union_all([summarised_usage, recent_usage])
        .groupBy("day", "login_id")
        .agg(*byte_sums)
        .join(logins, "login_id", "left")
        .groupBy(format_month("day").alias("utc_month"), "login")
        .agg(*byte_sums)
        .fillna(0)
        .withColumn("total_bytes", F.col("summary_bytes") + F.col("recent_bytes"))
    )


def daily_usage(traffic: DataFrame, logins: DataFrame) -> DataFrame:
    """Return volume, active minutes, distinct hosts and rolling 7-day bytes per login and day."""
    # Encode each hour's active minutes as a bitmask, so one aggregation deduplicates both minutes and hosts.
    minute_of_hour = F.pmod(period_index("ts_ms", MINUTE_MS), F.lit(60)).cast("int")
    minute_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), minute_of_hour
    ).alias("minutes")
    activity = traffic.select(
        "login_id", utc_day(), period_index("ts_ms", HOUR_MS).alias("hour"), minute_mask
    )
    host_requests = traffic.select(
        "login_id", utc_day(), host(), *_per_request_volume()
    )
    group_keys = ["utc_day", "hour", "host"]
    aggregates = [
        *sum_columns("requests", "total_bytes"),
        F.bit_or("minutes").alias("minutes"),
    ]
    window_7d = (
        Window.partitionBy("login").orderBy(F.unix_date("utc_day")).rangeBetween(-6, 0)
    )
    return (
        decode(
            _preaggregate_for_login_join(
                union_all([activity, host_requests]), logins, group_keys, aggregates
            ),
            {LOGIN: logins},
        )
        .groupBy("login", *group_keys)
        .agg(*aggregates)
        .groupBy("login", "utc_day")
        .agg(
            *sum_columns("requests", "total_bytes"),
            F.sum(F.bit_count("minutes")).alias("active_minutes"),
            F.count("host").alias("hosts"),
        )
        .withColumn("bytes_7d", F.sum("total_bytes").over(window_7d))
    )


def usage_shares(traffic: DataFrame, logins: DataFrame) -> DataFrame:
    """Return each user's rank by bytes, share of all users' bytes, and cumulative share including ties."""
    bytes_by_id = traffic.groupBy("login_id").agg(
        F.sum("sizeinbytes").alias("total_bytes")
    )
    user_totals = materialize(
        bytes_by_id.join(logins.filter(is_signed_in()), "login_id")
        .groupBy("login")
        .agg(*sum_columns("total_bytes"))
    )
    bytes_at_rank = F.col("total_bytes") * F.col("count")
    ranks = with_running_aggregates(
        user_totals.groupBy("total_bytes").count(),
        [],
        F.desc("total_bytes"),
        -magnitude_block("total_bytes"),
        users_above=sum_before("count"),
        bytes_above=sum_before(bytes_at_rank),
        all_bytes=sum_overall(bytes_at_rank),
    ).select(
        "total_bytes",
        (F.col("users_above") + 1).alias("usage_rank"),
        F.try_divide("total_bytes", "all_bytes").alias("byte_share"),
        F.try_divide(F.col("bytes_above") + bytes_at_rank, "all_bytes").alias(
            "cumulative_share"
        ),
    )
    return lookup(user_totals, materialize(ranks), ["total_bytes"], "inner").select(
        "login", *ranks.columns
    )


def top_hosts_by_user(
    traffic: DataFrame, logins: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each user's `top_n` hosts by bytes, plus a row with a null host that totals any remaining hosts."""
    aggregates = sum_columns("requests", "total_bytes")
    visits = _preaggregate_for_login_join(
        traffic.select("login_id", host(), *_per_request_volume()),
        logins,
        ["host"],
        aggregates,
    )
    host_count = F.lit(1).cast("bigint").alias("hosts")
    host_totals = (
        get_signed_in_requests(visits, logins)
        .groupBy("login", "host")
        .agg(host_count, *aggregates)
    )
    measure_columns = ("hosts", "requests", "total_bytes")
    top_hosts = top_n_per_key(
        host_totals, ["login"], [F.desc("total_bytes"), "host"], top_n
    )
    # Compute the remainder as the total minus the top N, to avoid a full sort of each user's hosts.
    negated_top_hosts = top_hosts.select(
        "login", *((-F.col(name)).alias(name) for name in measure_columns)
    )
    remainder = (
        union_all([host_totals, negated_top_hosts])
        .groupBy("login")
        .agg(*sum_columns(*measure_columns))
        .filter(F.col("hosts") > 0)
    )
    return union_all(
        [top_hosts, remainder.withColumn("place", F.lit(top_n + 1))]
    ).select("login", "place", "host", *measure_columns)


def usage_by_subnet(traffic: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the distinct address count and volume per client subnet and day."""
    address_subnets = addresses.withColumn("subnet", subnet_of(F.col("ipaddress")))
    return (
        traffic.groupBy("ip_id", utc_day())
        .agg(*volume_aggregates())
        .join(address_subnets, "ip_id", "left")
        .groupBy(F.coalesce("subnet", F.lit(UNKNOWN_SUBNET)).alias("subnet"), "utc_day")
        .agg(
            F.count_distinct("ipaddress").alias("addresses"),
            *sum_columns("requests", "total_bytes"),
        )
    )


def largest_transfers(
    traffic: DataFrame, logins: DataFrame, addresses: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` largest requests, including ties.

    The first pass scans only the size column to find the cutoff. The second pass filters on that
    cutoff using predicate pushdown.
    """
    top_sizes = [
        size
        for (size,) in traffic.select("sizeinbytes")
        .orderBy(F.desc("sizeinbytes"))
        .take(top_n)
    ]
    rank = F.array_position(
        F.lit(top_sizes).cast("array<bigint>"), F.col("sizeinbytes")
    )
    ranked = traffic.filter(
        F.col("sizeinbytes") >= min(top_sizes, default=0)
    ).withColumn("size_rank", rank)
    decoded = decode(ranked, {LOGIN: logins, ADDRESS: addresses})
    return decoded.select(
        "size_rank", "ts_ms", "numproxy", "login", "ipaddress", "site", "sizeinbytes"
    )


def daily_quota_crossings(
    traffic: DataFrame,
    logins: DataFrame,
    addresses: DataFrame,
    quota_bytes: int = DAILY_QUOTA_BYTES,
) -> DataFrame:
    """Return the millisecond at which each login or address exceeded the daily quota, and its later usage that day."""
    dimensions = {LOGIN: logins.filter(is_signed_in()), ADDRESS: addresses}
    quota_holders = stack_members(dimensions).withColumnRenamed("member_name", "holder")
    stacked_requests = stack_by_kind(
        traffic,
        {dim.kind: dim.id_column for dim in dimensions},
        "member_id",
        "ts_ms",
        "sizeinbytes",
    )
    usage = stacked_requests.dropna().withColumn("hour", period_index("ts_ms", HOUR_MS))
    member_keys = ["kind", "member_id"]
    quota_keys = ["kind", "holder", "utc_day"]

    # Find the crossing hour from hourly totals first, so only that hour's requests need sorting.
    hourly_by_id = (
        usage.groupBy(*member_keys, utc_day(), "hour")
        .agg(*volume_aggregates())
        .join(quota_holders, member_keys)
    )
    hourly_usage = (
        hourly_by_id.groupBy(*quota_keys, "hour")
        .agg(*sum_columns("requests", "total_bytes"))
        .withColumn("spent", F.lit(0))
    )
    crossing_hours = materialize(
        _find_quota_crossing(hourly_usage, quota_keys, "hour", quota_bytes).join(
            quota_holders, ["kind", "holder"]
        )
    )
    usage_by_timestamp = (
        lookup(usage, crossing_hours, [*member_keys, "hour"], "inner")
        .groupBy(
            *quota_keys,
            "ts_ms",
            "spent",
            F.struct("requests_after", "bytes_after").alias("later"),
        )
        .agg(*volume_aggregates())
    )
    bytes_after = F.col("bytes_after") + F.col("later.bytes_after")
    return _find_quota_crossing(
        usage_by_timestamp, quota_keys, "ts_ms", quota_bytes
    ).select(
        *quota_keys,
        F.col("ts_ms").alias("crossed_ms"),
        (F.col("spent") + F.col("total_bytes") + bytes_after).alias("total_bytes"),
        (F.col("requests_after") + F.col("later.requests_after")).alias(
            "requests_after"
        ),
        bytes_after.alias("bytes_after"),
    )


def active_users(traffic: DataFrame, logins: DataFrame) -> DataFrame:
    """Count daily active, 7-day active, new and lapsed users for every calendar day."""
    active_days_by_id = traffic.select("login_id", utc_day()).distinct()
    date_spine = traffic.agg(
        F.explode(F.sequence(day_of(F.min("ts_ms")), day_of(F.max("ts_ms")))).alias(
            "utc_day"
        )
    )
    login_window = Window.partitionBy("login").orderBy("utc_day")
    max_idle_days = F.least(
        F.datediff(F.lead("utc_day").over(login_window), "utc_day") - 1, F.lit(7)
    )
    # Forward-fill each active day for up to a week, stopping before the user's next one to avoid double counting.
    daily_status = (
        active_days_by_id.join(logins.filter(is_signed_in()), "login_id")
        .select("login", "utc_day")
        .distinct()
        .withColumns(
            {
                "is_first": F.lag("utc_day").over(login_window).isNull(),
                "until": max_idle_days,
            }
        )
        .withColumn("idle_days", F.explode(F.sequence(F.lit(0), "until")))
    )
    idle_days = F.col("idle_days")
    daily_counts = daily_status.groupBy(
        F.date_add("utc_day", idle_days).alias("utc_day")
    ).agg(
        F.count_if(idle_days == 0).alias("active_logins"),
        F.count_if(idle_days < 7).alias("active_7d"),
        F.count_if((idle_days == 0) & F.col("is_first")).alias("new_logins"),
        F.count_if(idle_days == 7).alias("lapsed_logins"),
    )
    return date_spine.join(daily_counts, "utc_day", "left").fillna(0)


def _find_quota_crossing(
    usage: DataFrame, quota_keys: list[str], order_column: str, quota_bytes: int
) -> DataFrame:
    """Return the row per key whose running total crosses the quota, with usage before (`spent`) and after it."""
    running_window = (
        Window.partitionBy(*quota_keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = usage.withColumns(
        {
            "spent": F.col("spent")
            + F.sum("total_bytes").over(running_window)
            - F.col("total_bytes"),
            "requests_after": F.sum("requests").over(full_window)
            - F.sum("requests").over(running_window),
            "bytes_after": F.sum("total_bytes").over(full_window)
            - F.sum("total_bytes").over(running_window),
        }
    )
    return running_totals.filter(
        (F.col("spent") <= quota_bytes)
        & (F.col("spent") + F.col("total_bytes") > quota_bytes)
    )


def _per_request_volume() -> list[Column]:
    """Return a single request's contribution to `volume_aggregates`."""
    return [
        F.lit(1).cast("bigint").alias("requests"),
        F.col("sizeinbytes").alias("total_bytes"),
    ]


def _preaggregate_for_login_join(
    df: DataFrame,
    logins: DataFrame,
    group_keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Pre-aggregate by login ID and `group_keys` to reduce the shuffle when `logins` is too large to broadcast."""
    return (
        df
        if fits_broadcast(logins)
        else df.groupBy("login_id", *group_keys).agg(*aggregates)
    )
