"""Sessionization and identity resolution across logins and client addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.frames import union_all
from proxyledger.functions.clock import MINUTE_MS, period_index
from proxyledger.operators.dimensions import (
    decode,
    is_signed_in,
    get_signed_in_requests,
)
from proxyledger.operators.graphs import connected_components
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import host, sum_columns, volume_aggregates
from proxyledger.operators.ordered import (
    max_before,
    max_overall,
    with_trailing_window,
    sum_before,
    sum_overall,
    time_block,
    with_next,
    with_running_aggregates,
    with_session_start,
)
from proxyledger.schemas import ADDRESS
from proxyledger.sources.scratch import materialize

BROWSING_GAP_MS = 30 * MINUTE_MS
SIGN_IN_VALID_MS = 15 * MINUTE_MS


def user_sessions(
    traffic: DataFrame, logins: DataFrame, gap_ms: int = BROWSING_GAP_MS
) -> DataFrame:
    """Return each user's sessions with volume, host count and entry host. A gap over `gap_ms` ends a session."""
    visits_by_id = traffic.groupBy(
        "login_id", period_index("ts_ms", gap_ms).alias("period"), host()
    ).agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        *volume_aggregates(),
    )
    visits = materialize(get_signed_in_requests(visits_by_id, logins))
    time_bounds = [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")]
    periods = with_session_start(
        visits.groupBy("login", "period").agg(*time_bounds), ["login"], gap_ms
    )
    return (
        visits.join(
            periods.select("login", "period", "session_ms"), ["login", "period"]
        )
        .groupBy("login", "session_ms", "host")
        .agg(*time_bounds, *sum_columns("requests", "total_bytes"))
        .groupBy("login", "session_ms")
        .agg(
            *time_bounds,
            *sum_columns("requests", "total_bytes"),
            F.count("*").alias("hosts"),
            F.min(
                F.when(F.col("start_ms") == F.col("session_ms"), F.col("host"))
            ).alias("entry_host"),
        )
        .drop("session_ms")
    )


def tenancies(traffic: DataFrame, logins: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each address's runs of use by one login, with start time, last-seen time and the next run's start.

    Runs are computed within time blocks first, so only those partial runs need merging across blocks.
    """
    requests = get_signed_in_requests(
        traffic.select("login_id", "ip_id", "ts_ms"), logins, addresses
    )
    partial_runs = with_running_aggregates(
        materialize(_login_runs_within_blocks(requests)),
        ["ipaddress"],
        "from_ms",
        time_block("from_ms"),
        previous=max_before(F.struct("last_ms", "login")),
        position=sum_before("sightings"),
        all_sightings=sum_overall("sightings"),
        final_ms=max_overall("last_ms"),
    )
    login_changes = partial_runs.filter(
        ~F.col("login").eqNullSafe(F.col("previous.login"))
    )
    lead_columns = ["from_ms", "previous", "position"]
    return with_next(
        login_changes, ["ipaddress"], ["from_ms"], time_block("from_ms"), lead_columns
    ).select(
        "ipaddress",
        "from_ms",
        "login",
        F.coalesce("next.previous.last_ms", "final_ms").alias("last_seen_ms"),
        F.col("next.from_ms").alias("until_ms"),
        (F.coalesce("next.position", "all_sightings") - F.col("position")).alias(
            "sightings"
        ),
    )


def likely_users(
    traffic: DataFrame,
    logins: DataFrame,
    addresses: DataFrame,
    valid_ms: int = SIGN_IN_VALID_MS,
) -> DataFrame:
    """Attribute each anonymous request to the user last seen at its address within `valid_ms`, if any."""
    event_keys = ["ipaddress", "ts_ms"]
    anonymous_ids = logins.filter(~is_signed_in()).select("login_id")
    requests = traffic.select(
        "ts_ms", "numproxy", "site", "sizeinbytes", "login_id", "ip_id"
    )
    anonymous = decode(
        lookup(requests, materialize(anonymous_ids), ["login_id"], "inner"),
        {ADDRESS: addresses},
    )
    signed_in = get_signed_in_requests(
        traffic.select("login_id", "ip_id", "ts_ms"), logins, addresses
    )
    events = (
        union_all(
            [
                signed_in,
                anonymous.select(*event_keys, F.lit(True).alias("asked")).dropna(),
            ]
        )
        .groupBy(event_keys)
        .agg(F.min("login").alias("login"), F.max("asked").alias("asked"))
    )
    latest_sign_in = F.max(
        F.when(F.col("login").isNotNull(), F.struct("ts_ms", "login"))
    )
    age_ms = F.col("ts_ms") - F.col("sign_in.ts_ms")
    matches = (
        with_trailing_window(
            events, ["ipaddress"], valid_ms, "sign_in", latest_sign_in.over
        )
        .filter(F.col("asked") & (age_ms <= valid_ms))
        .select(
            *event_keys,
            F.col("sign_in.login").alias("likely_login"),
            age_ms.alias("age_ms"),
        )
    )
    attributed = lookup(anonymous, materialize(matches), event_keys)
    return attributed.select(
        "ts_ms",
        "numproxy",
        "ipaddress",
        "site",
        "sizeinbytes",
        "likely_login",
        "age_ms",
    )


def group_linked_logins(
    traffic: DataFrame, logins: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Group logins into connected components, linked directly or transitively by shared addresses."""
    id_pairs = materialize(traffic.select("login_id", "ip_id").distinct())
    login_addresses = materialize(
        get_signed_in_requests(id_pairs, logins, addresses).distinct()
    )
    # Use each address's minimum login as its representative, and link its other logins to that one.
    representatives = login_addresses.groupBy("ipaddress").agg(
        F.min("login").alias("first_login")
    )
    components = connected_components(
        lookup(login_addresses, representatives, ["ipaddress"], "inner").select(
            "login", "first_login"
        )
    )
    members = materialize(
        union_all(
            [
                login_addresses.select("login"),
                representatives.withColumnRenamed("first_login", "login"),
            ]
        )
        .groupBy("login")
        .agg(F.count("ipaddress").alias("addresses"))
        .join(components.withColumnRenamed("node", "login"), "login", "left")
        .withColumn("group_login", F.coalesce("root", "login"))
    )
    groups = members.groupBy("group_login").agg(
        F.count("*").alias("group_logins"), F.sum("addresses").alias("group_addresses")
    )
    return lookup(members, groups, ["group_login"], "inner").select(
        "login", *groups.columns
    )


def _login_runs_within_blocks(requests: DataFrame) -> DataFrame:
    """Find same-login runs per address and time block, keeping only the minimum login for each millisecond."""
    block_window = Window.partitionBy("ipaddress", "block").orderBy("ts_ms", "login")

    def has_changed(column: str) -> Column:
        return ~F.lag(column).over(block_window).eqNullSafe(F.col(column))

    return (
        requests.distinct()
        .withColumn("block", time_block())
        .withColumn("is_sighting", has_changed("ts_ms"))
        .filter("is_sighting")
        .withColumn("from_ms", F.when(has_changed("login"), F.col("ts_ms")))
        .withColumn(
            "from_ms",
            F.max("from_ms").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("ipaddress", "block", "from_ms", "login")
        .agg(F.max("ts_ms").alias("last_ms"), F.count("*").alias("sightings"))
        .drop("block")
    )
