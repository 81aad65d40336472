"""Detect signs of brute forcing, beaconing, data exfiltration, phishing and lateral movement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from proxyledger.functions.clock import MINUTE_MS, SECOND_MS
from proxyledger.functions.statuses import is_denied
from proxyledger.operators.dimensions import is_signed_in, get_signed_in_requests
from proxyledger.operators.graphs import compute_earliest_arrivals
from proxyledger.operators.joins import lookup, spread
from proxyledger.operators.measures import host, sum_columns, utc_day
from proxyledger.operators.ordered import with_trailing_window
from proxyledger.schemas import ADDRESS, LOGIN, Dimension
from proxyledger.sources.scratch import materialize, scratch_scope

SUSPECT_TRANSFER_BYTES = 1_000_000_000
HOST_NAME_LENGTHS = (6, 253)


def detect_denial_bursts(
    traffic: DataFrame,
    addresses: DataFrame,
    statuses: DataFrame,
    window_ms: int = MINUTE_MS,
    min_denials: int = 10,
) -> DataFrame:
    """Summarise, per address and day, the denials whose rolling count over `window_ms` is at least `min_denials`."""

    def rolling_count(window: WindowSpec) -> Column:
        # Subtract two running sums: they update incrementally, whereas a sliding frame is recomputed for each row.
        running_count = F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        return running_count - F.zeroifnull(
            F.sum("count").over(
                window.rangeBetween(Window.unboundedPreceding, -window_ms)
            )
        )

    denied_statuses = statuses.filter(is_denied("httpstatus")).select("status_id")
    denials = lookup(
        traffic.select("status_id", "ip_id", "ts_ms"),
        denied_statuses,
        ["status_id"],
        "inner",
    )
    denial_counts = (
        lookup(denials, addresses, ["ip_id"], "inner")
        .groupBy("ipaddress", "ts_ms")
        .count()
    )
    return (
        with_trailing_window(
            denial_counts, ["ipaddress"], window_ms, "level", rolling_count
        )
        .filter(F.col("level") >= min_denials)
        .groupBy("ipaddress", utc_day())
        .agg(
            F.sum("count").alias("burst_requests"),
            F.min("ts_ms").alias("first_ms"),
            F.max("level").alias("peak_level"),
        )
    )


def detect_beacons(
    traffic: DataFrame,
    addresses: DataFrame,
    min_gaps: int = 20,
    min_period_ms: int = 10 * SECOND_MS,
    jitter_percent: int = 10,
    min_steady_percent: int = 80,
) -> DataFrame:
    """Find addresses that contact a host at regular intervals, with most gaps within `jitter_percent` of the median."""
    pair_keys = ["ipaddress", "host"]
    requests = lookup(
        traffic.select("ip_id", host(), "ts_ms"), addresses, ["ip_id"], "inner"
    )
    distinct_requests = materialize(requests.select(*pair_keys, "ts_ms").distinct())
    # At least half of a beacon's gaps are one period or longer, so its time span caps its request count.
    # This prunes high-volume pairs, and the data's time range bounds the size of the remaining ones.
    fits_time_span = F.floor(F.col("gaps") / 2) * min_period_ms <= F.col(
        "last_ms"
    ) - F.col("first_ms")
    candidate_pairs = materialize(
        distinct_requests.groupBy(pair_keys)
        .agg(
            (F.count("*") - 1).alias("gaps"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
        .filter((F.col("gaps") >= min_gaps) & fits_time_span)
    )
    pair_window = Window.partitionBy(pair_keys)
    is_median = F.row_number().over(pair_window.orderBy("gap_ms")) == F.ceil(
        F.col("gaps") / 2
    )
    is_steady = (
        F.abs(F.col("gap_ms") - F.col("period_ms")) * 100
        <= F.col("period_ms") * jitter_percent
    )
    return (
        lookup(distinct_requests, candidate_pairs, pair_keys, "inner")
        .withColumn(
            "gap_ms", F.col("ts_ms") - F.lag("ts_ms").over(pair_window.orderBy("ts_ms"))
        )
        .filter(F.col("gap_ms").isNotNull())
        .withColumn("period_ms", F.when(is_median, F.col("gap_ms")))
        .withColumn("period_ms", F.max("period_ms").over(pair_window))
        .groupBy(*pair_keys, "period_ms", "gaps")
        .agg(
            F.count_if(is_steady).alias("steady_gaps"),
            F.min("first_ms").alias("first_ms"),
        )
        .filter(
            (F.col("period_ms") >= min_period_ms)
            & (F.col("steady_gaps") * 100 >= F.col("gaps") * min_steady_percent)
        )
    )


def detect_usage_anomalies(
    traffic: DataFrame, logins: DataFrame, min_days: int = 5, min_score: int = 10
) -> DataFrame:
    """Find days on which a user's bytes exceed their median by more than `min_score` median absolute deviations."""

    def lower_median(values: Column) -> Column:
        return F.element_at(
            F.sort_array(values), F.ceil(F.size(values) / 2).cast("int")
        )

    usage_history = (
        traffic.groupBy("login_id", utc_day())
        .agg(F.sum("sizeinbytes").alias("total_bytes"))
        .join(logins.filter(is_signed_in()), "login_id")
        .groupBy("login", "utc_day")
        .agg(*sum_columns("total_bytes"))
        .groupBy("login")
        .agg(F.collect_list(F.struct("utc_day", "total_bytes")).alias("days"))
    )
    daily_totals = F.col("days.total_bytes")
    median_bytes = F.col("usual_bytes")
    mad_bytes = F.col("spread_bytes")
    excess_bytes = F.col("total_bytes") - median_bytes
    return (
        usage_history.filter(F.size("days") >= min_days)
        .withColumn("usual_bytes", lower_median(daily_totals))
        .withColumn(
            "spread_bytes",
            lower_median(
                F.transform(daily_totals, lambda total: F.abs(total - median_bytes))
            ),
        )
        .select("login", F.inline("days"), median_bytes, mad_bytes)
        .filter(
            (mad_bytes > 0) & (excess_bytes > mad_bytes.cast("decimal(20)") * min_score)
        )
        .withColumn("score", excess_bytes / mad_bytes)
    )


def detect_lookalike_hosts(
    traffic: DataFrame, min_requests: int = 20, min_ratio: int = 5
) -> DataFrame:
    """Find hosts at Levenshtein distance 1 from a host with far more requests.

    Each hostname yields one wildcard pattern per possible substitution or insertion, used as the join key.
    The wildcard is a slash, which cannot occur in a hostname. Names one edit apart share a pattern, and
    the alphabet size bounds the number of names per pattern.
    """
    hostname = F.col("host")
    hosts = traffic.groupBy(host()).agg(F.count("*").alias("requests"))
    hosts = materialize(hosts).filter(
        F.length(hostname).between(*HOST_NAME_LENGTHS) & hostname.rlike("[a-z]")
    )

    def explode_patterns(candidates: DataFrame, column_prefix: str) -> DataFrame:
        suffix = F.substr(hostname, F.col("kept") + F.col("replaced") + 1)
        pattern_hash = F.xxhash64(
            F.concat(F.left(hostname, F.col("kept")), F.lit("/"), suffix)
        )
        return (
            spread(candidates, ["host"])
            .withColumn("kept", F.explode(F.sequence(F.lit(0), F.length(hostname))))
            .withColumn("replaced", F.explode(F.lit([0, 1])))
            .select(
                pattern_hash.alias("pattern"),
                hostname.alias(f"{column_prefix}_host"),
                F.col("requests").alias(f"{column_prefix}_requests"),
            )
        )

    known_patterns = explode_patterns(
        hosts.filter(F.col("requests") >= min_requests), "known"
    )
    return (
        explode_patterns(hosts, "suspect")
        .join(known_patterns.hint("merge"), "pattern")
        .filter(F.col("known_requests") >= F.col("suspect_requests") * min_ratio)
        .filter(F.levenshtein("suspect_host", "known_host") == 1)
        .select("suspect_host", "known_host", "suspect_requests", "known_requests")
        .distinct()
    )


def exposure(
    traffic: DataFrame,
    logins: DataFrame,
    addresses: DataFrame,
    suspect_bytes: int = SUSPECT_TRANSFER_BYTES,
) -> DataFrame:
    """Return the earliest time at which each login and address is reachable from a suspect transfer.

    Exposure propagates transitively between logins and addresses via requests at or after the exposure time.
    """

    def build_node_id(dimension: Dimension, alias: str) -> Column:
        return F.concat(F.lit(f"{dimension.kind} "), dimension.name_column).alias(alias)

    requests = traffic.select("login_id", "ip_id", "ts_ms")
    with scratch_scope() as keep_result:
        suspect_requests = get_signed_in_requests(
            requests.filter(traffic["sizeinbytes"] >= suspect_bytes), logins, addresses
        )
        seed_nodes = materialize(
            suspect_requests.groupBy(build_node_id(LOGIN, "node")).agg(
                F.min("ts_ms").alias("since_ms")
            )
        )
        [first_ms] = seed_nodes.agg(F.min("since_ms")).first()
        later_requests = get_signed_in_requests(
            requests.filter(F.col("ts_ms") >= first_ms), logins, addresses
        )
        edges = materialize(
            later_requests.select(
                build_node_id(LOGIN, "a"), build_node_id(ADDRESS, "b"), "ts_ms"
            ).distinct()
        )
        node_parts = F.split("node", " ", 2)
        exposed_nodes = compute_earliest_arrivals(edges, seed_nodes).select(
            node_parts[0], node_parts[1], "since_ms"
        )
        return keep_result(exposed_nodes.toDF("kind", "member_name", "exposed_ms"))
