"""Entry points that run each report on a data directory with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxyledger.reports import audits, connections, estimates, proxies, sites, users
from proxyledger.sources.scratch import create_scratch_folder
from proxyledger.sources.store import TableStore
from proxyledger.sources.tables import Tables


def monthly_login_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly bytes per user, combining the stored summary with requests it does not cover yet."""
    return users.monthly_usage(Tables(spark, data_dir))


def daily_login_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily traffic, time online and rolling seven-day total."""
    tables = Tables(spark, data_dir)
    return users.daily_usage(tables.traffic, tables.logins)


def login_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by bytes to show how concentrated the traffic is."""
    tables = Tables(spark, data_dir)
    return users.usage_shares(tables.traffic, tables.logins)


def top_hosts_per_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each user's traffic into their top five hosts by bytes and the remainder."""
    tables = Tables(spark, data_dir)
    return users.top_hosts_by_user(tables.traffic, tables.logins)


def subnet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by IPv4 or IPv6 client subnet."""
    tables = Tables(spark, data_dir)
    return users.usage_by_subnet(tables.traffic, tables.addresses)


def largest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest transfers with their users and client addresses."""
    tables = Tables(spark, data_dir)
    return users.largest_transfers(tables.traffic, tables.logins, tables.addresses)


def quota_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each user or address exceeded the daily byte quota, and its usage afterwards."""
    tables = Tables(spark, data_dir)
    return users.daily_quota_crossings(tables.traffic, tables.logins, tables.addresses)


def active_login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, weekly active, new and lapsed users for licence and capacity planning."""
    tables = Tables(spark, data_dir)
    return users.active_users(tables.traffic, tables.logins)


def site_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each requested URL to its site key, both by the default rule and with the scheme stripped."""
    return sites.map_urls_to_site_keys(Tables(spark, data_dir).traffic)


def hourly_site_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic by domain, stripping the scheme so plain HTTP requests are not grouped under it."""
    return sites.hourly_domain_volume(Tables(spark, data_dir).traffic)


def top_hosts_per_proxy_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by bytes per proxy and day, each with its top user."""
    tables = Tables(spark, data_dir)
    return sites.top_hosts_by_day(tables.traffic, tables.logins)


def weekly_host_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's traffic week over week, flagging new, returning and inactive hosts."""
    return sites.weekly_trends(Tables(spark, data_dir).traffic)


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the search phrases found in URL query strings."""
    return sites.search_phrases(Tables(spark, data_dir).traffic)


def host_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each host's responses by HTTP status class to identify failing and blocked sites."""
    tables = Tables(spark, data_dir)
    return sites.status_breakdown(tables.traffic, tables.statuses)


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive server errors per host, with their recovery times."""
    tables = Tables(spark, data_dir)
    return sites.outages(tables.traffic, tables.statuses)


def local_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by local hour and day, handling DST transitions and half-hour UTC offsets."""
    return proxies.volume_by_local_hour(Tables(spark, data_dir).traffic)


def usage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by proxy, HTTP method and content type, with all subtotals."""
    return proxies.volume_cube(Tables(spark, data_dir).traffic)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proxy's average load by weekday and hour, including hours with no traffic."""
    return proxies.volume_by_hour_of_week(Tables(spark, data_dir).traffic)


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each proxy's daily cache hit ratios by requests and by bytes."""
    tables = Tables(spark, data_dir)
    return proxies.daily_cache_hit_ratios(tables.traffic, tables.statuses)


def repeated_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated upstream fetches per host to show where caching would save the most."""
    tables = Tables(spark, data_dir)
    return proxies.refetches_by_host(tables.traffic, tables.statuses)


def cache_lifetime_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests and bytes each proxy's cache could save with TTLs from one minute to one week."""
    tables = Tables(spark, data_dir)
    return proxies.savings_by_lifetime(tables.traffic, tables.statuses)


def billable_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each proxy's weekly 95th-percentile bandwidth, the metric used for uplink billing."""
    return proxies.billed_bandwidth(Tables(spark, data_dir).traffic)


def peak_open_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent connections per proxy and hour."""
    return connections.peak_connections(Tables(spark, data_dir).access_log)


def upstream_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response-time percentiles per route and peer to identify slow upstreams."""
    return connections.response_times(Tables(spark, data_dir).access_log)


def spread_transfer_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput per minute, prorating each transfer's bytes over its duration."""
    return connections.throughput_by_minute(Tables(spark, data_dir).access_log)


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts by category and out-of-order record delays for each delivered log file."""
    return audits.profile_log_files(Tables(spark, data_dir).access_log)


def overlapping_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered unchanged or with appended lines, before a load double-counts them."""
    return audits.find_file_overlaps(Tables(spark, data_dir).access_log)


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that byte totals in both summary grains match the requests for each proxy and day."""
    tables = Tables(spark, data_dir)
    return audits.summary_verdicts(tables.traffic, tables.summary, tables.time_zone)


def check_dimension_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and dangling foreign keys in the requests, and unused and duplicate dimension members."""
    tables = Tables(spark, data_dir)
    return audits.check_referential_integrity(tables.traffic, tables.dimensions())


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loader's audit log per day: lines processed, slow runs and unfinished runs."""
    return audits.run_history(Tables(spark, data_dir).load_runs)


def proxy_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps in each proxy's traffic, which may indicate outages or missing log files."""
    return audits.find_traffic_gaps(Tables(spark, data_dir).traffic)


def approx_host_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches per host and use them to estimate weekly distinct users."""
    tables = Tables(spark, data_dir)
    store = TableStore(spark, create_scratch_folder(spark, "sketches").path)
    with store.run():
        store.append(
            estimates.VISITOR_SKETCHES,
            estimates.daily_visitor_sketches(tables.traffic, tables.logins),
        )
    return estimates.estimate_weekly_visitors(store.read(estimates.VISITOR_SKETCHES))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-size percentiles per proxy and content type to help set cache object size limits."""
    return estimates.estimate_size_quantiles(Tables(spark, data_dir).traffic)


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most requested URLs without aggregating the long tail of rare ones."""
    return estimates.find_heavy_hitter_urls(Tables(spark, data_dir).traffic)
