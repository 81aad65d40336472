"""Queries that run each model on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxyledger.learning import forecasts, hosts, templates, users
from proxyledger.sources.tables import Tables


def hosts_visited_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs with high user overlap, for extending blocklists and site categories."""
    tables = Tables(spark, data_dir)
    return hosts.find_similar_host_pairs(tables.traffic, tables.logins)


def frequent_host_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of hosts that users often visit on the same day, so access rules can allow them together."""
    tables = Tables(spark, data_dir)
    return hosts.find_frequent_host_sets(tables.traffic, tables.logins)


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts by PageRank over users' host-to-host transitions."""
    tables = Tables(spark, data_dir)
    return hosts.compute_host_page_rank(tables.traffic, tables.logins)


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of hosts visited by the same users, as candidate site categories."""
    tables = Tables(spark, data_dir)
    return hosts.detect_host_communities(tables.traffic, tables.logins)


def similar_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who visit nearly the same hosts, such as duplicate accounts or cloned machines."""
    tables = Tables(spark, data_dir)
    return users.find_similar_user_pairs(tables.traffic, tables.logins)


def cluster_login_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by hourly activity profile, e.g. into morning, evening and night workers."""
    tables = Tables(spark, data_dir)
    return users.cluster_by_hourly_activity(tables.traffic, tables.logins)


def score_unexpected_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each user's first visit to each host."""
    tables = Tables(spark, data_dir)
    return users.score_visit_anomalies(tables.traffic, tables.logins)


def predict_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cache hit probabilities for the last week's GET requests, to inform caching rules for unseen objects."""
    tables = Tables(spark, data_dir)
    return forecasts.predict_cache_hit_probabilities(tables.traffic, tables.statuses)


def forecast_proxy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-ahead forecasts of each proxy's hourly request counts alongside the actuals."""
    return forecasts.forecast_hourly_load(Tables(spark, data_dir).traffic)


def learn_url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract URL templates per host, with IDs and tokens as wildcards, to group requests by page type."""
    return templates.extract_url_templates(Tables(spark, data_dir).traffic)
