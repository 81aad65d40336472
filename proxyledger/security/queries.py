"""Entry points that run each security analysis on a data directory with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proxyledger.security import identity, sharing, threats
from proxyledger.sources.tables import Tables


def browsing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's browsing sessions, with their time range, volume and entry host."""
    tables = Tables(spark, data_dir)
    return identity.user_sessions(tables.traffic, tables.logins)


def address_tenancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals during which each login held a client address."""
    tables = Tables(spark, data_dir)
    return identity.tenancies(tables.traffic, tables.logins, tables.addresses)


def attribute_anonymous_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous request to a likely user, based on the latest sign-in at its address."""
    tables = Tables(spark, data_dir)
    return identity.likely_users(tables.traffic, tables.logins, tables.addresses)


def shared_login_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins used from two addresses at nearly the same time, a sign of shared or stolen credentials."""
    tables = Tables(spark, data_dir)
    return sharing.simultaneous_addresses(
        tables.traffic, tables.logins, tables.addresses
    )


def login_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logins that are linked directly or transitively by shared client addresses."""
    tables = Tables(spark, data_dir)
    return identity.group_linked_logins(tables.traffic, tables.logins, tables.addresses)


def denied_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with many denied requests within a minute, a sign of brute forcing or a retry loop."""
    tables = Tables(spark, data_dir)
    return threats.detect_denial_bursts(
        tables.traffic, tables.addresses, tables.statuses
    )


def periodic_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that contact a host at regular intervals, such as malware beacons and forgotten pollers."""
    tables = Tables(spark, data_dir)
    return threats.detect_beacons(tables.traffic, tables.addresses)


def unusual_login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a user transferred far more bytes than their baseline."""
    tables = Tables(spark, data_dir)
    return threats.detect_usage_anomalies(tables.traffic, tables.logins)


def lookalike_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rarely used hosts at edit distance 1 from a popular host, a sign of typosquatting or phishing."""
    return threats.detect_lookalike_hosts(Tables(spark, data_dir).traffic)


def trace_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how far a compromise could have spread over time from suspect accounts through shared addresses."""
    tables = Tables(spark, data_dir)
    return threats.exposure(tables.traffic, tables.logins, tables.addresses)
