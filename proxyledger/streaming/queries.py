"""Queries that replay a data folder's archived batches, restarting before each, and return the streaming output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from proxyledger.schemas import ADDRESS, LOGIN
from proxyledger.sources.tables import Tables
from proxyledger.streaming.alerts import ChallengeAnswers, ErrorWindows, UnknownClients
from proxyledger.streaming.follower import replay
from proxyledger.streaming.loading import DistinctRecords, ProxyLag, WarehouseLoader
from proxyledger.streaming.usage import ClientSessions, HourlyUsage, QuotaBlocklist


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse incrementally and return its requests, each with the batch that loaded it."""
    return replay(Tables(spark, data_dir).access_log, WarehouseLoader).result()


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests, deduplicated within and across batches."""
    return replay(Tables(spark, data_dir).access_log, DistinctRecords).result()


def stream_proxy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proxy's event-time lag and late record count after each batch."""
    return replay(Tables(spark, data_dir).access_log, ProxyLag).result()


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and byte totals per user, site and hour."""
    return replay(Tables(spark, data_dir).access_log, HourlyUsage).result()


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions of each client IP address."""
    return replay(Tables(spark, data_dir).access_log, ClientSessions).result()


def stream_quota_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who exceeded their monthly quota, with the batch in which they exceeded it."""
    return replay(Tables(spark, data_dir).access_log, QuotaBlocklist).result()


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server errors per proxy over sliding windows, with alerts."""
    return replay(Tables(spark, data_dir).access_log, ErrorWindows).result()


def stream_challenge_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authentication challenge with the responding user and response time, if it was answered."""
    return replay(Tables(spark, data_dir).access_log, ChallengeAnswers).result()


def stream_unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logins and IP addresses in the logs that are missing from the warehouse dimensions."""
    tables = Tables(spark, data_dir)
    follower_factory = partial(
        UnknownClients, members={LOGIN: tables.logins, ADDRESS: tables.addresses}
    )
    return replay(tables.access_log, follower_factory).result()
