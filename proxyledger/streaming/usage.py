"""Streaming usage metrics. Late records are always included, and duplicate lines are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import union_all
from proxyledger.functions.clock import (
    MINUTE_MS,
    day_of,
    epoch_seconds_to_date,
    hour_start_s,
    format_month,
    period_index,
)
from proxyledger.functions.urls import site_key
from proxyledger.operators.dimensions import is_signed_in
from proxyledger.operators.joins import on_shelves_of, sort_bucket_of
from proxyledger.operators.measures import sum_columns
from proxyledger.operators.ordered import with_session_start
from proxyledger.schemas import Table
from proxyledger.streaming.follower import InboxFollower, UpdatingFollower
from proxyledger.streaming.state import (
    PROXY_DAY_PARTITION_DDL,
    MergeOnReadTable,
    append_unseen,
    parse_records_with_digest,
    seen_lines_table,
)

MONTHLY_QUOTA_BYTES = 10_000_000
CLIENT_SESSION_GAP_MS = 15 * MINUTE_MS


class HourlyUsage(UpdatingFollower):
    """Aggregates requests and bytes per proxy, hour, login and site key. Late records update their hour's totals."""

    output = Table(
        "hourly_usage",
        "numproxy bigint, hour_s bigint, login string, site_key string, requests bigint, total_bytes bigint",
        PROXY_DAY_PARTITION_DDL,
    )
    seen = seen_lines_table("login string, site_key string, sizeinbytes bigint")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return (
            parse_records_with_digest(lines)
            .withColumn("site_key", site_key("site"))
            .select("batch_no", *self.seen.columns)
        )

    def changes(self, rows: DataFrame, batch_no: int) -> DataFrame:
        return _with_volume_columns(
            append_unseen(self.store, self.seen, rows)
        ).withColumn("hour_s", hour_start_s("ts_ms"))

    def fold(self, rows: DataFrame) -> DataFrame:
        usage = rows.groupBy("numproxy", "hour_s", "login", "site_key").agg(
            *sum_columns("requests", "total_bytes")
        )
        return usage.withColumn("day", epoch_seconds_to_date("hour_s"))


class ClientSessions(UpdatingFollower):
    """Sessionizes requests by IP address. A late record can extend a session or merge two adjacent sessions."""

    output = Table(
        "client_sessions",
        "ipaddress string, start_ms bigint, end_ms bigint, requests bigint, total_bytes bigint",
        "day date",
    )
    seen = seen_lines_table("ipaddress string, sizeinbytes bigint")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        location: str,
        gap_ms: int = CLIENT_SESSION_GAP_MS,
    ) -> None:
        super().__init__(spark, inbox, location)
        self.gap_ms = gap_ms

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_records_with_digest(lines).select("batch_no", *self.seen.columns)

    def changes(self, rows: DataFrame, batch_no: int) -> DataFrame:
        interval_columns = {"start_ms": F.col("ts_ms"), "end_ms": F.col("ts_ms")}
        return _with_volume_columns(
            append_unseen(self.store, self.seen, rows)
        ).withColumns(interval_columns)

    def fold(self, rows: DataFrame) -> DataFrame:
        aggs = (
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *sum_columns("requests", "total_bytes"),
        )
        intervals = rows.groupBy(
            "ipaddress", period_index("start_ms", self.gap_ms)
        ).agg(*aggs)
        sessions = (
            with_session_start(intervals, ["ipaddress"], self.gap_ms)
            .groupBy("ipaddress", "session_ms")
            .agg(*aggs)
        )
        return sessions.withColumn("day", day_of("end_ms"))


class QuotaBlocklist(InboxFollower):
    """Blocklists a login at most once per month, recording the batch in which its usage first exceeds the quota."""

    output = Table(
        "blocklist", "login string, utc_month string, batch_no int, used_bytes bigint"
    )
    usage = Table(
        "monthly_usage",
        "login string, utc_month string, shelf int, used_bytes bigint",
        "utc_month string",
        ("shelf",),
    )
    seen = seen_lines_table("login string, sizeinbytes bigint")

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        location: str,
        quota_bytes: int = MONTHLY_QUOTA_BYTES,
    ) -> None:
        super().__init__(spark, inbox, location)
        self.quota_bytes = quota_bytes

    def prepare(self, lines: DataFrame) -> DataFrame:
        return (
            parse_records_with_digest(lines)
            .filter(is_signed_in())
            .select("batch_no", *self.seen.columns)
        )

    def merge(self, rows: DataFrame, batch_no: int) -> None:
        group_keys = ["login", "utc_month", "shelf"]
        new_records = append_unseen(self.store, self.seen, rows).select(
            "login",
            format_month(day_of("ts_ms")).alias("utc_month"),
            sort_bucket_of("login"),
            "sizeinbytes",
        )
        month_partitions = {
            tuple(row) for row in new_records.select("utc_month").distinct().collect()
        }
        prior_bytes = F.zeroifnull(F.sum("used_bytes"))
        new_bytes = F.sum("sizeinbytes")
        newly_blocked = (
            union_all(
                [
                    on_shelves_of(
                        self.store.read(self.usage, month_partitions),
                        new_records,
                        "login",
                    ),
                    new_records,
                ]
            )
            .groupBy(group_keys)
            .agg(
                prior_bytes.alias("earlier_bytes"),
                (prior_bytes + new_bytes).alias("total_bytes"),
            )
            .filter(
                (F.col("earlier_bytes") <= self.quota_bytes)
                & (F.col("total_bytes") > self.quota_bytes)
            )
        )
        blocklist_columns = {
            "batch_no": F.lit(batch_no),
            "used_bytes": F.col("total_bytes"),
        }
        self.store.append(self.output, newly_blocked.withColumns(blocklist_columns))
        usage_table = MergeOnReadTable(
            self.usage,
            lambda df: df.groupBy(group_keys).agg(*sum_columns("used_bytes")),
        )
        usage_table.upsert(
            self.store, new_records.withColumnRenamed("sizeinbytes", "used_bytes")
        )


def _with_volume_columns(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"requests": F.lit(1), "total_bytes": F.col("sizeinbytes")}
    )
