"""Streaming alert tables for server errors, failed sign-ins and unknown clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import union_all
from proxyledger.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    day_of,
    epoch_seconds_to_date,
)
from proxyledger.functions.statuses import is_auth_challenge, is_server_error
from proxyledger.operators.dimensions import (
    Members,
    is_signed_in,
    stack_by_kind,
    stack_members,
)
from proxyledger.operators.measures import sum_columns
from proxyledger.operators.ordered import with_trailing_window
from proxyledger.operators.parsing import parse_records
from proxyledger.schemas import Table
from proxyledger.streaming.follower import UpdatingFollower
from proxyledger.streaming.state import (
    PROXY_DAY_PARTITION_DDL,
    DeliveryBounds,
    append_unseen,
    events_table,
    parse_records_with_digest,
    seen_lines_table,
)

WINDOW_MS = 15 * MINUTE_MS
SLIDE_MS = 5 * MINUTE_MS
ALARM_MIN_ERRORS = 3
ALARM_MIN_PERCENT = 10
CHALLENGE_TIMEOUT_MS = 10 * SECOND_MS


class ErrorWindows(UpdatingFollower):
    """Count requests and server errors per proxy and sliding window, with an alarm flag that late data can change."""

    output = Table(
        "error_windows",
        "numproxy bigint, window_s bigint, requests bigint, errors bigint",
        PROXY_DAY_PARTITION_DDL,
    )
    seen = seen_lines_table("is_error boolean")

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        records_df = parse_records_with_digest(lines_df).withColumn(
            "is_error", is_server_error("httpstatus")
        )
        return records_df.select("batch_no", *self.seen.columns)

    def changes(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        window = F.window(
            F.timestamp_millis("ts_ms"),
            f"{WINDOW_MS} milliseconds",
            f"{SLIDE_MS} milliseconds",
        )
        return (
            append_unseen(self.store, self.seen, batch_df)
            .select(
                "numproxy",
                window,
                F.lit(1).alias("requests"),
                F.col("is_error").cast("int").alias("errors"),
            )
            .withColumn("window_s", F.unix_seconds("window.start"))
        )

    def fold(self, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("numproxy", "window_s").agg(
            *sum_columns("requests", "errors")
        )
        return counts_df.withColumn("day", epoch_seconds_to_date("window_s"))

    def result(self) -> DataFrame:
        is_alarm = (F.col("errors") >= ALARM_MIN_ERRORS) & (
            F.col("errors") * 100 >= F.col("requests") * ALARM_MIN_PERCENT
        )
        return super().result().withColumn("alarm", is_alarm)


class ChallengeAnswers(UpdatingFollower):
    """Match each authentication challenge to its authenticated retry, regardless of arrival order."""

    exchange = ("numproxy", "ipaddress", "site")
    answers = events_table(
        "answers",
        "numproxy bigint, ipaddress string, site string, ts_ms bigint, login string",
    )
    output = Table(
        "challenges",
        f"{answers.ddl}, delay_ms bigint",
        PROXY_DAY_PARTITION_DDL,
        ("ts_ms",),
    )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        records_df = parse_records(lines_df).withColumn(
            "challenged", is_auth_challenge("httpstatus")
        )
        auth_events_df = records_df.filter(F.col("challenged") | is_signed_in())
        return auth_events_df.select("batch_no", "challenged", *self.answers.columns)

    def changes(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Return new challenges, plus stored ones in or just before the batch's time range whose match has improved."""
        bounds = DeliveryBounds(batch_df)
        bounds.append(
            self.store, self.answers, batch_df.filter(~F.col("challenged")).distinct()
        )
        stored_df = bounds.read(self.store, self.output, back_ms=CHALLENGE_TIMEOUT_MS)
        challenges_df = union_all([stored_df, batch_df.filter("challenged")])
        event_dfs = [
            challenges_df.select(
                *self.exchange, "ts_ms", F.lit(True).alias("challenged")
            ),
            bounds.read(
                self.store, self.answers, CHALLENGE_TIMEOUT_MS, CHALLENGE_TIMEOUT_MS
            ),
        ]
        return (
            self._answered(union_all(event_dfs))
            .select(stored_df.columns)
            .subtract(stored_df)
        )

    def fold(self, df: DataFrame) -> DataFrame:
        earliest_retry = F.min(
            F.when(F.col("login").isNotNull(), F.struct("delay_ms", "login"))
        ).alias("answer")
        challenges_df = df.groupBy(*self.exchange, "ts_ms").agg(earliest_retry)
        return challenges_df.select(
            *self.exchange, "ts_ms", "answer.*", day_of("ts_ms").alias("day")
        )

    def _answered(self, events_df: DataFrame) -> DataFrame:
        """Return one row per distinct challenge, with the next authenticated retry if it is within the timeout."""
        deduplicated_df = events_df.groupBy(*self.exchange, "ts_ms").agg(
            F.max("challenged").alias("challenged"), F.min("login").alias("login")
        )
        next_retry = F.min(
            F.when(F.col("login").isNotNull(), F.struct("ts_ms", "login"))
        )
        delay_ms = F.col("answer.ts_ms") - F.col("ts_ms")
        within_timeout = delay_ms <= CHALLENGE_TIMEOUT_MS
        return (
            with_trailing_window(
                deduplicated_df,
                self.exchange,
                CHALLENGE_TIMEOUT_MS,
                "answer",
                next_retry.over,
                -F.col("ts_ms"),
            )
            .filter("challenged")
            .withColumns(
                {
                    "login": F.when(within_timeout, F.col("answer.login")),
                    "delay_ms": F.when(within_timeout, delay_ms),
                }
            )
        )


class UnknownClients(UpdatingFollower):
    """Track names in incoming logs that are missing from the given dimensions, with first and last seen times."""

    output = Table(
        "watch_list",
        "kind string, member_name string, first_batch int, first_ms bigint, last_ms bigint",
        "kind string",
    )

    def __init__(
        self, spark: SparkSession, inbox: str, location: str, members: Members
    ) -> None:
        super().__init__(spark, inbox, location)
        self.members = members

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        name_columns = {
            dimension.kind: dimension.name_column for dimension in self.members
        }
        return stack_by_kind(
            parse_records(lines_df), name_columns, "member_name", "batch_no", "ts_ms"
        )

    def changes(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        tracking_columns = {
            "first_batch": F.lit(batch_no),
            "first_ms": F.col("ts_ms"),
            "last_ms": F.col("ts_ms"),
        }
        return self.fold(batch_df.withColumns(tracking_columns)).join(
            stack_members(self.members), ["kind", "member_name"], "anti"
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("kind", "member_name").agg(
            F.min("first_batch").alias("first_batch"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
