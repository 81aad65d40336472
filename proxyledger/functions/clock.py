"""Calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOURS_PER_WEEK = 7 * 24


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def period_start(value: Column | str, width: int) -> Column:
    """Round `value` down to a multiple of `width`."""
    return _to_column(value) - F.pmod(value, F.lit(width))


def period_index(value: Column | str, width: int) -> Column:
    """Return the index of the period containing `value`, using exact floor division by `width`."""
    return F.call_function("div", period_start(value, width), F.lit(width))


def epoch_second(ms: Column | str) -> Column:
    return period_index(ms, SECOND_MS)


def hour_start_s(ms: Column | str) -> Column:
    """Return the start of the hour in epoch seconds."""
    return period_index(ms, HOUR_MS) * (HOUR_MS // SECOND_MS)


def to_local_ms(ms: Column | str, time_zone: str) -> Column:
    """Convert to wall-clock time in `time_zone`, as milliseconds since local 1970-01-01 00:00.

    When daylight saving time ends, both occurrences of the repeated hour map to the same values.
    """
    if time_zone == UTC:
        return _to_column(ms)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), time_zone))


def day_of(ms: Column | str, time_zone: str = UTC) -> Column:
    return F.date_from_unix_date(
        period_index(to_local_ms(ms, time_zone), DAY_MS).cast("int")
    )


def epoch_seconds_to_date(seconds: Column | str, time_zone: str = UTC) -> Column:
    return day_of(_to_column(seconds) * SECOND_MS, time_zone)


def date_to_epoch_seconds(day: Column | str, time_zone: Column | str = UTC) -> Column:
    """Return the start of `day` in `time_zone` as epoch seconds."""
    local_midnight = F.timestamp_millis(F.unix_date(day).cast("bigint") * DAY_MS)
    return F.unix_seconds(F.to_utc_timestamp(local_midnight, time_zone))


def epoch_ms_to_date_scalar(ms: int, time_zone: str = UTC) -> date:
    """Scalar version of `day_of`."""
    return datetime.fromtimestamp(ms // SECOND_MS, ZoneInfo(time_zone)).date()


def date_to_epoch_seconds_scalar(day: date, time_zone: str = UTC) -> int:
    """Scalar version of `date_to_epoch_seconds`, for filter literals that allow predicate pushdown."""
    return int(datetime.combine(day, time(), ZoneInfo(time_zone)).timestamp())


def week_start_date(day: Column | str) -> Column:
    return F.date_sub(day, F.weekday(day))


def week_hour(ms: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167. The epoch is a Thursday, hence the 3-day offset."""
    return F.pmod(period_index(ms, HOUR_MS) + 3 * 24, F.lit(HOURS_PER_WEEK)).cast("int")


def format_month(day: Column | str) -> Column:
    """Format a date as year and month, e.g. `2024-10`."""
    return F.substring_index(_to_column(day).cast("string"), "-", 2)


def format_hour(ms: Column | str) -> Column:
    """Format epoch milliseconds as a UTC date and hour, e.g. `2024-10-27-02`."""
    return F.concat_ws(
        "-", day_of(ms).cast("string"), _format_time_component(ms, HOUR_MS, 24)
    )


def iso_time(ms: Column | str) -> Column:
    """Format epoch milliseconds as an ISO 8601 timestamp, e.g. `2024-10-14T07:05:09.030Z`."""
    time_of_day = F.concat_ws(
        ":",
        _format_time_component(ms, HOUR_MS, 24),
        _format_time_component(ms, MINUTE_MS, 60),
        _format_time_component(ms, SECOND_MS, 60),
    )
    return F.concat(
        day_of(ms).cast("string"),
        F.lit("T"),
        time_of_day,
        F.lit("."),
        _format_time_component(ms, 1, 1000),
        F.lit("Z"),
    )


def _format_time_component(ms: Column | str, unit_ms: int, modulus: int) -> Column:
    value = F.pmod(period_index(ms, unit_ms), F.lit(modulus))
    return F.lpad(value.cast("string"), len(str(modulus - 1)), "0")
