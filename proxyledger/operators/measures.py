"""Grouping columns and aggregates shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.clock import DAY_MS, day_of
from proxyledger.functions.urls import host_of


def utc_day() -> Column:
    return day_of("ts_ms").alias("utc_day")


def host() -> Column:
    return host_of("site").alias("host")


def volume_aggregates() -> list[Column]:
    """Return the `requests` and `total_bytes` aggregates for request rows."""
    return [F.count("*").alias("requests"), F.sum("sizeinbytes").alias("total_bytes")]


def sum_columns(*columns: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, or return 0 if none match."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def get_latest_day_start_ms(traffic_df: DataFrame) -> int:
    """Return the start of the latest UTC day with requests, as a scalar that allows predicate pushdown."""
    latest_ms = traffic_df.agg(F.max("ts_ms")).first()[0] or 0
    return latest_ms - latest_ms % DAY_MS
