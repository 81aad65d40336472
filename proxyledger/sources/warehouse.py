"""The star schema in cluster storage: requests, three dimensions, summaries, staging and the audit trail."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from proxyledger.functions.clock import UTC, day_of, epoch_seconds_to_date
from proxyledger.schemas import DIMENSIONS, SUMMARY, TRAFFIC, Dimension, Table
from proxyledger.sources.store import Partition, TableStore

ProxyDay = tuple[int, date]


class Warehouse(TableStore):
    """A table store whose requests and summaries are partitioned by proxy and day.

    Days and hours use the warehouse's time zone, which is set by the first run and cannot be changed.
    """

    def __init__(
        self, spark: SparkSession, location: str, time_zone: str | None = None
    ) -> None:
        super().__init__(spark, location)
        self._initial_time_zone = time_zone or UTC
        if time_zone and time_zone != self.time_zone:
            raise ValueError(
                f"the warehouse keeps its days in {self.time_zone}, not in {time_zone}"
            )
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone {self.time_zone}") from error

    @property
    def time_zone(self) -> str:
        return self.properties.get("time_zone", self._initial_time_zone)

    def append(
        self, table: Table, df: DataFrame, shuffle: bool = True, rows_per_file: int = 0
    ) -> set[Partition]:
        self.properties["time_zone"] = self.time_zone
        if table == TRAFFIC:
            df = df.withColumn("day", day_of("ts_ms", self.time_zone))
        elif table == SUMMARY:
            df = df.withColumn("day", epoch_seconds_to_date("ts_s", self.time_zone))
        return super().append(table, df, shuffle, rows_per_file)

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.read(dimension.table) for dimension in DIMENSIONS}

    def last_days(self, table: Table) -> dict[int, date]:
        """Return the latest day for which each proxy has rows in `table`, without reading any data."""
        return dict(sorted(self.partitions(table)))

    def proxy_days(self, df: DataFrame) -> set[ProxyDay]:
        """Return the distinct (proxy, day) partitions of the given requests or records."""
        partitions_df = df.select(
            "numproxy", day_of("ts_ms", self.time_zone)
        ).distinct()
        return {tuple(row) for row in partitions_df.collect()}

    def last_id(self, dimension: Dimension) -> int:
        """Return the highest id ever assigned in a dimension, including ids of deleted members."""
        return self.properties.get("last_ids", {}).get(dimension.kind, 0)

    def reserve_ids(self, dimension: Dimension, max_id: int) -> None:
        if max_id > self.last_id(dimension):
            self.properties.setdefault("last_ids", {})[dimension.kind] = max_id

    def sealed_days(self) -> set[ProxyDay]:
        """Return the (proxy, day) partitions whose requests have expired, leaving only their summaries."""
        sealed_by_proxy = self.properties.get("sealed_days", {})
        partitions = {
            (int(numproxy), date.fromisoformat(day))
            for numproxy, days in sealed_by_proxy.items()
            for day in days
        }
        # Backward compatibility: version 0.1 stored only each proxy's last expired day.
        if legacy_cutoffs := self.properties.get("sealed_through"):
            partitions |= {
                p
                for p in self.partitions(SUMMARY)
                if p[1].isoformat() <= legacy_cutoffs.get(str(p[0]), "")
            }
        return partitions

    def unsealed(self, partitions: Collection[ProxyDay]) -> set[ProxyDay]:
        """Return the subset of `partitions` whose summaries can still be recomputed."""
        return set(partitions) - self.sealed_days()

    def seal(self, partitions: Collection[ProxyDay]) -> None:
        for numproxy, day in sorted(self.unsealed(partitions)):
            self.properties.setdefault("sealed_days", {}).setdefault(
                str(numproxy), []
            ).append(day.isoformat())
