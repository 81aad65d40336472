"""Read the tables in a data folder and create working copies of them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxyledger.frames import union_all
from proxyledger.functions.clock import (
    SECOND_MS,
    UTC,
    day_of,
    epoch_seconds_to_date,
    date_to_epoch_seconds_scalar,
)
from proxyledger.schemas import (
    ACCESS_LOG,
    ADDRESS,
    CLOCK_CHANGE_LOG,
    DIMENSIONS,
    LOAD_RUNS,
    LOGIN,
    STAGING,
    STATUS,
    SUMMARY,
    TRAFFIC,
    WAREHOUSE_TABLES,
    Dimension,
    Table,
)
from proxyledger.session import run_in_parallel
from proxyledger.sources.filesystem import Location
from proxyledger.sources.scratch import create_scratch_folder
from proxyledger.sources.store import VERSIONS_FOLDER, Partition
from proxyledger.sources.warehouse import ProxyDay, Warehouse


class Tables:
    """Reader for a data folder, which is either a warehouse or a snapshot with one `<table>.parquet` per table."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        if table not in (ACCESS_LOG, CLOCK_CHANGE_LOG) and self._warehouse:
            return self._warehouse.read(table)
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.data_dir}/{table.name}.parquet"
        )

    @property
    def access_log(self) -> DataFrame:
        return self.read(ACCESS_LOG)

    @property
    def staging(self) -> DataFrame:
        return self.read(STAGING)

    @property
    def traffic(self) -> DataFrame:
        return self.read(TRAFFIC)

    @property
    def summary(self) -> DataFrame:
        return self.read(SUMMARY)

    @property
    def logins(self) -> DataFrame:
        return self.read(LOGIN.table)

    @property
    def addresses(self) -> DataFrame:
        return self.read(ADDRESS.table)

    @property
    def statuses(self) -> DataFrame:
        return self.read(STATUS.table)

    @property
    def load_runs(self) -> DataFrame:
        return self.read(LOAD_RUNS)

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.read(dimension.table) for dimension in DIMENSIONS}

    @property
    def time_zone(self) -> str:
        """The time zone used for summary days and hours. Always UTC for a snapshot."""
        return self._warehouse.time_zone if self._warehouse else UTC

    def sealed_days(self) -> set[ProxyDay]:
        return self._warehouse.sealed_days() if self._warehouse else set()

    def last_summarised_days(self) -> dict[int, date]:
        """Return the latest summarised day per proxy. Summaries from that day onward may be incomplete."""
        if self._warehouse:
            return self._warehouse.last_days(SUMMARY)
        return dict(
            self.summary.groupBy("numproxy")
            .agg(epoch_seconds_to_date(F.max("ts_s")))
            .collect()
        )

    def latest_requests(self) -> DataFrame:
        """Return a superset of each proxy's latest requests. A warehouse reads only the last day per proxy."""
        return (
            self.read_from(TRAFFIC, self._warehouse.last_days(TRAFFIC))
            if self._warehouse
            else self.traffic
        )

    def read_from(
        self, table: Table, start_dates: Mapping[int, date], other_proxies: bool = True
    ) -> DataFrame:
        """Read each proxy's requests or summaries from its start date onward, plus unlisted proxies if `other_proxies`.

        A warehouse prunes earlier partitions before file listing. A snapshot relies on predicate pushdown.
        """
        if not self._warehouse:
            other_proxies_filter = (
                ~F.col("numproxy").isin(list(start_dates))
                if other_proxies
                else F.lit(False)
            )
            return self.read(table).filter(
                _is_on_or_after(table, start_dates, UTC) | other_proxies_filter
            )
        default_start = date.min if other_proxies else date.max
        partitions = {
            p
            for p in self._warehouse.partitions(table)
            if p[1] >= start_dates.get(p[0], default_start)
        }
        return self._warehouse.read(table, partitions)

    def working_copy(self, tables: Sequence[Table] = WAREHOUSE_TABLES) -> Warehouse:
        """Copy tables into a scratch warehouse, where a job can run without modifying the original."""
        warehouse = create_scratch_warehouse(self.spark, self.time_zone)
        import_tables(warehouse, {table: self.read(table) for table in tables})
        return warehouse

    def copy_beside_requests(self, tables: Sequence[Table]) -> Warehouse:
        """Create a `working_copy` that leaves the requests, by far the largest table, in place and read-only."""
        warehouse = _ExternalTrafficWarehouse(
            self.traffic,
            create_scratch_folder(self.spark, "warehouse").path,
            self.time_zone,
        )
        import_tables(warehouse, {table: self.read(table) for table in tables})
        return warehouse

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        is_warehouse = Location(
            self.spark, f"{self.data_dir}/{VERSIONS_FOLDER}"
        ).exists()
        return Warehouse(self.spark, self.data_dir) if is_warehouse else None


class _ExternalTrafficWarehouse(Warehouse):
    """A warehouse whose requests come from an external DataFrame and are therefore read-only."""

    def __init__(
        self, requests: DataFrame, location: str, time_zone: str | None
    ) -> None:
        super().__init__(requests.sparkSession, location, time_zone)
        self._requests = requests
        self._request_days = self.proxy_days(requests)

    def append(
        self, table: Table, df: DataFrame, shuffle: bool = True, rows_per_file: int = 0
    ) -> set[Partition]:
        if table == TRAFFIC:
            raise ValueError("borrowed requests cannot be changed")
        return super().append(table, df, shuffle, rows_per_file)

    def partitions(self, table: Table) -> set[Partition]:
        return (
            set(self._request_days) if table == TRAFFIC else super().partitions(table)
        )

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        if table != TRAFFIC:
            return super().read(table, partitions)
        if partitions is None:
            return self._requests
        recent_df = self._requests.filter(
            _is_on_or_after(
                TRAFFIC, dict(sorted(partitions, reverse=True)), self.time_zone
            )
        )
        partition_key = F.concat_ws("/", "numproxy", day_of("ts_ms", self.time_zone))
        return recent_df.filter(
            partition_key.isin([f"{numproxy}/{day}" for numproxy, day in partitions])
        )


def create_scratch_warehouse(
    spark: SparkSession, time_zone: str | None = None
) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path, time_zone)


def import_tables(warehouse: Warehouse, contents: Mapping[Table, DataFrame]) -> None:
    """Append rows to a warehouse unchanged, and reserve their dimension ids so that they are never reassigned."""
    with warehouse.run():
        writes = [
            partial(warehouse.append, table, df) for table, df in contents.items()
        ]
        run_in_parallel(
            warehouse.spark,
            [*writes, partial(_reserve_used_ids, warehouse, list(contents.values()))],
        )


def _is_on_or_after(
    table: Table, start_dates: Mapping[int, date], time_zone: str
) -> Column:
    """Match rows of the given proxies on or after their start dates, in a form that allows Parquet pushdown."""
    time_column, units_per_second = (
        ("ts_s", 1) if table == SUMMARY else ("ts_ms", SECOND_MS)
    )
    conditions = [F.lit(False)]
    for day in sorted(set(start_dates.values())):
        start_ts = date_to_epoch_seconds_scalar(day, time_zone) * units_per_second
        proxies = [
            numproxy
            for numproxy, start_date in start_dates.items()
            if start_date == day
        ]
        conditions.append(
            F.col("numproxy").isin(proxies) & (F.col(time_column) >= start_ts)
        )
    return reduce(or_, conditions)


def _reserve_used_ids(warehouse: Warehouse, contents: Sequence[DataFrame]) -> None:
    # Include requests and summaries, which can still reference the ids of deleted dimension members.
    combined_df = union_all(contents)
    referenced_dimensions = [
        dimension
        for dimension in DIMENSIONS
        if dimension.id_column in combined_df.columns
    ]
    if referenced_dimensions:
        max_ids = combined_df.select(
            [F.max(dimension.id_column) for dimension in referenced_dimensions]
        ).first()
        for dimension, max_id in zip(referenced_dimensions, max_ids, strict=True):
            warehouse.reserve_ids(dimension, max_id or 0)
