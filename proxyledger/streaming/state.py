"""State that followers persist between batches.

Records can arrive days late and one proxy's clock can run ahead of the others, so a watermark would
drop rows, and a state store without one would grow without bound. State is therefore stored in tables,
and the cost of a batch scales with its own size: it reads only the partitions covering its hours, with
timestamp and proxy predicates pushed down, and it writes only its own changes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.clock import HOUR_MS, day_of, period_index
from proxyledger.functions.text import digest
from proxyledger.operators.parsing import parse_records
from proxyledger.schemas import Table
from proxyledger.sources.store import Partition, TableStore

PROXY_DAY_PARTITION_DDL = "numproxy bigint, day date"
# `hours` is a bitmask of the hours of the day covered by the batch that wrote the folder. This allows
# partition pruning by hour without splitting every batch into as many as 24 small files.
DAY_HOURS_PARTITION_DDL = "day date, hours int"
FOLDERS_PER_FOLD = 32

_EPOCH = date(1970, 1, 1)
_ALL_HOURS_MASK = (1 << 24) - 1


def parse_records_with_digest(lines: DataFrame) -> DataFrame:
    """Parse valid lines and add `line_digest`, which together with `numproxy` forms the deduplication key."""
    return parse_records(lines).withColumn("line_digest", digest("line"))


def events_table(name: str, ddl: str) -> Table:
    """Define an append-only table partitioned for `DeliveryBounds.read`. `ddl` must include `numproxy` and `ts_ms`."""
    return Table(name, ddl, DAY_HOURS_PARTITION_DDL)


def seen_lines_table(ddl: str) -> Table:
    """Define the deduplication state table of processed lines, with the follower's extra columns given by `ddl`."""
    return events_table(
        "seen_lines", f"numproxy bigint, line_digest binary, ts_ms bigint, {ddl}"
    )


class DeliveryBounds:
    """The proxies, hours and timestamp range of a batch, collected as one row per day."""

    def __init__(self, rows: DataFrame) -> None:
        hour = F.pmod(period_index("ts_ms", HOUR_MS), F.lit(24)).cast("int")
        daily_bounds = rows.groupBy(day_of("ts_ms").alias("day")).agg(
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours"),
            F.collect_set("numproxy").alias("proxies"),
        )
        self._days = daily_bounds.collect()

    def read(
        self, store: TableStore, table: Table, back_ms: int = 0, ahead_ms: int = 0
    ) -> DataFrame:
        """Read rows for the batch's proxies and time ranges, widened by `back_ms` and `ahead_ms` (max 1 hour each)."""
        proxies = {numproxy for day in self._days for numproxy in day.proxies}
        offsets = range(-bool(back_ms), bool(ahead_ms) + 1)
        hours = {
            hour + offset
            for day in self._days
            for hour in _mask_to_epoch_hours(day.day, day.hours)
            for offset in offsets
        }

        def overlaps_batch(partition: Partition) -> bool:
            values = dict(zip(table.folder_types, partition, strict=True))
            hours_overlap = not hours.isdisjoint(
                _mask_to_epoch_hours(
                    values["day"], values.get("hours", _ALL_HOURS_MASK)
                )
            )
            return hours_overlap and (
                "numproxy" not in values or values["numproxy"] in proxies
            )

        stored_df = store.read(
            table, set(filter(overlaps_batch, store.partitions(table)))
        )
        time_filters = [
            f"ts_ms >= {day.first_ms - back_ms} AND ts_ms <= {day.last_ms + ahead_ms}"
            for day in self._days
        ]
        return stored_df.filter(F.col("numproxy").isin(list(proxies))).filter(
            " OR ".join(time_filters) or "false"
        )

    def append(self, store: TableStore, table: Table, rows: DataFrame) -> DataFrame:
        """Append a subset of the batch's rows to an `events_table` and return them as stored."""
        map_entries = [f"DATE '{day.day}', {day.hours}" for day in self._days]
        hours_mask = (
            F.expr(f"map({', '.join(map_entries)})[day]") if map_entries else F.lit(0)
        )
        store.append(
            table,
            rows.withColumn("day", day_of("ts_ms")).withColumn("hours", hours_mask),
            shuffle=False,
        )
        return store.read_run(table, store.run_id)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that is updated by appending changes, which `fold` merges into one row per key.

    Changes are merged at read time. A partition is compacted only once it has `FOLDERS_PER_FOLD` folders.
    The output of `fold` must have the table's data and partition columns, and be valid input to `fold`.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]

    def upsert(self, store: TableStore, changes: DataFrame) -> None:
        folder_counts = Counter(
            folder.partition for folder in store.folders(self.table)
        )
        partitions_to_compact = {
            partition
            for partition, count in folder_counts.items()
            if count >= FOLDERS_PER_FOLD
        }
        rows = store.read(self.table, partitions_to_compact).unionByName(
            changes.select(self.table.columns)
        )
        store.replace(self.table, self.fold(rows), partitions_to_compact)

    def read(self, store: TableStore) -> DataFrame:
        return self.fold(store.read(self.table)).select(self.table.columns)


def append_unseen(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    dedup_keys: Sequence[str] = ("numproxy", "line_digest"),
) -> DataFrame:
    """Append the distinct rows that are not already in an `events_table`, and return them.

    A duplicate has the same timestamp and proxy as its original, so only rows within the batch's bounds are compared.
    """
    bounds = DeliveryBounds(rows)
    return bounds.append(
        store,
        table,
        rows.distinct().join(bounds.read(store, table), list(dedup_keys), "anti"),
    )


def _mask_to_epoch_hours(day: date, hours_mask: int) -> list[int]:
    return [
        (day - _EPOCH).days * 24 + hour for hour in range(24) if hours_mask >> hour & 1
    ]
