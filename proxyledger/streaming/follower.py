"""Ingest log files from an inbox and apply each batch to stored tables exactly once.

A Structured Streaming query discovers new files, parses them, and appends the result to a Parquet
spool. Each spooled batch is then merged into the tables in a single run, which also commits the last
applied offset. An interruption at any point, or a replay, therefore neither loses nor duplicates rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from proxyledger.schemas import Table
from proxyledger.sources.filesystem import NO_SIDECAR_FILE_OPTIONS, Location
from proxyledger.sources.log_files import restore_deliveries, stream_inbox
from proxyledger.sources.scratch import scratch_scope, create_scratch_folder
from proxyledger.sources.store import TableStore
from proxyledger.streaming.state import MergeOnReadTable

SPOOL_FOLDER = "spool"

# Retention of the file sink's metadata log. Entries expire only during spooling, when all earlier batches are applied.
SPOOL_RETENTION = "7d"


class InboxFollower(ABC):
    """Incrementally updates the `output` table at `location`. A new instance resumes from the last applied offset.

    Each batch must be added to the inbox atomically, by renaming its folder, and its files must not be appended to.
    """

    output: Table
    store_type: type[TableStore] = TableStore

    def __init__(self, spark: SparkSession, inbox: str, location: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.store = self.store_type(spark, location)
        self._spool = self.store.root / SPOOL_FOLDER

    @abstractmethod
    def prepare(self, lines: DataFrame) -> DataFrame:
        """Transform the stream of log lines into the rows to spool. The result must include `batch_no`."""

    @abstractmethod
    def merge(self, rows: DataFrame, batch_no: int) -> None:
        """Merge the prepared rows of one batch into the store, within an open run."""

    def poll(self) -> int:
        """Process all available input and return the number of batches applied."""
        if not Location(self.spark, self.inbox).glob("batch_no=*/numproxy=*/[^._]*"):
            return 0
        stream_df = self.prepare(stream_inbox(self.spark, self.inbox))
        schema = StructType([*stream_df.schema, StructField("poll_no", IntegerType())])
        recovered_batch_count = self._apply_spooled(schema)
        (
            stream_df.withColumn(
                "poll_no", F.lit(_get_last_applied_offset(self.store)[0] + 1)
            )
            .writeStream.partitionBy("poll_no", "batch_no")
            .options(
                checkpointLocation=(self.store.root / "checkpoint").path,
                retention=SPOOL_RETENTION,
            )
            .options(**NO_SIDECAR_FILE_OPTIONS)
            .trigger(availableNow=True)
            .start(self._spool.path, "parquet")
            .awaitTermination()
        )
        return recovered_batch_count + self._apply_spooled(schema)

    def result(self) -> DataFrame:
        return self.store.read(self.output)

    def _apply_spooled(self, schema: StructType) -> int:
        """Apply spooled batches past the last applied offset, in order. Only files the stream committed are read."""
        self.store.refresh()
        last_poll = _get_last_applied_offset(self.store)[0]
        folders = self._spool.glob(
            f"poll_no={{{last_poll},{last_poll + 1}}}/batch_no=*"
        )
        spooled_offsets = sorted(
            tuple(int(part.split("=")[1]) for part in folder.split("/"))
            for folder in folders
        )
        pending_offsets = [
            offset
            for offset in spooled_offsets
            if offset > _get_last_applied_offset(self.store)
        ]
        for poll_no, batch_no in pending_offsets:
            spool_df = self.spark.read.schema(schema).parquet(self._spool.path)
            batch_df = spool_df.filter(
                (F.col("poll_no") == poll_no) & (F.col("batch_no") == batch_no)
            )
            with scratch_scope(), self.store.run():
                if (poll_no, batch_no) > _get_last_applied_offset(self.store):
                    self.merge(batch_df.drop("poll_no", "batch_no"), batch_no)
                    self.store.properties["applied"] = [poll_no, batch_no]
        return len(pending_offsets)


class UpdatingFollower(InboxFollower):
    """A follower that upserts each batch. Its output is a `MergeOnReadTable`, so read it with `result`."""

    @abstractmethod
    def changes(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Return the changes to upsert into the output for the prepared rows of one batch."""

    @abstractmethod
    def fold(self, rows: DataFrame) -> DataFrame:
        """Merge output rows and changes into one row per key."""

    def merge(self, rows: DataFrame, batch_no: int) -> None:
        MergeOnReadTable(self.output, self.fold).upsert(
            self.store, self.changes(rows, batch_no)
        )

    def result(self) -> DataFrame:
        return MergeOnReadTable(self.output, self.fold).read(self.store)


def list_processed_spool_paths(store: TableStore) -> list[str]:
    """List the spool folders in a follower's store that have been applied and are safe to delete."""
    spool = store.root / SPOOL_FOLDER
    last_poll = _get_last_applied_offset(store)[0]
    return [
        f"{spool.path}/{name}"
        for name in spool.glob("poll_no=*")
        if int(name.split("=")[1]) < last_poll
    ]


def replay(
    archive: DataFrame,
    follower_factory: Callable[[SparkSession, str, str], InboxFollower],
) -> InboxFollower:
    """Replay archived batches through a scratch inbox one at a time, restarting the follower for each."""
    spark = archive.sparkSession
    inbox = create_scratch_folder(spark, "inbox")
    location = create_scratch_folder(spark, "live").path
    for batch_no, batch_folder in restore_deliveries(archive).items():
        batch_folder.rename_to(inbox / f"batch_no={batch_no}")
        follower_factory(spark, inbox.path, location).poll()
    return follower_factory(spark, inbox.path, location)


def _get_last_applied_offset(store: TableStore) -> tuple[int, ...]:
    """Return `(poll_no, batch_no)` of the last applied batch, or `(0,)` if there is none."""
    return tuple(store.properties.get("applied", [0]))
