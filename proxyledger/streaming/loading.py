"""Followers that load incoming requests and monitor ingestion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.operators.dimensions import decode
from proxyledger.operators.joins import lookup
from proxyledger.operators.parsing import parse_records
from proxyledger.plans.load import load_parsed, parse_for_load
from proxyledger.schemas import LOAD_RUNS, STAGING, TRAFFIC, Table
from proxyledger.sources.scratch import materialize
from proxyledger.sources.warehouse import Warehouse
from proxyledger.streaming.follower import InboxFollower
from proxyledger.streaming.state import append_unseen, events_table


class WarehouseLoader(InboxFollower):
    """Runs one incremental load per batch into the warehouse at `location`."""

    output = TRAFFIC
    store_type = Warehouse
    store: Warehouse

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_for_load(lines)

    def merge(self, rows: DataFrame, batch_no: int) -> None:
        load_parsed(self.store, rows, batch_no=batch_no)

    def result(self) -> DataFrame:
        """Return the requests with decoded dimensions and, unless since rewritten, the batch that loaded them."""
        run_batches = self.store.scan(LOAD_RUNS).select("run_id", "batch_no").distinct()
        requests = lookup(
            decode(self.store.scan(TRAFFIC), self.store.dimensions()),
            run_batches,
            ["run_id"],
        )
        return requests.select("batch_no", *STAGING.columns)


class DistinctRecords(InboxFollower):
    """Appends deduplicated requests, each tagged with the batch in which it first appeared."""

    output = events_table("distinct_records", f"{STAGING.ddl}, first_batch int")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_records(lines).select("batch_no", *STAGING.columns)

    def merge(self, rows: DataFrame, batch_no: int) -> None:
        tagged_df = rows.withColumn("first_batch", F.lit(batch_no))
        append_unseen(self.store, self.output, tagged_df, STAGING.columns)


class ProxyLag(InboxFollower):
    """Appends, per batch and proxy, the late record count and the lag behind the latest event time of any proxy."""

    output = Table(
        "proxy_lag",
        "batch_no int, numproxy bigint, records bigint, late_records bigint, mark_ms bigint, lag_ms bigint",
    )
    marks = Table("marks", "numproxy bigint, earlier_ms bigint")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_records(lines).select("batch_no", "numproxy", "ts_ms")

    def merge(self, rows: DataFrame, batch_no: int) -> None:
        prior_watermarks = self.store.read(self.marks)
        by_proxy = lookup(rows, prior_watermarks, ["numproxy"]).groupBy("numproxy")
        progress = materialize(
            by_proxy.agg(
                F.count("*").alias("records"),
                F.count_if(F.col("ts_ms") < F.col("earlier_ms")).alias("late_records"),
                F.max(F.greatest("ts_ms", "earlier_ms")).alias("mark_ms"),
            )
        )
        watermarks = prior_watermarks.join(progress, "numproxy", "full").withColumn(
            "earlier_ms", F.coalesce("mark_ms", "earlier_ms")
        )
        self.store.replace(self.marks, watermarks)
        lag = self.store.read(self.marks).select(F.max("earlier_ms")).scalar() - F.col(
            "mark_ms"
        )
        self.store.append(
            self.output,
            progress.withColumns({"batch_no": F.lit(batch_no), "lag_ms": lag}),
        )
