"""Skew-resistant joins and row replication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.frames import fits_broadcast
from proxyledger.session import get_shuffle_partitions
from proxyledger.sources.scratch import materialize

KEY_BUCKETS = 1 << 16
COPIES_PER_TASK = 100_000
NUM_SORT_BUCKETS = 1024

# Each broadcast is first collected on the driver. A job with dozens of joins can afford that only for tiny tables.
TINY_TABLE_BYTES = 128 << 10


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has few rows per key. `how` is `left`, `inner`, `semi` or `anti`.

    A table within the session's broadcast threshold is left for Spark to broadcast, so `rows` is not
    shuffled. A larger one uses a salted join: each hot key, including null, gets a number of salt
    values proportional to its share of the rows, and its table rows are replicated for each salt.

    `key_source` is a DataFrame with the same join keys as `rows` that is cheaper to count.
    `broadcast_bytes` lowers the threshold: if the table is larger, neither side is broadcast.
    """
    if fits_broadcast(table, broadcast_bytes):
        return rows.join(table, list(keys), how)
    salts = _HotKeySalts(rows if key_source is None else key_source, keys)
    return salts.join(
        salts.dealt(rows), table, how, must_shuffle=broadcast_bytes is not None
    )


def low_memory_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` that broadcasts only tiny tables, to limit driver memory in jobs with many joins."""
    return lookup(rows, table, keys, how, key_source, TINY_TABLE_BYTES)


@contextmanager
def repeated_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int | None = None,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable `lookup` function that shuffles and sorts `rows` at most once across all tables."""
    outer_context = copy_context()

    @cache
    def prepare_salted_rows() -> tuple[_HotKeySalts, DataFrame]:
        # Use the outer context so the salts outlive any nested scratch scope that first needs them.
        salts = outer_context.run(_HotKeySalts, rows, keys)
        salted_df = (
            spread(salts.dealt(rows), [*keys, "_lane"])
            .sortWithinPartitions(*keys, "_lane")
            .persist()
        )
        cleanup.callback(salted_df.unpersist)
        return salts, salted_df

    def join(table: DataFrame) -> DataFrame:
        if fits_broadcast(table, broadcast_bytes):
            return rows.join(table, list(keys), how)
        salts, salted_df = prepare_salted_rows()
        return salts.join(
            salted_df, table, how, must_shuffle=broadcast_bytes is not None
        )

    with ExitStack() as cleanup:
        yield join


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, before a step that is expensive for its input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row `count_column` times and drop that column. Large counts are split across tasks."""
    batch_start = F.explode(
        F.sequence(F.lit(1), F.col(count_column), F.lit(COPIES_PER_TASK))
    )
    batches_df = rows.filter(F.col(count_column) > 0).withColumn("_first", batch_start)
    repartitioned_df = spread(batches_df, batches_df.columns)
    batch_end = F.least(F.col("_first") + (COPIES_PER_TASK - 1), F.col(count_column))
    return repartitioned_df.withColumn(
        "_copy", F.explode(F.sequence("_first", batch_end))
    ).drop(count_column, "_first", "_copy")


def sort_bucket_of(key: str) -> Column:
    """Return the hash bucket of `key`. Sorting a stored table by it lets `on_shelves_of` skip most files."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_SORT_BUCKETS)).cast("int").alias("shelf")


def on_shelves_of(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `table` to the sort buckets (`shelf`) of the `key` values in `keys_df`, using predicate pushdown."""
    buckets = [
        str(bucket)
        for (bucket,) in keys_df.select(sort_bucket_of(key)).distinct().collect()
    ]
    return table.filter(f"shelf IN ({', '.join(buckets)})" if buckets else "false")


class _HotKeySalts:
    """Salt counts for key hash buckets larger than a quarter of an average partition (at most `KEY_BUCKETS` rows)."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        # Equal int and bigint keys match in a join but hash differently, so cast both sides to the same type.
        typed_keys = [
            F.col(field.name).try_cast(field.dataType.simpleString())
            for field in rows.select(*keys).schema
        ]
        self._bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(KEY_BUCKETS))
        counts_df = rows.groupBy(self._bucket.alias("_bucket")).count()
        row_fraction = F.col("count") / counts_df.select(F.sum("count")).scalar()
        num_salts = F.ceil(
            row_fraction
            * min(4 * get_shuffle_partitions(rows.sparkSession), KEY_BUCKETS // 4)
        ).cast("int")
        self._hot = materialize(
            counts_df.select("_bucket", num_salts.alias("_lanes")).filter(
                F.col("_lanes") > 1
            )
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        # Salting by partition ID distributes even identical rows and, unlike a random salt, is stable across retries.
        return self._with_lane(
            rows, F.spark_partition_id() % F.coalesce("_lanes", F.lit(1))
        )

    def join(
        self, salted_df: DataFrame, table: DataFrame, how: str, must_shuffle: bool
    ) -> DataFrame:
        replicated_df = self._with_lane(
            table, F.explode(F.sequence(F.lit(0), F.coalesce("_lanes", F.lit(1)) - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge") if must_shuffle else replicated_df,
            [*self._keys, "_lane"],
            how,
        ).drop("_lane")

    def _with_lane(self, side: DataFrame, lane: Column) -> DataFrame:
        bucketed_df = side.withColumn("_bucket", self._bucket).join(
            F.broadcast(self._hot), "_bucket", "left"
        )
        return bucketed_df.withColumn("_lane", lane).drop("_bucket", "_lanes")
