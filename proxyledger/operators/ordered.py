"""Running aggregates, lag/lead, percentiles and sessionization for keys that are too large for one task.

A plain window sorts all rows of a key in one task, and one login or proxy can account for a third of
the data. These operators split each key's rows into blocks, process the blocks in parallel, and then
send only one or two rows per block to the task that combines the results for the key.

`block` must be non-decreasing in `order_by`, and neither it nor the keys may be null. Callers first
aggregate to one row per key and millisecond, which bounds the size of a time block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from proxyledger.functions.clock import MINUTE_MS, period_index
from proxyledger.sources.scratch import materialize

# At most 600,000 distinct timestamps per block, and about 50,000 blocks per year.
BLOCK_MS = 10 * MINUTE_MS


class RunningAggregate(NamedTuple):
    """An aggregate over a key's preceding rows, or over all its rows, and how to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column] | None


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a sum over the key's preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a maximum over the key's preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Define a minimum over the key's preceding rows; null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def sum_overall(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, None)


def max_overall(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, None)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    block: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure. `order_by` must be unique within a key. `df` is read twice."""
    blocked_df = df.withColumn("_block", block)
    block_totals_df = blocked_df.groupBy(*keys, "_block").agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_block_df = block_totals_df.withColumns(
        {
            name: measure.aggregate(name).over(
                preceding_blocks if measure.merge else all_blocks
            )
            for name, measure in measures.items()
        }
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_columns = {
        name: measure.merge(
            F.col(name), measure.aggregate(measure.value).over(preceding_rows)
        )
        for name, measure in measures.items()
        if measure.merge
    }
    return (
        blocked_df.join(cross_block_df.hint("merge"), [*keys, "_block"])
        .withColumns(merged_columns)
        .drop("_block")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's previous row; null for the first row."""
    return _with_adjacent_row(df, keys, order_by, block, columns, "previous", 1)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `next` struct with `columns` from the key's next row; null for the last row."""
    return _with_adjacent_row(df, keys, order_by, block, columns, "next", -1)


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    lookback_ms: int,
    output_column: str,
    window_fn: Callable[[WindowSpec], Column],
    time_ms: Column | None = None,
) -> DataFrame:
    """Add a column computed by `window_fn` over a time-ordered window, looking back at most `lookback_ms`.

    Each time block overlaps the end of the previous block, so one window pass is enough.
    `time_ms` defaults to `ts_ms`; pass a negated timestamp to look ahead.
    """
    time_ms = F.col("ts_ms") if time_ms is None else time_ms
    block_ms = max(BLOCK_MS, 2 * lookback_ms)
    source_block = period_index(time_ms, block_ms)
    blocked_df = df.withColumn(
        "_block",
        F.explode(
            F.sequence(source_block, period_index(time_ms + lookback_ms, block_ms))
        ),
    )
    windowed_df = blocked_df.withColumn(
        output_column, window_fn(Window.partitionBy(*keys, "_block").orderBy(time_ms))
    )
    return windowed_df.filter(F.col("_block") == source_block).drop("_block")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    block: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the row count `n` and the exact nearest-rank percentiles of `value` for each key."""
    histogram_df = materialize(df.groupBy(*keys, value).count())
    ranked_df = with_running_aggregates(
        histogram_df,
        keys,
        value,
        block,
        below=sum_before("count"),
        n=sum_overall("count"),
    )
    scaled_rank = (F.col("below") + F.col("count")) * 100
    meets_rank = {
        name: scaled_rank >= F.col("n") * percentile
        for name, percentile in percentiles.items()
    }
    return ranked_df.groupBy(*keys, "n").agg(
        *(
            F.min(F.when(meets_rank[name], F.col(value))).alias(name)
            for name in meets_rank
        )
    )


def with_session_start(
    intervals_df: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Add `session_ms`, the session start time, to each interval from `start_ms` to `end_ms`.

    Intervals at most `gap_ms` apart share a session. Callers aggregate to one interval per key and
    `gap_ms` period, which cannot contain a longer gap, so the time range bounds the intervals per key.
    """
    window = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    max_previous_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end_ms.isNull() | (
        F.col("start_ms") - max_previous_end_ms > gap_ms
    )
    marked_df = intervals_df.withColumn(
        "session_ms", F.when(is_session_start, F.col("start_ms"))
    )
    return marked_df.withColumn("session_ms", F.max("session_ms").over(window))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top `places` rows per key, ranked in `place`. Spark applies the per-key limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= places)


def time_block(time_ms: Column | str = "ts_ms") -> Column:
    return period_index(time_ms, BLOCK_MS)


def magnitude_block(value: Column | str, blocks_per_log_unit: int = 1024) -> Column:
    """Return a log-scale block index for values that span many orders of magnitude."""
    return F.floor(F.asinh(value) * blocks_per_log_unit)


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
    output_column: str,
    lag_offset: int,
) -> DataFrame:
    adjacent_row = F.lag(F.struct(*columns), lag_offset)
    within_block = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    is_interior = (
        F.lag("_block").over(within_block).isNotNull()
        & F.lead("_block").over(within_block).isNotNull()
    )
    blocked_df = df.withColumn("_block", block).withColumns(
        {
            output_column: adjacent_row.over(within_block),
            "_home": F.when(is_interior, F.col("_block")),
        }
    )
    # Block boundary rows have a null `_home`, so they share a window partition where the lag can cross blocks.
    across_blocks = Window.partitionBy(*keys, "_home").orderBy(*order_by)
    return blocked_df.withColumn(
        output_column, F.coalesce(output_column, adjacent_row.over(across_blocks))
    ).drop("_block", "_home")
