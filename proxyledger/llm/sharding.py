"""Partition a corpus into shards, minimizing the largest shard's size, using only DataFrame functions.

Identical texts form a group, which is never split across shards. Groups are sorted by SHA-256, and
each shard is a contiguous range of groups. A binary search finds the smallest capacity at which
greedy packing fits all groups. It only needs the largest groups and those near candidate boundaries,
which it fetches on demand from the distributed prefix sums.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.llm.corpus import text_or_empty, working_space
from proxyledger.operators.ordered import sum_before, with_running_aggregates
from proxyledger.session import get_shuffle_partitions
from proxyledger.sources.scratch import materialize

ID_BYTES = 8
GROUPS_PER_CUT = 256

Extent = tuple[int, int]


def assign_shards(
    documents: DataFrame, num_shards: int, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Return each row's `columns` with its `size`, zero-based `shard` and gapless, zero-based `slot` in that shard.

    A row's size is the UTF-8 byte length of its text plus 8 bytes for its ID. Null text is treated as
    empty. Duplicate rows each get a slot. Existing `size`, `shard` and `slot` columns are replaced.
    If there are fewer groups than shards, the trailing shards are empty.
    """
    # Order each group's rows by hash and salt by hash range, so even a skewed group is spread across all tasks.
    id_hash = F.pmod(F.xxhash64("doc_id"), 1 << 31)
    rows = documents.select(
        F.unhex(F.sha2(text_or_empty(), 256)).alias("group"),
        F.shiftright(
            id_hash * get_shuffle_partitions(documents.sparkSession), 31
        ).alias("lane"),
        (F.octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size"),
        "doc_id",
        F.struct(*columns).alias("row"),
    )
    with working_space(documents.sparkSession) as persist_result:
        lane_assignments = persist_result(_assign_lanes_to_shards(rows, num_shards))
    # The sort-merge join partitions by the same keys as the window, so the rows are shuffled only once.
    assigned = rows.join(lane_assignments.hint("merge"), ["group", "lane"])
    lane_window = Window.partitionBy("group", "lane").orderBy(id_hash, "doc_id")
    slot = F.col("first_slot") + F.row_number().over(lane_window) - 1
    numbered = assigned.select("row", "size", "shard", slot.alias("slot"))
    passthrough_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in ("size", "shard", "slot")
    ]
    return numbered.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned by shard with one file per slot range."""
    partitioned = sharded.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_minimax_boundaries(
    total: int,
    num_shards: int,
    largest_groups: Iterable[Extent],
    fetch_nearby_groups: Callable[[list[int]], Iterable[Extent]],
) -> list[int]:
    """Return each shard's starting byte offset.

    `fetch_nearby_groups` must return at least the groups around the given offsets. Unfetched ranges
    are treated as splittable anywhere, which can only underestimate the capacity. Once every boundary
    is verified to lie between two groups, that capacity is therefore the true minimum.
    """
    groups = set(largest_groups)
    while True:
        index = _ShardBoundaryIndex(total, groups)
        capacity = bisect_left(
            range(total + 1),
            True,
            key=lambda capacity: index.fill(capacity, num_shards) == total,
        )
        index.guessed.clear()
        boundaries = _balance_boundaries(index, capacity, num_shards)
        if not index.guessed:
            return boundaries
        groups.update(fetch_nearby_groups(sorted(index.guessed)))


class _ShardBoundaryIndex:
    """Sorted byte ranges of the groups fetched so far. `guessed` tracks unverified boundaries outside those ranges."""

    def __init__(self, total: int, groups: Iterable[Extent]) -> None:
        self.total = total
        self.groups = sorted({(0, 0), *groups, (total, total)})
        self.guessed: set[int] = set()

    def cuts_around(self, offset: int) -> Extent:
        """Return the nearest candidate boundaries at or before `offset` and at or after it."""
        offset = min(max(offset, 0), self.total)
        start, end = self.groups[bisect_right(self.groups, (offset, self.total)) - 1]
        if offset > end:
            self.guessed.add(offset)
        return (start, end) if start < offset < end else (offset, offset)

    def fill(self, capacity: int, num_shards: int) -> int:
        """Return the byte offset reached by greedily packing each shard up to `capacity`."""
        offset = 0
        for _ in range(num_shards):
            offset = self.cuts_around(offset + capacity)[0]
        return offset


def _balance_boundaries(
    index: _ShardBoundaryIndex, capacity: int, num_shards: int
) -> list[int]:
    """Choose boundaries that give near-equal shard sizes without exceeding `capacity`.

    Each boundary lies between those of backward and forward greedy packing. Plain greedy packing
    would leave the trailing shards empty when one large group determines the capacity.
    """
    lower_bounds = [index.total]
    for _ in range(num_shards - 1):
        lower_bounds.append(index.cuts_around(lower_bounds[-1] - capacity)[1])
    oversized_groups = [
        (start, end)
        for start, end in index.groups
        if (end - start) * num_shards > index.total
    ]
    boundaries = [0]
    for remaining_shards in range(num_shards, 1, -1):
        remaining_oversized_bytes = [
            end - start for start, end in oversized_groups if start >= boundaries[-1]
        ]
        target = boundaries[-1] + max(
            (index.total - boundaries[-1] - sum(remaining_oversized_bytes))
            // max(remaining_shards - len(remaining_oversized_bytes), 1),
            1,
        )
        below, above = index.cuts_around(target)
        nearest = (
            below
            if boundaries[-1] < below and target - below <= above - target
            else above
        )
        boundaries.append(
            min(
                max(nearest, lower_bounds[remaining_shards - 1]),
                index.cuts_around(boundaries[-1] + capacity)[0],
            )
        )
    return boundaries


def _assign_lanes_to_shards(rows: DataFrame, num_shards: int) -> DataFrame:
    """Return the `shard` and `first_slot` for each lane (salt bucket) of each group."""
    lane_totals = materialize(
        rows.groupBy("group", "lane").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    sort_key = F.struct("group", "lane")
    hash_prefix = F.substring(F.hex("group"), 1, 3)
    lanes = materialize(
        with_running_aggregates(
            lane_totals,
            [],
            sort_key,
            hash_prefix,
            start=sum_before("bytes"),
            row=sum_before("rows"),
        )
    )
    start, end = F.col("start"), F.col("end")
    extent = F.min(start).alias("start"), F.max(start + F.col("bytes")).alias("end")
    groups = materialize(
        lanes.groupBy("group").agg(*extent, F.min("row").alias("row")).drop("group")
    )
    total_bytes, num_groups = groups.select(
        F.zeroifnull(F.max(end)), F.count("*")
    ).first()
    search_radius = GROUPS_PER_CUT * total_bytes // (2 * num_groups + 1)

    def fetch_nearby_groups(boundaries: list[int]) -> list[Extent]:
        candidates = groups.filter(
            " OR ".join(
                f"start <= {boundary + search_radius} AND `end` >= {boundary - search_radius}"
                for boundary in boundaries
            )
        )
        distance = F.array_min(
            F.transform(
                _long_array_literal(boundaries),
                lambda boundary: F.greatest(start - boundary, boundary - end),
            )
        )
        nearest = (
            candidates.withColumn("distance", distance)
            .orderBy("distance", start)
            .limit(GROUPS_PER_CUT * len(boundaries))
        )
        return [(group.start, group.end) for group in nearest.collect()]

    # At most `GROUPS_PER_CUT * num_shards` groups can exceed this size, which bounds the collect below.
    largest_groups = groups.filter(
        end - start > total_bytes // (GROUPS_PER_CUT * num_shards)
    ).select(start, end)
    boundaries = compute_minimax_boundaries(
        total_bytes,
        num_shards,
        map(tuple, largest_groups.collect()),
        fetch_nearby_groups,
    )
    first_rows = dict(
        groups.filter(start.isin(boundaries)).select(start, "row").collect()
    )
    shard = (
        F.size(
            F.filter(
                _long_array_literal(boundaries), lambda boundary: boundary <= start
            )
        )
        - 1
    )
    first_slot = (
        F.col("row")
        - _long_array_literal([first_rows.get(boundary, 0) for boundary in boundaries])[
            F.col("shard")
        ]
    )
    return lanes.withColumn("shard", shard).select(
        "group", "lane", "shard", first_slot.alias("first_slot")
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
