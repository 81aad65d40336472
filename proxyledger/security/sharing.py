"""Detect concurrent use of a login from two addresses.

To avoid a request-level self-join, time is bucketed into periods as long as the maximum gap. Requests
are aggregated into one cell per login, address and period, with at most one entry per millisecond,
and cells are joined on login and period. Each cell also stores its address's nearest timestamps in
the adjacent periods, so pairs that span a boundary are not missed. Periods with many addresses are
hash-partitioned into blocks, so each pair of blocks can be processed by a separate task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxyledger.functions.clock import MINUTE_MS, period_index
from proxyledger.operators.dimensions import get_signed_in_requests
from proxyledger.operators.joins import lookup, spread
from proxyledger.sources.scratch import materialize

CONCURRENT_USE_WINDOW_MS = 5 * MINUTE_MS
ADDRESSES_PER_BLOCK = 64

_BLOCK_JOIN_KEYS = ["login", "period", "block_a", "block_b"]


def simultaneous_addresses(
    traffic: DataFrame,
    logins: DataFrame,
    addresses: DataFrame,
    within_ms: int = CONCURRENT_USE_WINDOW_MS,
) -> DataFrame:
    """Return the address pairs from which one login made requests at most `within_ms` apart.

    Each pair includes the number of matching requests, their earliest timestamp and the minimum gap.
    """
    requests = get_signed_in_requests(
        traffic.select("login_id", "ip_id", "ts_ms"), logins, addresses
    )
    requests = requests.withColumn("period", period_index("ts_ms", within_ms))
    candidate_periods = materialize(_find_multi_address_periods(requests))
    cells = materialize(
        _build_cells(lookup(requests, candidate_periods, ["login", "period"], "semi"))
    )
    cells = lookup(cells, candidate_periods, ["login", "period"], "inner")
    cell_a, cell_b = F.col("a"), F.col("b")
    cross_period_gap = F.least(
        _min_gap_across_periods(cell_a, cell_b), _min_gap_across_periods(cell_b, cell_a)
    )
    both_active = _is_active(cell_a) & _is_active(cell_b)
    close_instants = F.concat(
        _close_instants(cell_a, cell_b, within_ms),
        _close_instants(cell_b, cell_a, within_ms),
    )
    close_request_count = F.aggregate(
        "close.count", F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    return (
        _replicate_for_block_join(cells, "a", "b")
        .join(
            _replicate_for_block_join(cells, "b", "a").hint("merge"), _BLOCK_JOIN_KEYS
        )
        .filter(
            (F.col("address_a") < F.col("address_b"))
            & (both_active | (cross_period_gap <= within_ms))
        )
        .withColumn("close", F.explode(F.array(close_instants)))
        .groupBy("login", "address_a", "address_b")
        .agg(
            F.sum(close_request_count).alias("close_requests"),
            F.min(F.array_min("close.ts_ms")).alias("first_ms"),
            F.min(
                F.least(
                    cross_period_gap,
                    F.when(both_active, _min_gap_within_period(cell_a, cell_b)),
                )
            ).alias("min_gap_ms"),
        )
    )


def _find_multi_address_periods(requests: DataFrame) -> DataFrame:
    """Find periods where a login used multiple addresses, counting adjacent periods. Only these can contain a pair."""
    adjacent_window = Window.partitionBy("login").orderBy("period").rangeBetween(-1, 1)
    return (
        requests.select("login", "period", "ipaddress")
        .distinct()
        .groupBy("login", "period")
        .agg(F.min("ipaddress").alias("lowest"), F.count("*").alias("addresses"))
        .withColumn("several", F.max("addresses").over(adjacent_window) > 1)
        .withColumn(
            "changing",
            F.min("lowest").over(adjacent_window)
            != F.max("lowest").over(adjacent_window),
        )
        .withColumn(
            "blocks",
            F.ceil(F.max("addresses").over(adjacent_window) / ADDRESSES_PER_BLOCK).cast(
                "int"
            ),
        )
        .filter("several OR changing")
        .select("login", "period", "blocks")
    )


def _build_cells(requests: DataFrame) -> DataFrame:
    """Build one `cell` struct per login, period and address used in that period or an adjacent one."""
    shift = F.col("shift")
    cell = F.struct(
        F.flatten(F.collect_list(F.when(shift == 0, F.col("instants")))).alias(
            "instants"
        ),
        F.max(F.when(shift == 1, F.array_max("instants.ts_ms"))).alias("before_ms"),
        F.min(F.when(shift == -1, F.array_min("instants.ts_ms"))).alias("after_ms"),
    )
    return (
        requests.groupBy("login", "ipaddress", "period", "ts_ms")
        .count()
        .groupBy("login", "ipaddress", "period")
        .agg(F.collect_list(F.struct("ts_ms", "count")).alias("instants"))
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("login", (F.col("period") + shift).alias("period"), "ipaddress")
        .agg(cell.alias("cell"))
    )


def _replicate_for_block_join(
    cells: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each cell into a block by address, and replicate it for every block on the other side of the join."""
    replicated = cells.select(
        "login",
        "period",
        F.pmod(F.hash("ipaddress"), F.col("blocks")).alias(f"block_{side}"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
            f"block_{other_side}"
        ),
        F.col("ipaddress").alias(f"address_{side}"),
        F.col("cell").alias(side),
    )
    return spread(replicated, _BLOCK_JOIN_KEYS)


def _cell_timestamps(cell: Column) -> Column:
    return cell["instants"]["ts_ms"]


def _is_active(cell: Column) -> Column:
    return F.size(cell["instants"]) > 0


def _close_instants(cell: Column, other: Column, within_ms: int) -> Column:
    def has_cross_period_match(instant: Column) -> Column:
        return (
            F.least(
                instant["ts_ms"] - other["before_ms"],
                other["after_ms"] - instant["ts_ms"],
            )
            <= within_ms
        )

    return F.when(_is_active(other), cell["instants"]).otherwise(
        F.filter(cell["instants"], has_cross_period_match)
    )


def _min_gap_across_periods(cell: Column, other: Column) -> Column:
    return F.least(
        F.array_min(_cell_timestamps(cell)) - other["before_ms"],
        other["after_ms"] - F.array_max(_cell_timestamps(cell)),
    )


def _min_gap_within_period(cell: Column, other: Column) -> Column:
    """Return the minimum gap between two cells by merging their timestamps, tagged by side in the lowest bit."""

    def gap_between_sides(earlier: Column, later: Column) -> Column:
        return F.when(
            (earlier + later) % 2 == 1,
            F.shiftright(later, 1) - F.shiftright(earlier, 1),
        )

    tagged_timestamps = F.transform(
        _cell_timestamps(cell), lambda ms: ms * 2
    ), F.transform(_cell_timestamps(other), lambda ms: ms * 2 + 1)
    merged = F.sort_array(F.concat(*tagged_timestamps))
    return F.array_min(
        F.zip_with(
            merged,
            F.slice(
                merged,
                2,
                F.size(_cell_timestamps(cell)) + F.size(_cell_timestamps(other)),
            ),
            gap_between_sides,
        )
    )
