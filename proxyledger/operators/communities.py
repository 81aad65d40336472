"""Community detection on a weighted bipartite user-item graph, without projecting it onto either side.

Users and items are alternately assigned to the community with the highest modularity gain (Barber,
"Modularity and community detection in bipartite networks", 2007). On its own this converges to a local
optimum with many small communities, so small ones are also merged into larger ones between iterations.
Only edge weight above the null model's expectation counts, so a universally popular item does not
collapse the graph into one community, and the number of communities is determined by the data.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.operators.joins import (
    TINY_TABLE_BYTES,
    low_memory_lookup,
    repeated_lookup,
)
from proxyledger.sources.scratch import (
    materialize,
    materialize_next_step,
    release,
    scratch_scope,
)

# Smaller modularity gains are treated as floating-point noise.
MODULARITY_TOLERANCE = 1e-9

# Merges run simultaneously, so each must gain this fraction of the community's volume to rule out spurious merges.
MIN_MERGE_GAIN = 0.1


class Communities(NamedTuple):
    """The `community` and weighted `degree` of each `user` and `item`, plus each item's `gain` over the null model."""

    users: DataFrame
    items: DataFrame


class _BipartiteGraph(NamedTuple):
    """The edges, their total weight, and functions that join them to users or items, each reusing one shuffle."""

    links: DataFrame
    total: int
    join_on: dict[str, Callable[[DataFrame], DataFrame]]


def find_communities(edges: DataFrame) -> Communities:
    """Detect communities in `edges`, a materialized table of unique (`user`, `item`) pairs with a positive integer `weight`.

    Runs label propagation until modularity stops improving, first with community merges and then without.
    """
    with_degrees = edges.select("user", "item", "weight")
    for side in ("user", "item"):
        with_degrees = low_memory_lookup(
            with_degrees, _compute_degrees(edges, side), [side], key_source=edges
        )
    materialized_edges = materialize(with_degrees)
    total = materialized_edges.agg(F.sum("weight")).first()[0] or 1
    with (
        repeated_lookup(
            materialized_edges.drop("user_degree"), ["user"], "inner", TINY_TABLE_BYTES
        ) as join_on_user,
        repeated_lookup(
            materialized_edges.drop("item_degree"), ["item"], "inner", TINY_TABLE_BYTES
        ) as join_on_item,
    ):
        return _optimize_modularity(
            _BipartiteGraph(
                materialized_edges, total, {"user": join_on_user, "item": join_on_item}
            )
        )


def _optimize_modularity(graph: _BipartiteGraph) -> Communities:
    users = _init_user_communities(graph)
    best = Communities(users, _assign_best_communities(graph, "item", "user", users))
    best_modularity = _compute_modularity(best, graph.total)
    for should_merge in (True, False):
        while (
            modularity := _compute_modularity(
                candidate := _propagate_labels(graph, best, should_merge), graph.total
            )
        ) > best_modularity + MODULARITY_TOLERANCE:
            release(*best)
            best, best_modularity = candidate, modularity
        release(*candidate)
    return best


def _propagate_labels(
    graph: _BipartiteGraph, communities: Communities, should_merge: bool
) -> Communities:
    items = communities.items
    if should_merge:
        with scratch_scope() as keep:
            items = keep(_merge_communities(graph, *communities))
    users = _assign_best_communities(graph, "user", "item", items)
    if should_merge:
        release(items)
    return Communities(users, _assign_best_communities(graph, "item", "user", users))


def _compute_modularity(communities: Communities, total: int) -> float:
    return (communities.items.agg(F.sum("gain")).first()[0] or 0) / total


def _compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    return edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))


def _init_user_communities(graph: _BipartiteGraph) -> DataFrame:
    """Seed each user's community with their most informative item: one that is neither very popular nor very rare."""
    degree_deviation = F.abs(F.log(F.col("item_degree") / graph.total**0.5))
    edges_by_user = graph.links.groupBy("user", F.col("user_degree").alias("degree"))
    return materialize(
        edges_by_user.agg(
            F.min(F.struct(degree_deviation, "item"))["item"].alias("community")
        )
    )


def _assign_best_communities(
    graph: _BipartiteGraph, side: str, other_side: str, other_nodes: DataFrame
) -> DataFrame:
    """Assign each node on `side` to the neighbouring community with the highest modularity gain."""
    volumes = other_nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbour_labels = materialize(
        low_memory_lookup(
            other_nodes.select(other_side, "community"), volumes, ["community"], "inner"
        )
    )
    community_weights = (
        graph.join_on[other_side](neighbour_labels)
        .groupBy(side, F.col(f"{side}_degree").alias("degree"), "community", "volume")
        .agg(F.sum("weight").alias("weight"))
    )
    gain = F.col("weight") - F.col("degree") * (F.col("volume") / graph.total)
    candidates = community_weights.groupBy(side, "degree")
    best = F.max(F.struct(gain.alias("gain"), "community"))
    return materialize_next_step(
        neighbour_labels,
        candidates.agg(
            best["community"].alias("community"), best["gain"].alias("gain")
        ),
    )


def _merge_communities(
    graph: _BipartiteGraph, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Merge each community into the larger one with the highest gain, if any qualifies, and return the relabelled items."""
    volumes = materialize(
        users.select(
            "community", F.col("degree").alias("used"), F.lit(0).alias("offered")
        )
        .union(items.select("community", F.lit(0), "degree"))
        .groupBy("community")
        .agg(
            F.struct(
                F.sum("offered").alias("offered"),
                F.sum("used").alias("used"),
                "community",
            ).alias("volume")
        )
    )
    labelled_edges = graph.join_on["item"](
        items.select("item", F.col("community").alias("b"))
    )
    user_communities = users.select("user", F.col("community").alias("a"))
    labelled_edges = low_memory_lookup(
        labelled_edges, user_communities, ["user"], "inner", key_source=graph.links
    )
    pair_key = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges_by_pair = labelled_edges.filter(F.col("a") != F.col("b")).groupBy(*pair_key)
    pairs = pair_weights = materialize(
        edges_by_pair.agg(F.sum("weight").alias("weight"))
    )
    for endpoint in ("a", "b"):
        pairs = low_memory_lookup(
            pairs,
            volumes.toDF(endpoint, f"volume_{endpoint}"),
            [endpoint],
            "inner",
            key_source=pair_weights,
        )
    pairs = pairs.withColumns(
        {
            "small": F.least("volume_a", "volume_b"),
            "large": F.greatest("volume_a", "volume_b"),
        }
    )
    small = F.col("small")
    large = F.col("large")
    total = graph.total
    gain = (
        F.col("weight")
        - small["used"] * (large["offered"] / total)
        - large["used"] * (small["offered"] / total)
    )
    best_target = F.max(F.struct(gain, "large.community"))["community"]
    exceeds_min_gain = gain > (small["used"] + small["offered"]) * MIN_MERGE_GAIN
    merge_targets = (
        pairs.filter(exceeds_min_gain)
        .groupBy("small.community")
        .agg(best_target.alias("target"))
    )
    with_targets = low_memory_lookup(items, materialize(merge_targets), ["community"])
    return with_targets.select(
        "item", "degree", F.coalesce("target", "community").alias("community")
    )
