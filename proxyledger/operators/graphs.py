"""Iterative graph algorithms built on joins and aggregations. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.frames import union_all
from proxyledger.operators.joins import (
    lookup,
    on_shelves_of,
    repeated_lookup,
    sort_bucket_of,
)
from proxyledger.sources.scratch import materialize, materialize_next_step, release

STEPS_PER_FOLD = 8


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component. Roots themselves have no row.

    `input_edges` has two node columns. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so a chain of n nodes converges in
    about log(n) iterations, and the number of edges never grows.
    """
    endpoint_columns = input_edges.columns
    oriented = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        large_star = lookup(
            edges,
            _min_neighbour_per_node(edges).withColumnRenamed("node", "root"),
            ["root"],
        )
        edges = materialize_next_step(
            edges, large_star.select("node", F.coalesce("lowest", "root").alias("root"))
        )
        small_star = lookup(
            edges, _min_neighbour_per_node(edges), ["node"], "inner"
        ).select(
            F.when(F.col("root") == F.col("lowest"), F.col("node"))
            .otherwise(F.col("root"))
            .alias("node"),
            F.col("lowest").alias("root"),
        )
        edges = materialize_next_step(edges, small_star.distinct())
    return edges


def compute_earliest_arrivals(contacts: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each `node`'s earliest arrival time, `since_ms`, over time-respecting paths from `sources`.

    `contacts` is a materialized table of distinct (a, b, ts_ms), and `sources` has one row per node. Each iteration
    reads only the buckets of the nodes whose arrival time just improved, and writes only its own improvements.
    """
    bucketed_edges = _symmetrize_contacts(
        contacts.union(_connect_simultaneous_contacts(contacts))
    ).select("*", sort_bucket_of("node"))
    edges = materialize(bucketed_edges.orderBy("shelf", "ts_ms"))
    frontiers = [materialize(sources)]
    while (earliest_ms := frontiers[-1].agg(F.min("since_ms")).first()[0]) is not None:
        pruned_edges = on_shelves_of(edges, frontiers[-1], "node").filter(
            F.col("ts_ms") >= earliest_ms
        )
        traversable_edges = lookup(
            pruned_edges, frontiers[-1], ["node"], "inner"
        ).filter(F.col("ts_ms") >= F.col("since_ms"))
        candidates = traversable_edges.groupBy("other").agg(
            F.min("ts_ms").alias("ts_ms")
        )
        already_reached = (F.col("other") == F.col("node")) & (
            F.col("ts_ms") >= F.col("since_ms")
        )
        next_frontier = materialize(
            candidates.join(union_all(frontiers), already_reached, "anti").toDF(
                "node", "since_ms"
            )
        )
        if len(frontiers) == STEPS_PER_FOLD:
            compacted = materialize(_min_arrival_per_node(frontiers))
            release(*frontiers)
            frontiers = [compacted]
        frontiers.append(next_frontier)
    release(edges)
    return _min_arrival_per_node(frontiers)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each `node`'s PageRank `score` after a fixed number of iterations from a uniform distribution.

    `edges` has `source`, `target` and `weight`. Every node must be the target of an edge, even one of weight 0.

    Each iteration propagates scores along the edges and redistributes the remaining mass uniformly,
    including that of dangling nodes. The result is therefore a weighted sum of random walks of 0, 1, 2
    or more steps, starting with unit mass at every node. Each step takes one join and one aggregation,
    and the weights are derived at the end from the constraint that the scores sum to 1.
    """
    out_edges = edges.filter(F.col("weight") > 0).withColumnRenamed("source", "node")
    out_weights = out_edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    damped_probability = (F.col("weight") * damping / F.col("outflow")).alias("share")
    transitions = materialize(
        lookup(out_edges, out_weights, ["node"], "inner").select(
            "node", "target", damped_probability
        )
    )
    walks = [
        materialize(
            edges.select(
                F.col("target").alias("node"), F.lit(1.0).alias("mass")
            ).distinct()
        )
    ]
    with repeated_lookup(transitions, ["node"], "inner") as join_transitions:
        for _ in range(iterations):
            contributions = join_transitions(walks[-1]).groupBy(
                F.col("target").alias("node")
            )
            walks.append(
                materialize(
                    contributions.agg(
                        F.sum(F.col("mass") * F.col("share")).alias("mass")
                    )
                )
            )
    all_walks = union_all(
        walk.withColumn("steps", F.lit(n_steps)) for n_steps, walk in enumerate(walks)
    )
    weights = _compute_teleport_weights(
        dict(all_walks.groupBy("steps").sum("mass").collect()), iterations
    )
    return all_walks.groupBy("node").agg(
        F.sum(F.col("mass") * F.lit(weights)[F.col("steps")]).alias("score")
    )


def _symmetrize_contacts(contacts: DataFrame) -> DataFrame:
    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    return contacts.select(F.inline(F.array(*directed_edges)), "ts_ms")


def _connect_simultaneous_contacts(contacts: DataFrame) -> DataFrame:
    """Build shortcut contacts from each node of a same-millisecond component to its root, so two hops traverse it."""
    edges = _symmetrize_contacts(contacts)
    shared_nodes = materialize(
        edges.groupBy("node", "ts_ms").count().filter(F.col("count") > 1).drop("count")
    )
    temporal_nodes = (
        F.struct(F.col(endpoint).alias("name"), "ts_ms").alias(endpoint)
        for endpoint in ("node", "other")
    )
    components = connected_components(
        lookup(edges, shared_nodes, ["node", "ts_ms"], "semi").select(*temporal_nodes)
    )
    return components.select(
        F.col("node.name").alias("a"), F.col("root.name").alias("b"), "node.ts_ms"
    )


def _min_arrival_per_node(frontiers: list[DataFrame]) -> DataFrame:
    return union_all(frontiers).groupBy("node").agg(F.min("since_ms").alias("since_ms"))


def _compute_teleport_weights(
    total_mass: Mapping[int, float], iterations: int
) -> list[float]:
    """Return a list whose entry k is the teleport mass added to each node k iterations before the end."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * total_mass.get(n_steps, 0)
            for n_steps, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated_mass) / total_mass.get(0, 1))
    return weights


def _min_neighbour_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not a root itself."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("end"), "node")
    is_unconverged = F.bool_or(F.col("end") == F.col("node")) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
