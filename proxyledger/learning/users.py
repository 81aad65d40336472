"""User similarity, clustering and anomaly scoring of visits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import starmap

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.clock import HOUR_MS, period_index
from proxyledger.learning.hosts import get_user_visits, build_user_host_edges
from proxyledger.operators.communities import find_communities
from proxyledger.operators.dimensions import is_signed_in
from proxyledger.operators.joins import low_memory_lookup
from proxyledger.operators.measures import sum_if
from proxyledger.operators.similarity import find_similar_sets
from proxyledger.sources.scratch import materialize

HOURS = range(24)
CONVERGENCE_TOLERANCE = 1e-6

Profile = list[float]

# Smoothing strength: with this many peers, the peer and global visit rates have equal weight.
PEER_PRIOR = 5


def find_similar_user_pairs(
    traffic: DataFrame,
    logins: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    min_hosts: int = 8,
) -> DataFrame:
    """Return pairs of users with at least `min_hosts` hosts each and a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        get_user_visits(traffic, logins).select("login", "host"),
        threshold,
        min_size=min_hosts,
    )
    return pairs.toDF("login_a", "login_b", "shared_hosts", "similarity")


def cluster_by_hourly_activity(
    traffic: DataFrame, logins: DataFrame, num_clusters: int = 4, min_requests: int = 20
) -> DataFrame:
    """Cluster users with k-means on the fraction of their requests in each UTC hour of the day.

    `distance` is the squared distance from a user's hourly profile to their cluster's centroid.
    """
    hour = F.pmod(period_index("ts_ms", HOUR_MS), F.lit(len(HOURS))).alias("hour")
    hourly_fractions = F.array(
        *(sum_if(F.col("hour") == h, "count") / F.sum("count") for h in HOURS)
    )
    users = materialize(
        traffic.groupBy("login_id", hour)
        .count()
        .join(logins.filter(is_signed_in()), "login_id")
        .groupBy("login")
        .agg(F.sum("count").alias("requests"), hourly_fractions.alias("profile"))
        .filter(F.col("requests") >= min_requests)
    )
    assignments = _assign_clusters(users, num_clusters)
    mean = F.array(*(F.avg(F.col("profile")[h]) for h in HOURS))
    centroids = F.broadcast(assignments.groupBy("cluster_no").agg(mean.alias("mean")))
    distance = _squared_distance(F.col("mean")).alias("distance")
    return assignments.join(centroids, "cluster_no").select(
        "login", "requests", "cluster_no", distance
    )


def score_visit_anomalies(traffic: DataFrame, logins: DataFrame) -> DataFrame:
    """Score each user's first visit to each host by how unusual that host is among their peers.

    Peers are the other members of the user's community. `expected` is the fraction of peers who visit
    the host, smoothed towards the rate among all other users when there are few peers. Both rates exclude
    the user, so a visit does not count towards its own baseline. `surprise` is `-log2(expected)`.
    """
    visits = build_user_host_edges(get_user_visits(traffic, logins))
    memberships = find_communities(visits).users.select("user", "community")
    peer_counts = memberships.groupBy("community").agg(
        (F.count("*") - 1).alias("peers")
    )
    community_visits = materialize(
        low_memory_lookup(visits, memberships, ["user"], "inner")
    )
    peer_visitors = materialize(
        community_visits.groupBy("community", "item").agg(
            (F.count("*") - 1).alias("peer_visitors")
        )
    )
    all_visitors = visits.groupBy("item").agg((F.count("*") - 1).alias("all_visitors"))
    enriched = community_visits
    for lookup, join_keys in (
        (peer_counts, ["community"]),
        (peer_visitors, ["community", "item"]),
        (all_visitors, ["item"]),
    ):
        enriched = low_memory_lookup(
            enriched, lookup, join_keys, "inner", key_source=community_visits
        )
    global_rate = (F.col("all_visitors") + 0.5) / max(memberships.count(), 1)
    expected = (F.col("peer_visitors") + global_rate * PEER_PRIOR) / (
        F.col("peers") + PEER_PRIOR
    )
    return enriched.select(
        F.col("user").alias("login"),
        F.col("item").alias("host"),
        "first_ms",
        "peers",
        "peer_visitors",
        "all_visitors",
        expected.alias("expected"),
        (-F.log2(expected)).alias("surprise"),
    )


def fit_kmeans_centroids(
    profiles: DataFrame, centroids: Sequence[Profile], num_clusters: int
) -> list[Profile]:
    """Run k-means on weighted `profiles` until there are `num_clusters` clusters and the centroids converge.

    A missing or empty cluster is reinitialised at the profile farthest from its assigned centroid.
    """
    mean = F.array(
        *(F.sum(F.col("profile")[h] * F.col("count")) / F.sum("count") for h in HOURS)
    ).alias("mean")
    farthest = F.max(F.struct("nearest.distance", "profile")).alias("farthest")
    while True:
        assignments = profiles.withColumn("nearest", _nearest_centroid(centroids))
        clusters = sorted(
            assignments.groupBy("nearest.cluster_no").agg(mean, farthest).collect()
        )
        new_centroids = [cluster.mean for cluster in clusters]
        if len(new_centroids) < num_clusters:
            new_centroids.append(max(cluster.farthest for cluster in clusters).profile)
        elif max(map(math.dist, new_centroids, centroids)) <= CONVERGENCE_TOLERANCE:
            return list(centroids)
        centroids = new_centroids


def _assign_clusters(users: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster_no` by fitting k-means on the distinct profiles, weighted by user count."""
    profiles = materialize(users.groupBy("profile").count())
    k = min(num_clusters, profiles.count())
    if k < 2:
        return users.withColumn("cluster_no", F.lit(0))
    kmeans = KMeans(
        k=k, seed=0, maxIter=2**31 - 1, tol=CONVERGENCE_TOLERANCE, weightCol="count"
    )
    model = kmeans.fit(
        profiles.withColumn("features", array_to_vector(F.col("profile")))
    )
    centroids = fit_kmeans_centroids(
        profiles, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return users.withColumn("cluster_no", _nearest_centroid(centroids)["cluster_no"])


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    def build_candidate(cluster_no: int, centroid: Profile) -> Column:
        return F.struct(
            _squared_distance(F.lit(centroid)).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
        )

    return F.array_min(F.array(*starmap(build_candidate, enumerate(centroids))))


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
