"""Analyze relationships between hosts based on visits by authenticated users."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxyledger.functions.clock import MINUTE_MS
from proxyledger.operators.communities import find_communities
from proxyledger.operators.dimensions import get_signed_in_requests
from proxyledger.operators.graphs import page_rank
from proxyledger.operators.joins import lookup
from proxyledger.operators.measures import host, utc_day
from proxyledger.operators.ordered import time_block, with_previous
from proxyledger.operators.similarity import find_similar_sets
from proxyledger.session import get_shuffle_partitions
from proxyledger.sources.scratch import materialize

MAX_TRANSITION_GAP_MS = 30 * MINUTE_MS


def get_user_visits(traffic: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the `login`, `host`, `ts_ms` and `utc_day` of every request by an authenticated user."""
    return get_signed_in_requests(
        traffic.select("login_id", host(), "ts_ms", utc_day()), logins
    )


def build_user_host_edges(visits: DataFrame) -> DataFrame:
    """Build the user-host edge list, weighted by distinct visit days to limit the influence of one long session."""
    grouped_visits = visits.groupBy(
        F.col("login").alias("user"), F.col("host").alias("item")
    )
    return materialize(
        grouped_visits.agg(
            F.count_distinct("utc_day").alias("weight"),
            F.min("ts_ms").alias("first_ms"),
        )
    )


def find_similar_host_pairs(
    traffic: DataFrame,
    logins: DataFrame,
    threshold: Fraction = Fraction(1, 5),
    min_shared: int = 5,
) -> DataFrame:
    """Find host pairs with at least `min_shared` common users and a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_sets(
        get_user_visits(traffic, logins).select("host", "login"), threshold, min_shared
    )
    return pairs.toDF("host_a", "host_b", "shared_logins", "similarity")


def find_frequent_host_sets(
    traffic: DataFrame,
    logins: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_baskets: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of two or more hosts. A basket is the set of hosts one user visited in one day."""
    basket_items = materialize(
        get_user_visits(traffic, logins).select("login", "utc_day", "host").distinct()
    )
    min_count = max(
        min_baskets,
        math.ceil(
            min_support * basket_items.select("login", "utc_day").distinct().count()
        ),
    )
    # Few hosts can be frequent, so pruning the infrequent ones keeps even a crawler's basket small.
    frequent_hosts = materialize(
        basket_items.groupBy("host").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        lookup(basket_items, frequent_hosts, ["host"], "inner")
        .groupBy("login", "utc_day")
        .agg(F.collect_list("host").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    adjusted_support = (min_count - 0.5) / max(baskets.count(), min_count)
    fp_growth = FPGrowth(
        minSupport=adjusted_support,
        numPartitions=get_shuffle_partitions(traffic.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.array_join(F.sort_array("items"), " ").alias("hosts"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
    )


def compute_host_page_rank(
    traffic: DataFrame, logins: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each host's PageRank and inbound transition count in the graph of users' host-to-host transitions."""
    order_cols = ["ts_ms", "host"]
    visits = get_user_visits(traffic, logins).select("login", *order_cols).distinct()
    is_transition = (F.col("previous.host") != F.col("host")) & (
        F.col("ts_ms") - F.col("previous.ts_ms") <= MAX_TRANSITION_GAP_MS
    )
    source = F.when(is_transition, F.col("previous.host")).otherwise(F.col("host"))
    edges = materialize(
        with_previous(visits, ["login"], order_cols, time_block(), order_cols)
        .groupBy(source.alias("source"), F.col("host").alias("target"))
        .agg(F.count_if(is_transition).alias("weight"))
    )
    inbound_counts = edges.groupBy(F.col("target").alias("host")).agg(
        F.sum("weight").alias("moves_in")
    )
    return inbound_counts.join(
        page_rank(edges, iterations, damping).withColumnRenamed("node", "host"), "host"
    )


def detect_host_communities(traffic: DataFrame, logins: DataFrame) -> DataFrame:
    """Assign each host to a community of hosts visited by the same users.

    Each community is named after its highest-degree host. `inside_share` is the fraction of a host's edge weight
    that comes from users in the same community: near 1 for a niche site, and low for a widely used one.
    """
    edges = build_user_host_edges(get_user_visits(traffic, logins))
    communities = find_communities(edges)
    labelled_edges = lookup(
        edges,
        communities.users.select("user", F.col("community").alias("home")),
        ["user"],
        "inner",
    )
    intra_community_weight = F.sum(
        F.when(F.col("home") == F.col("community"), F.col("weight")).otherwise(0)
    )
    host_stats = (
        lookup(labelled_edges, communities.items, ["item"], "inner", key_source=edges)
        .groupBy("item", "community")
        .agg(
            F.count("*").alias("visitors"),
            (intra_community_weight / F.sum("weight")).alias("inside_share"),
        )
    )
    community_names = communities.items.groupBy("community").agg(
        F.min(F.struct(-F.col("degree"), "item"))["item"].alias("name"),
        F.count("*").alias("community_hosts"),
    )
    return lookup(
        host_stats,
        community_names,
        ["community"],
        "inner",
        key_source=communities.items,
    ).select(
        F.col("item").alias("host"),
        F.col("name").alias("community"),
        "community_hosts",
        "visitors",
        "inside_share",
    )
