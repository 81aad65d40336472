"""Test operators against brute-force results, using small block, bucket and chunk sizes."""

import itertools
import random
from contextlib import ExitStack
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import HOUR_MS, period_index
from proxyledger.operators import dimensions, joins, ordered, similarity
from proxyledger.operators.graphs import connected_components
from proxyledger.session import default_setting
from proxyledger.sources.scratch import scratch_scope
from tests.comparing import assert_same_rows, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def series():
    rng = random.Random(1)
    return [
        (key, ts, rng.randrange(-9, 9))
        for key in "ab"
        for ts in sorted(rng.sample(range(200), 60))
    ]


def test_running_aggregates_span_blocks(spark, series):
    result_df = ordered.with_running_aggregates(
        create_local_dataframe(spark, series, "key string, at int, value int"),
        ["key"],
        "at",
        period_index("at", 10),
        total=ordered.sum_before("value"),
        top=ordered.max_before("value"),
        everything=ordered.sum_overall("value"),
    )
    expected = []
    for key, ts, value in series:
        preceding_values = [row[2] for row in series if row[0] == key and row[1] < ts]
        key_total = sum(row[2] for row in series if row[0] == key)
        expected.append(
            (
                key,
                ts,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
                key_total,
            )
        )
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize("width", [1, 10, 1000])
def test_lag_and_lead_span_blocks(spark, series, width):
    df = create_local_dataframe(spark, series, "key string, at int, value int")
    args = (["key"], ["at"], period_index("at", width), ["at"])
    expected = [
        (prev[0], prev[1], curr[1])
        for prev, curr in itertools.pairwise(series)
        if prev[0] == curr[0]
    ]
    assert (
        collect_sorted(
            ordered.with_previous(df, *args).dropna(), "key", "previous.at", "at"
        )
        == expected
    )
    assert (
        collect_sorted(ordered.with_next(df, *args).dropna(), "key", "at", "next.at")
        == expected
    )


def test_trailing_window_includes_rows_from_previous_block(spark):
    df = create_local_dataframe(
        spark, [(1, HOUR_MS + ms) for ms in (-11, -10, 0)], "key int, ts_ms bigint"
    )
    result_df = ordered.with_trailing_window(
        df,
        ["key"],
        10,
        "n",
        lambda window: F.count("*").over(window.rangeBetween(-10, 0)),
    )
    assert [n for _, _, n in collect_sorted(result_df)] == [1, 2, 2]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_table_lookup_matches_standard_join(spark, how):
    df = create_local_dataframe(
        spark,
        [(key,) for key in [1] * 300 + [None] * 300 + list(range(300))],
        "key int",
    )
    lookup_df = create_local_dataframe(
        spark, [(key, -key) for key in [1, *range(1, 100)]], "key int, value int"
    )
    assert collect_sorted(joins.lookup(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_identical_hot_key_rows_across_tasks(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(hot_key)
    skewed_df = spark.range(30_000, numPartitions=32).select(key.alias("key"))
    joined_df = joins.lookup(
        skewed_df, spark.range(30_000).select(F.col("id").alias("key"), "id"), ["key"]
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_counts = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_counts) == 30_000 and max(partition_counts) < 9_000


def test_rows_are_repeated_in_batches(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_TASK", 4)
    df = create_local_dataframe(
        spark,
        [(copies, copies) for copies in (-1, 0, 1, 4, 9)],
        "value int, copies bigint",
    )
    assert (
        collect_sorted(joins.repeat_rows(df, "copies"))
        == [(1,)] + [(4,)] * 4 + [(9,)] * 9
    )


@pytest.mark.parametrize("one_task", ["true", "false"])
def test_member_ids_follow_name_order_regardless_of_partitioning(spark, one_task):
    users = [f"user{i}" for i in range(100)]
    names_df = create_local_dataframe(
        spark,
        [(kind, user) for user in users for kind in "ab"],
        "kind string, member_name string",
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", one_task
    ):
        members_df, last_ids = dimensions.assign_member_ids(
            names_df.repartition(3), {"a": 0, "b": 2**40, "c": 7}
        )
    first_ids = {"a": 1, "b": 2**40 + 1}
    assert collect_sorted(members_df) == [
        (kind, *pair)
        for kind in "ab"
        for pair in enumerate(sorted(users), first_ids[kind])
    ]
    assert last_ids == {"a": 100, "b": 2**40 + 100}


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_matches_hot_key_across_integer_types(spark):
    df = spark.range(800, numPartitions=8).selectExpr("7 AS key")
    assert (
        joins.lookup(
            df,
            create_local_dataframe(spark, [(7,), (2**40,)], "key bigint"),
            ["key"],
            "inner",
        ).count()
        == 800
    )


@pytest.mark.usefixtures("no_broadcast")
def test_repeated_lookup_reshuffles_only_lookup_table(spark, capsys):
    with joins.repeated_lookup(
        spark.range(800).selectExpr("id % 3 AS key"), ["key"], "inner"
    ) as look_up:
        joined_df = look_up(spark.range(2).toDF("key"))
        assert len(joined_df.collect()) == 534
        joined_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("InMemoryRelation")[0]


@pytest.mark.usefixtures("no_broadcast")
def test_repeated_lookup_works_after_initial_scratch_scope_exits(spark):
    with joins.repeated_lookup(
        spark.range(800).selectExpr("id % 3 AS key"), ["key"], "inner"
    ) as look_up:
        with scratch_scope():
            assert look_up(spark.range(1).toDF("key")).count() == 267
        assert look_up(spark.range(2).toDF("key")).count() == 534


@pytest.mark.parametrize(
    ("table_rows", "is_broadcast"), [(100, True), (100_000, False)]
)
def test_low_memory_lookup_broadcasts_only_tiny_tables(
    spark, capsys, table_rows, is_broadcast
):
    joined_df = joins.low_memory_lookup(
        spark.range(800).toDF("key"),
        spark.range(table_rows).toDF("key"),
        ["key"],
        "inner",
    )
    assert len(joined_df.collect()) == min(table_rows, 800)
    joined_df.explain()
    assert ("BroadcastHashJoin [key" in capsys.readouterr().out) == is_broadcast


def test_default_setting_persists_until_last_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first_context, second_context = (
        default_setting(spark, config_key, "7") for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_candidate_pairs_are_verified_across_tasks(spark, monkeypatch):
    def lookup_spy(*args, **kwargs):
        joined_dfs.append(joins.lookup(*args, **kwargs))
        return joined_dfs[-1]

    joined_dfs = []
    monkeypatch.setattr(similarity, "lookup", lookup_spy)
    rows = [(name, item) for item in range(1, 801) for name in (0, item)]
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert (
            similarity.find_similar_sets(
                create_local_dataframe(spark, rows, "name int, item int"),
                Fraction(1, 800),
            ).count()
            == 800
        )
        partition_counts = (
            joined_dfs[-1].groupBy(F.spark_partition_id()).count().collect()
        )
    assert (
        len(partition_counts) >= 4
        and max(row["count"] for row in partition_counts) < 400
    )


@pytest.mark.parametrize(
    ("threshold", "min_shared"),
    [(Fraction(1, 5), 5), (Fraction(1, 2), 1), (Fraction(7, 10), 2)],
)
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold, min_shared):
    monkeypatch.setattr(similarity, "ITEMS_PER_CHUNK", 5)
    monkeypatch.setattr(similarity, "SETS_PER_LANE", 10)
    rng = random.Random(2)
    sets = {
        name: {int(rng.expovariate(0.15)) for _ in range(rng.randrange(1, 40))}
        for name in range(120)
    }
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in itertools.combinations(sets.items(), 2)
        if len(set_a & set_b) >= max(min_shared, threshold * len(set_a | set_b))
    ]
    memberships_df = create_local_dataframe(
        spark,
        [(name, item) for name in sets for item in sets[name]] * 2,
        "name int, item int",
    )
    assert expected
    assert_same_rows(
        similarity.find_similar_sets(memberships_df, threshold, min_shared).collect(),
        expected,
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1000, leaf) for leaf in range(500, 900)),
        (2000, 2000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 900), 1000]
    ]
    assert collect_sorted(
        connected_components(create_local_dataframe(spark, edges, "a int, b int"))
    ) == sort_rows(expected)
