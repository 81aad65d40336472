"""Test models against held-out data and synthetic data with known structure."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from proxyledger.frames import create_local_dataframe
from proxyledger.functions.clock import DAY_MS, HOUR_MS
from proxyledger.learning import forecasts, hosts, templates, users
from proxyledger.operators import communities
from proxyledger.operators.communities import find_communities
from proxyledger.operators.measures import get_latest_day_start_ms
from proxyledger.schemas import LOGIN, STATUS, TRAFFIC
from proxyledger.sources.scratch import materialize
from proxyledger.sources.tables import Tables
from proxyledger.sql import with_subqueries
from tests.comparing import assert_same_rows, connect, collect_sorted
from tests.samples import MIDNIGHT_MS, make_request

TEAMS, TEAM_SIZE, TEAM_HOSTS = 6, 20, 12


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Tables(spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def logins(spark):
    return create_local_dataframe(
        spark,
        [(0, "-"), *((user, f"user{user}") for user in range(1, 200))],
        LOGIN.table.ddl,
    )


@pytest.fixture(scope="module")
def team_requests():
    """Return each user's requests to a portal and most of their team's hosts, plus requests that must be ignored."""
    rng = random.Random(1)
    rows = [
        make_request(login_id=None, site="unknown.test"),
        make_request(login_id=0, site="anonymous.test"),
    ]
    for user in range(1, TEAMS * TEAM_SIZE + 1):
        team_hosts = [
            f"team{user % TEAMS}-{host_no}.test"
            for host_no in rng.sample(range(TEAM_HOSTS), 8)
        ]
        rows += [
            make_request(login_id=user, site=site)
            for site in [*team_hosts, "portal.test", "portal.test"]
        ]
    return rows


def run_reference_sql(tables, statement):
    return connect(tables.data_dir).execute(with_subqueries(statement)).fetchall()


def test_communities_match_synthetic_teams(spark, logins, team_requests):
    rows = hosts.detect_host_communities(
        create_local_dataframe(spark, team_requests, TRAFFIC.ddl), logins
    ).collect()
    assert len(rows) == TEAMS * TEAM_HOSTS + 1
    team_rows = [row for row in rows if row.host != "portal.test"]
    assert (
        len({(row.host[:5], row.community) for row in team_rows})
        == len({row.community for row in rows})
        == TEAMS
    )
    assert {row.inside_share for row in rows} == {1, 1 / TEAMS}


def test_sample_communities_have_high_modularity(sample):
    community_by_host = dict(
        collect_sorted(
            hosts.detect_host_communities(sample.traffic, sample.logins),
            "host",
            "community",
        )
    )
    edges = run_reference_sql(sample, "SELECT DISTINCT login, host FROM user_requests")
    assert set(community_by_host) == {host for _, host in edges}
    counts = defaultdict(lambda: defaultdict(int))
    for login, host in edges:
        counts[login][community_by_host[host]] += 1
        counts[None][community_by_host[host]] += 1
    totals = counts.pop(None)
    excess_edges = sum(
        max(
            n - sum(user_counts.values()) * totals[label] / len(edges)
            for label, n in user_counts.items()
        )
        for user_counts in counts.values()
    )
    assert excess_edges / len(edges) > 0.3


def test_extra_iteration_does_not_improve_modularity(sample):
    edges_df = hosts.build_user_host_edges(
        hosts.get_user_visits(sample.traffic, sample.logins)
    )
    result = find_communities(edges_df)
    weights = (
        edges_df.toPandas()
        .pivot(index="user", columns="item", values="weight")
        .fillna(0)
    )
    modularity_matrix = (
        weights
        - np.outer(weights.sum(axis=1), weights.sum()) / weights.to_numpy().sum()
    )
    by_item_community = (
        modularity_matrix.T.groupby(
            dict(collect_sorted(result.items, "item", "community"))
        )
        .sum()
        .T
    )
    current_score = (
        modularity_matrix.groupby(
            dict(collect_sorted(result.users, "user", "community"))
        )
        .sum()
        .max()
        .sum()
    )
    assert by_item_community.max(axis=1).sum() <= current_score + 1e-3


def test_cross_team_visits_have_highest_anomaly_scores(spark, logins, team_requests):
    cross_team_sites = {
        user: f"team{(user + 1) % TEAMS}-{user}.test" for user in range(1, 12)
    }
    anomalies = [
        make_request(MIDNIGHT_MS - user * DAY_MS, login_id=user, site=site)
        for user, site in cross_team_sites.items()
    ]
    scores = users.score_visit_anomalies(
        create_local_dataframe(spark, team_requests + anomalies, TRAFFIC.ddl), logins
    ).collect()
    assert len(scores) == TEAMS * TEAM_SIZE * 9 + len(anomalies)
    top_scores = sorted(scores, key=lambda row: -row.surprise)[: len(anomalies)]
    expected = {(f"user{user}", site, 0) for user, site in cross_team_sites.items()}
    assert {(row.login, row.host, row.peer_visitors) for row in top_scores} == expected


def test_every_first_visit_in_sample_is_scored(sample):
    scores_df = users.score_visit_anomalies(sample.traffic, sample.logins).where(
        "expected > 0 AND expected < 1"
    )
    first_visits = run_reference_sql(
        sample, "SELECT login, host, min(ts_ms) FROM user_requests GROUP BY ALL"
    )
    assert_same_rows(
        collect_sorted(scores_df, "login", "host", "first_ms"), first_visits
    )


def test_visit_scoring_does_not_broadcast_user_or_host_tables(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in (communities, users):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    # Synthetic data: each team has four users and four dedicated hosts, all with hashed names.
    logins_df = spark.range(8_000).selectExpr(
        "id AS login_id", "sha2(string(id), 256) AS login"
    )
    site_expr = "sha2(string(id div 16 * 4 + id % 4), 256) AS site"
    traffic_df = spark.range(32_000).selectExpr(
        "id div 4 AS login_id", site_expr, "id AS ts_ms"
    )
    scores_df = explain_and_materialize(
        users.score_visit_anomalies(traffic_df, logins_df)
    )
    assert collect_sorted(
        scores_df.groupBy("peers", "peer_visitors", "all_visitors").count()
    ) == [(3, 3, 3, 32_000)]
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join " in line]
    node_joins = [join for join in joins if "user#" in join or "item#" in join]
    assert node_joins and not [join for join in node_joins if "Broadcast" in join]


def test_kmeans_reinitializes_empty_clusters_until_convergence(spark):
    profiles = [
        [float(hour == peak_hour) for hour in range(24)] for peak_hour in (3, 9, 15)
    ]
    weighted_df = create_local_dataframe(
        spark,
        [(profile, 5) for profile in profiles],
        "profile array<double>, count bigint",
    )
    assert sorted(
        users.fit_kmeans_centroids(weighted_df, [[0.0] * 24, [9.0] * 24, [9.0] * 24], 3)
    ) == sorted(profiles)


def test_activity_clusters_are_compact_with_exact_distances(sample):
    counts = defaultdict(lambda: np.zeros(24))
    hourly_sql = (
        "SELECT login, ts_ms // 3600000 % 24, count(*) FROM user_requests GROUP BY ALL"
    )
    for login, hour, n in run_reference_sql(sample, hourly_sql):
        counts[login][hour] = n
    rows = users.cluster_by_hourly_activity(sample.traffic, sample.logins).collect()
    assert {row.login: row.requests for row in rows} == {
        login: n.sum() for login, n in counts.items() if n.sum() >= 20
    }
    profiles = np.array([counts[row.login] / row.requests for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    distances = np.array(
        [
            ((profiles - profiles[labels == label].mean(0)) ** 2).sum(1)
            for label in range(4)
        ]
    )
    assert [row.distance for row in rows] == pytest.approx(np.choose(labels, distances))
    assert (distances.argmin(0) == labels).mean() > 0.98
    assert (
        sum(row.distance for row in rows)
        < 0.8 * ((profiles - profiles.mean(0)) ** 2).sum()
    )


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, logins, rhythms):
    rows = [
        make_request(min(user, rhythms) * HOUR_MS, login_id=user)
        for user in range(1, 40)
    ] * 20
    actual = collect_sorted(
        users.cluster_by_hourly_activity(
            create_local_dataframe(spark, rows, TRAFFIC.ddl), logins
        ),
        "cluster_no",
        "distance",
    )
    assert set(actual) == {(cluster_no, 0.0) for cluster_no in range(rhythms)}


def test_cache_hit_model_beats_base_rate_without_label_leakage(sample):
    cutoff_ms = get_latest_day_start_ms(sample.traffic) - 6 * DAY_MS
    get_requests = run_reference_sql(
        sample,
        """SELECT ts_ms, numproxy, site, regexp_matches(httpstatus, 'HIT|REFRESH_UNMODIFIED') FROM named_requests
           WHERE http_method = 'GET' AND httpstatus IS NOT NULL""",
    )
    rows = forecasts.predict_cache_hit_probabilities(
        sample.traffic, sample.statuses
    ).collect()
    assert_same_rows(
        [row[:4] for row in rows], [row for row in get_requests if row[0] >= cutoff_ms]
    )
    base_rate = np.mean([row[3] for row in get_requests if row[0] < cutoff_ms])
    hits, probabilities = np.array([row[3:] for row in rows]).T
    assert np.mean((probabilities - hits) ** 2) < 0.85 * np.mean(
        (base_rate - hits) ** 2
    )

    masked_status = F.when(
        (F.col("ts_ms") >= cutoff_ms) & (F.col("status_id") == 4), 2
    ).otherwise(F.col("status_id"))
    masked_predictions_df = forecasts.predict_cache_hit_probabilities(
        sample.traffic.withColumn("status_id", masked_status), sample.statuses
    )
    assert sorted(row.hit_chance for row in masked_predictions_df.collect()) == sorted(
        probabilities
    )


@pytest.mark.parametrize(
    ("training", "chance"), [([], 0.5), ([1, 1], 1.0), ([2, None, 9], 0.0)]
)
def test_cache_hit_model_handles_empty_or_single_class_training_data(
    spark, training, chance
):
    statuses_df = create_local_dataframe(
        spark, [(1, "TCP_HIT/200"), (2, "TCP_MISS/200")], STATUS.table.ddl
    )
    rows = [
        make_request(MIDNIGHT_MS + 7 * DAY_MS),
        *(make_request(status_id=status_id) for status_id in training),
    ]
    result_df = forecasts.predict_cache_hit_probabilities(
        create_local_dataframe(spark, rows, TRAFFIC.ddl), statuses_df
    )
    assert collect_sorted(result_df, "hit_chance") == [(chance,)]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(sample):
    cutoff_ms = get_latest_day_start_ms(sample.traffic) - 7 * DAY_MS
    hourly_sql = (
        "SELECT (numproxy, ts_ms // 3600000 * 3600), count(*) FROM traffic GROUP BY ALL"
    )
    counts = defaultdict(int, run_reference_sql(sample, hourly_sql))
    rows = forecasts.forecast_hourly_load(sample.traffic).collect()
    proxies = {numproxy for numproxy, hour_s in counts if hour_s * 1000 < cutoff_ms}
    hours = [
        (numproxy, cutoff_ms // 1000 + hour * 3600)
        for numproxy in proxies
        for hour in range(168)
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [(p, s, counts[p, s], counts[p, s - 168 * 3600]) for p, s in hours],
    )
    actual, last_week, forecast = np.array([row[2:] for row in rows]).T
    assert (
        forecast.min() >= 0
        and ((forecast - actual) ** 2).sum() < 0.7 * ((last_week - actual) ** 2).sum()
    )

    perturbed_df = sample.traffic.union(
        sample.traffic.where(F.col("ts_ms") >= cutoff_ms)
    )
    perturbed_forecast_df = forecasts.forecast_hourly_load(perturbed_df).select(
        "numproxy", "hour_s", "forecast"
    )
    assert_same_rows(
        perturbed_forecast_df.collect(), [(*row[:2], row.forecast) for row in rows]
    )


@pytest.mark.parametrize("burst", [0, 5_000])
def test_forecast_captures_weekly_seasonality_and_ignores_single_burst(spark, burst):
    hours = range(21 * 24 + 1)
    rows = [
        make_request(MIDNIGHT_MS + hour * HOUR_MS)
        for hour in hours
        for _ in range(50 if hour % 168 == 40 else 2)
    ]
    rows += [make_request(MIDNIGHT_MS + 60 * HOUR_MS)] * burst
    result = forecasts.forecast_hourly_load(
        create_local_dataframe(spark, rows, TRAFFIC.ddl)
    ).collect()
    assert [row.forecast for row in result] == pytest.approx(
        [row.requests for row in result]
    )


def test_templates_mask_identifiers_and_infer_variable_segments(spark):
    sites = [
        f"http://shop.test/blog/{name}/index.html"
        for name in ("ash", "birch", "cedar", "elm", "fir")
    ]
    sites += [
        f"http://shop.test/api/v2/{resource}/{n}?token=t{n}&a=1"
        for resource in ("orders", "users")
        for n in range(9)
    ]
    sites += [
        "http://SHOP.test:80/f/123e4567-e89b-12d3-a456-426614174000/0d066-7.js#top",
        "http://bare.test",
        "*",
    ]
    rows = [make_request(site=site) for site in sites] * 2 + [
        make_request(http_method="CONNECT")
    ]
    assert collect_sorted(
        templates.extract_url_templates(
            create_local_dataframe(spark, rows, TRAFFIC.ddl)
        ),
        "host",
        "template",
        "urls",
    ) == [
        ("*", "/", 1),
        ("bare.test", "/", 1),
        ("shop.test", "/api/v2/orders/{id}?a=*&token=*", 9),
        ("shop.test", "/api/v2/users/{id}?a=*&token=*", 9),
        ("shop.test", "/blog/*/index.html", 5),
        ("shop.test", "/f/{id}/{id}-{id}.js", 1),
    ]


def test_host_with_few_urls_uses_patterns_from_larger_hosts(spark):
    sites = [f"http://big.test/news/{name}.html" for name in "abcdefghij"] + [
        "http://small.test/press/k.html"
    ]
    templates_df = templates.extract_url_templates(
        create_local_dataframe(
            spark, [make_request(site=site) for site in sites], TRAFFIC.ddl
        )
    )
    assert collect_sorted(templates_df, "host", "template") == [
        ("big.test", "/news/*.html"),
        ("small.test", "/press/*.html"),
    ]


def test_template_totals_match_source_totals(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    totals_sql = "SELECT count(DISTINCT site), count(*), sum(sizeinbytes) FROM traffic WHERE http_method <> 'CONNECT'"
    totals_df = (
        templates.extract_url_templates(tables.traffic)
        .groupBy()
        .sum("urls", "requests", "total_bytes")
    )
    assert collect_sorted(totals_df) == run_reference_sql(tables, totals_sql)
