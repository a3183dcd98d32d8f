"""Tests for trends, load health, estimates and the contributor network against hand-computed and brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from pollhouse.insights import estimates, health, network, queries, trends
from pollhouse.schemas import EVENTS, STORIES
from tests.support import (
    NOON,
    brute_force_pagerank,
    make_df,
    read_records,
    collect_sorted,
    make_staged_events,
    make_staged_stories,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_lift_windows_include_start_and_exclude_end(spark, either_join):
    timestamps = [
        NOON - DAY - TICK,
        NOON - DAY,
        NOON - TICK,
        NOON,
        NOON,
        NOON + DAY - TICK,
        NOON + DAY,
        None,
    ]
    events_df = make_staged_events(
        spark, [{"repo_name": "a/b", "created_at": ts} for ts in timestamps]
    )
    links = [
        ("a/b", NOON),
        ("a/b?again", NOON),
        ("a/b", NOON + DAY),
        ("A/b", NOON),
        ("a/b", None),
    ]
    stories_df = make_staged_stories(
        spark, [{"url": f"site/{path}", "time_posted": ts} for path, ts in links]
    )
    lift_df = trends.story_lift(stories_df, events_df, "site/")
    assert collect_sorted(lift_df, "hn_id", "events_before", "events_after") == [
        (0, 2, 3),
        (1, 2, 3),
        (2, 3, 1),
        (3, 0, 0),
    ]


def test_correlation_detects_lag_and_is_null_for_constant_series(spark):
    story_counts = [1, 5, 2, 8, 3]
    rows = [
        (NOON + i * DAY, count, 10 * story_counts[i - 1])
        for i, count in enumerate(story_counts)
    ]
    activity_df = make_df(
        spark,
        "activity_date timestamp_ntz, hn_stories bigint, github_events bigint",
        rows,
    )
    by_lag = {
        lag: (pair_count, corr)
        for lag, pair_count, corr in trends.lagged_correlation(activity_df, 5).collect()
    }
    assert (by_lag[1], by_lag[4], by_lag[-5]) == (
        (4, pytest.approx(1.0)),
        (1, None),
        (0, None),
    )
    constant_df = activity_df.selectExpr(
        "activity_date", "7L AS hn_stories", "github_events"
    )
    assert collect_sorted(trends.lagged_correlation(constant_df, 0)) == [(0, 5, None)]


def test_regression_requires_two_distinct_scores(spark):
    rows = [("line", 1, 5), ("line", 3, 9), ("flat", 1, 4), ("flat", 2, 4)]
    rows += [(None, 7, 1), (None, 7, 2), (None, 8, None)]
    stories_df = make_staged_stories(
        spark,
        [dict(zip(("story_type", "score", "comment_count"), row)) for row in rows],
    )
    assert collect_sorted(trends.fit_comment_regression(stories_df)) == [
        (None, 2, None, None, None),
        ("flat", 2, 0.0, 4.0, None),
        ("line", 2, 2.0, 3.0, 1.0),
    ]


def test_anomaly_detection_includes_empty_hours_and_tolerates_outlier_date(spark):
    counts = [3] * 7 + [10, 0, 9, 1]
    timestamps = [
        NOON + day * DAY for day, count in enumerate(counts) for _ in range(count)
    ]
    expected = [(NOON + 7 * DAY, 10, 3, "burst"), (NOON + 8 * DAY, 0, 3, "drop")]
    for outliers in ([], [datetime(1, 1, 2)]):
        events_df = make_staged_events(
            spark, [{"created_at": ts} for ts in timestamps + outliers]
        )
        assert collect_sorted(health.detect_volume_anomalies(events_df)) == expected


def test_active_actor_estimates_are_within_five_percent(spark, data_dir):
    by_day = defaultdict(list)
    for event in read_records(data_dir, EVENTS):
        if event["created_at"]:
            by_day[event["created_at"].date()].append(event)

    def approx_distinct_count(column, days):
        values = {event[column] for day in days for event in by_day.get(day, [])} - {
            None
        }
        return pytest.approx(len(values), rel=0.05, abs=2)

    assert collect_sorted(queries.approx_active_actors(spark, data_dir)) == [
        (
            day,
            len(by_day[day]),
            approx_distinct_count("actor_login", [day]),
            approx_distinct_count("repo_name", [day]),
            approx_distinct_count(
                "actor_login", [day - offset * DAY for offset in range(7)]
            ),
        )
        for day in sorted(by_day)
    ]


def test_estimates_are_accurate_at_high_cardinality_and_zero_for_nulls(spark):
    actors_df = spark.range(200_000).selectExpr(
        "timestamp_ntz'2025-01-01' AS created_at", "string(id) AS actor_login"
    )
    null_df = spark.sql(
        "SELECT timestamp_ntz'2025-01-08' AS created_at, string(NULL) AS actor_login"
    )
    daily_df = estimates.estimate_active_actors(
        actors_df.union(null_df).selectExpr("*", "string(NULL) AS repo_name")
    )
    expected = pytest.approx(200_000, rel=0.05)
    assert collect_sorted(daily_df, "day_actors", "day_repos", "week_actors") == [
        (0, 0, 0),
        (expected, 0, expected),
    ]


def test_quantile_estimates_are_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for story in read_records(data_dir, STORIES):
        for measure in ("score", "comment_count"):
            if story[measure] is not None:
                groups[story["story_type"], measure].append(story[measure])
    rows = queries.approx_score_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*group, percentile) for group in groups for percentile in (50, 90, 99)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected_keys)
    for story_type, measure, percentile, count, estimate in rows:
        values = groups[story_type, measure]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= estimate for value in values) >= (percentile - 1) * count
        )


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    assert len({row.name for row in rows}) == len(rows)
    assert {row.name for row in rows} >= {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in rows:
        assert row.considered_events == total
        assert exact_counts[row.name] >= 0.004 * total
        assert abs(row.estimated_events - exact_counts[row.name]) <= 0.001 * total


def test_event_heavy_hitters_are_within_error_bounds(spark, data_dir):
    events = read_records(data_dir, EVENTS)
    rows = queries.approx_heavy_hitters(spark, data_dir).collect()
    for kind, column in (("actor", "actor_login"), ("repo", "repo_name")):
        exact_counts = Counter(
            event[column] for event in events if event[column] is not None
        )
        assert_heavy_hitters([row for row in rows if row.kind == kind], exact_counts)


def test_heavy_hitters_at_threshold_are_found_when_sketch_exceeds_capacity(spark):
    names = ["just in"] * 1000 + ["just out"] * 799 + [""] * 5000
    names += [str(i) for i in range(200_000 - len(names))]
    random.Random(4).shuffle(names)
    logins_df = make_df(
        spark, "login string", [(name,) for name in [*names, *[None] * 3000]]
    )
    assert_heavy_hitters(
        estimates.find_heavy_hitters(logins_df, {"actor": "login"}).collect(),
        Counter(names),
    )


def test_communities_match_brute_force_connected_components(spark, data_dir):
    labels, actor_repos = {}, defaultdict(list)
    for event in read_records(data_dir, EVENTS):
        if event["repo_name"] is not None:
            labels[event["repo_name"]] = event["repo_name"]
            if event["actor_login"] is not None:
                actor_repos[event["actor_login"]].append(event["repo_name"])
    while unconverged := [
        repos
        for repos in actor_repos.values()
        if len({labels[repo] for repo in repos}) > 1
    ]:
        for repos in unconverged:
            labels |= dict.fromkeys(repos, min(labels[repo] for repo in repos))
    sizes = Counter(labels.values())
    expected = sorted(
        (repo, community, sizes[community]) for repo, community in labels.items()
    )
    assert collect_sorted(queries.repo_communities(spark, data_dir)) == expected


def test_repos_are_connected_only_by_shared_actors(spark, either_join):
    edges = [
        ("ann", "😀"),
        ("ann", "\uff5e"),
        ("bo", "ann"),
        (None, "lone"),
        (None, "other"),
        ("", "x"),
        ("", ""),
    ]
    events_df = make_staged_events(
        spark, [{"actor_login": login, "repo_name": name} for login, name in edges]
    )
    assert collect_sorted(network.find_repo_communities(events_df)) == [
        ("", "", 2),
        ("ann", "ann", 1),
        ("lone", "lone", 1),
        ("other", "other", 1),
        ("x", "", 2),
        ("\uff5e", "\uff5e", 2),
        ("😀", "\uff5e", 2),
    ]


def test_influence_matches_brute_force_pagerank(spark, data_dir):
    edges = [
        (event["repo_name"], event["actor_login"])
        for event in read_records(data_dir, EVENTS)
    ]
    assert collect_sorted(
        queries.repo_influence(spark, data_dir)
    ) == brute_force_pagerank(edges, 10)
