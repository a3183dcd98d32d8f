"""Tests for models and dashboard metrics, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

from pollhouse.dashboard import events as event_figures
from pollhouse.dashboard import stories as story_figures
from pollhouse.models import intermediate, marts, staging
from pollhouse.schemas import AUDIT_LOG
from tests.support import (
    NOON,
    make_df,
    collect_sorted,
    make_staged_events,
    make_staged_stories,
    make_table_df,
)

MIDNIGHT = datetime(2025, 1, 15)


def test_staging_drops_empty_and_space_only_titles(spark):
    stories = make_staged_stories(
        spark, [{"title": title} for title in ("", "  ", "\t", " a ")]
    )
    assert collect_sorted(stories, "title") == [("\t",), (" a ",)]


def test_null_scores_rank_first_and_ties_leave_a_gap(spark):
    summary = marts.story_summary(
        make_staged_stories(spark, [{"score": score} for score in (None, 500, 500, 49)])
    )
    assert collect_sorted(summary, "score_rank", "comment_rank", "score_tier") == [
        (1, 1, "Normal"),
        (2, 1, "Viral"),
        (2, 1, "Viral"),
        (4, 1, "Normal"),
    ]


def test_domain_averages_round_half_away_from_zero(spark, either_join):
    rows = [("a", 2), ("a", 3), ("a", None), ("b", -2), ("b", -3), (None, None)]
    stories = make_staged_stories(
        spark, [{"url": url, "score": score} for url, score in rows]
    )
    assert collect_sorted(
        intermediate.domain_stats(stories), "domain", "avg_score"
    ) == [("a", 3), ("b", -3), ("self", None)]
    enriched = marts.stories_with_domain_stats(stories)
    metrics = collect_sorted(
        enriched, "domain_story_count", "domain_avg_score", "domain_max_score"
    )
    assert metrics == [(1, None, None)] + [(2, -3, -2)] * 2 + [(3, 3, 3)] * 3


def test_combined_trending_includes_all_tied_stories(spark):
    events = make_staged_events(
        spark, [{"repo_name": f"r{number:02d}"} for number in range(25)]
    )
    leaderboard = marts.repo_leaderboard(events)
    trending = marts.combined_trending(
        leaderboard, make_staged_stories(spark, [{"score": 7}] * 21 + [{"score": 6}])
    )
    assert (
        collect_sorted(trending, "source", "source_rank")
        == [("github", 1)] * 20 + [("hacker_news", 1)] * 21
    )
    assert collect_sorted(trending.filter("source = 'github'"), "name")[-1] == ("r19",)


def test_combined_activity_counts_an_actor_once_per_type(spark):
    rows = [("ann", "PushEvent"), ("ann", "WatchEvent"), (None, "PushEvent")]
    records = [
        {"actor_login": login, "event_type": event_type, "created_at": NOON}
        for login, event_type in rows
    ]
    events = make_staged_events(spark, records)
    stories = make_staged_stories(
        spark, [{"time_posted": NOON + timedelta(days=1)}, {"score": 5}]
    )
    assert collect_sorted(
        marts.combined_activity(marts.github_summary(events), stories)
    ) == [
        (MIDNIGHT, 2, 2, 0, 0, 0),
        (MIDNIGHT + timedelta(days=1), 0, 0, 1, 0, 0),
    ]
    assert collect_sorted(event_figures.daily_activity(events)) == [(MIDNIGHT, 3, 1)]


def test_run_health_sorts_null_start_times_first(spark):
    runs = [
        {"id": 1, "started_at": NOON - timedelta(days=1)},
        {
            "id": 2,
            "started_at": NOON,
            "finished_at": NOON - timedelta(microseconds=1),
            "records_fetched": 80,
        },
        {"id": 3, "records_fetched": 0},
    ]
    audit_log = make_table_df(
        spark,
        AUDIT_LOG,
        [run | {"pipeline": "p", "records_inserted": 23} for run in runs],
    )
    health = marts.run_health(staging.staged_runs(audit_log), k=2)
    metrics = health.select("id", "duration_seconds", "insert_rate_pct").collect()
    assert metrics == [(3, None, None), (2, -0.000001, 28.8)]


def test_null_repo_group_appears_only_in_top_repos_with_actors(spark):
    events = make_staged_events(
        spark,
        [{"repo_name": name, "actor_login": "ann"} for name in (None, None, "a/b")],
    )
    assert event_figures.top_repos_with_actors(events).collect() == [
        (None, 2, 1),
        ("a/b", 1, 1),
    ]
    assert event_figures.top_repos(events).collect() == [("a/b", 1)]


def test_empty_filter_lists_are_ignored_but_min_score_always_applies(spark):
    assert (
        event_figures.select_events(
            make_staged_events(spark, [{"actor_login": None}])
        ).count()
        == 1
    )
    stories = make_staged_stories(spark, [{"score": score} for score in (None, -1, 0)])
    assert collect_sorted(story_figures.select_stories(stories), "score") == [(0,)]
    assert story_figures.select_stories(stories, types=["story"]).count() == 0


def test_day_and_hour_are_parsed_from_timestamp_strings(spark):
    df = make_df(spark, "posted string", [("2025-01-15T23:30:00-02:00",), ("junk",)])
    actual = event_figures.with_day_and_hour(df, "posted", "posted")
    assert collect_sorted(actual, "posted_day", "posted_hour") == [
        (None, None),
        (date(2025, 1, 16), 1),
    ]


def test_histogram_bins_are_half_open_with_integer_bounds(spark):
    def compute_histogram(*scores):
        return collect_sorted(
            story_figures.score_histogram(
                make_staged_stories(spark, [{"score": score} for score in scores])
            )
        )

    assert compute_histogram(5, 5, None) == [(0, 5, 6, 2)]
    assert compute_histogram(0, 29) == [(0, 0, 1, 1), (29, 29, 30, 1)]
    assert compute_histogram(0, 1, 30) == [(0, 0, 2, 2), (15, 30, 32, 1)]


def test_story_filter_selects_domains_without_changing_their_metrics(spark):
    rows = [("a", 100, "story"), ("a", 0, "ask"), ("b", 99, "story"), ("c", 500, "ask")]
    stories = make_staged_stories(
        spark,
        [
            {"url": url, "score": score, "story_type": story_type}
            for url, score, story_type in rows
        ],
    )
    assert collect_sorted(
        story_figures.top_domains_by_score(stories, 100, ["story"])
    ) == [("a", 2, 50, 100)]
