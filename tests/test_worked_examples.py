"""Tests for the four dashboard pages and three insights, using small datasets with hand-computed expected values."""

from datetime import date, timedelta

import pytest

from pollhouse.dashboard import pages
from pollhouse.insights import health, trends
from pollhouse.models.staging import staged_runs
from pollhouse.schemas import AUDIT_LOG, REPOS, STORY_RANKINGS
from pollhouse.sources.story_feed import ranked_ids
from tests.support import (
    NOON,
    ranking,
    collect_sorted,
    make_staged_events,
    make_staged_stories,
    make_table_df,
)

DAY = "2025-01-15"
TYPE_SHARES = {"PushEvent": 0.75, "WatchEvent": 0.25}


@pytest.fixture
def events(spark):
    push = {"actor_login": "ann", "repo_name": "a/b", "created_at": NOON}
    watch = {
        "event_type": "WatchEvent",
        "actor_login": "bob",
        "repo_name": "c/d",
        "created_at": NOON.replace(hour=7),
    }
    return make_staged_events(spark, [push, push, watch, {}])


@pytest.fixture
def stories(spark):
    link_story = {
        "url": "https://a.net/x",
        "score": 30,
        "comment_count": 4,
        "author": "ann",
        "story_type": "story",
    }
    return make_staged_stories(
        spark, [link_story | {"time_posted": NOON}, {"score": 10, "story_type": "ask"}]
    )


@pytest.fixture
def runs(spark):
    rows = [(1, "success", 8, 2, 3), (2, "success", 0, 0, 5), (3, "failed", 2, 0, 10)]
    return make_table_df(
        spark,
        AUDIT_LOG,
        [
            {
                "id": run_id,
                "pipeline": "feed",
                "status": status,
                "records_fetched": fetched,
                "records_inserted": inserted,
            }
            | {
                "started_at": NOON.replace(minute=run_id),
                "finished_at": NOON.replace(minute=run_id, second=seconds),
            }
            for run_id, status, fetched, inserted, seconds in rows
        ],
    )


def figures(page_df):
    values_by_figure = {}
    for figure, label, value in page_df.collect():
        values_by_figure.setdefault(figure, {})[label] = value
    return values_by_figure


def test_home_page(events, stories, runs):
    assert figures(pages.home_page(events, stories, runs)) == {
        "kpi": {"github_events": 4, "hn_stories": 2, "hn_avg_score": 20, "runs": 3},
        "records_fetched": {"0": 2, "1": 0, "2": 8},
        "records_inserted": {"0": 0, "1": 0, "2": 2},
        "type_share": TYPE_SHARES,
    }


def test_events_page(events):
    assert figures(pages.events_page(events)) == {
        "kpi": {
            "total_events": 4,
            "event_types": 2,
            "unique_actors": 2,
            "unique_repos": 2,
        },
        "type": {"PushEvent": 3, "WatchEvent": 1},
        "type_share": TYPE_SHARES,
        "day": {DAY: 3},
        "hour": {"07": 1, "12": 2},
        "day_type": {f"{DAY}|PushEvent": 2, f"{DAY}|WatchEvent": 1},
        "actor": {"ann": 2, "bob": 1},
    }


def test_stories_page(stories):
    assert figures(pages.stories_page(stories)) == {
        "kpi": {
            "stories": 2,
            "avg_score": 20,
            "avg_comments": 4,
            "max_score": 30,
            "unique_authors": 1,
        },
        "day_stories": {DAY: 1},
        "day_avg_score": {DAY: 30},
        "type": {"story": 1, "ask": 1},
        "type_share": {"story": 0.5, "ask": 0.5},
        "domain": {"a.net": 1, "self": 1},
    }


def test_combined_page(events, stories, runs):
    event_kpis = {"github_events": 4, "github_actors": 2, "github_repos": 2}
    assert figures(pages.combined_page(events, stories, runs)) == {
        "kpi": event_kpis | {"hn_stories": 2, "hn_avg_score": 20, "hn_avg_comments": 4},
        "type": {"PushEvent": 3, "WatchEvent": 1},
        "type_share": TYPE_SHARES,
        "domain_share": {"a.net": 0.5, "self": 0.5},
        "runs": {"feed|success": 2, "feed|failed": 1},
    }


def test_ranking_tenure(spark):
    rankings_df = make_table_df(
        spark, STORY_RANKINGS, [ranking(1, [7, 8, 7]), ranking(2, [None] * 11 + [7])]
    )
    first_ts = NOON + timedelta(hours=1)
    second_ts = NOON + timedelta(hours=2)
    tenure_df = trends.ranking_tenure(ranked_ids(rankings_df))
    assert collect_sorted(tenure_df) == [
        (7, 2, 1, 1, 6.5, first_ts, second_ts),
        (8, 1, 1, 2, 2, first_ts, first_ts),
    ]


def test_language_activity(spark, events):
    stale_repo = {"repo_id": 9, "repo_name": "a/b", "language": "C"}
    repos_df = make_table_df(
        spark,
        REPOS,
        [stale_repo, stale_repo | {"repo_id": 1, "language": "Go", "updated_at": NOON}],
    )
    day = date.fromisoformat(DAY)
    assert collect_sorted(trends.language_activity(events, repos_df)) == [
        (day, None, 1, 1, 1),
        (day, "Go", 2, 1, 1),
    ]


def test_run_reliability(runs):
    assert collect_sorted(health.run_reliability(staged_runs(runs))) == [
        ("feed", NOON.date(), 3, 2, 1, 1, 2 / 3, 0.2, 6)
    ]
