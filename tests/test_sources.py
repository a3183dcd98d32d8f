"""Tests for reading saved API responses and relational tables. All responses, valid or malformed, are synthetic."""

from datetime import datetime

import pytest

from pollhouse.schemas import EVENT_PAGES, REPOS, STORIES, STORY_ITEMS, STORY_RANKINGS
from pollhouse.sources.event_feed import poll_events
from pollhouse.sources.relational import Database
from pollhouse.sources.repositories import top_repos_by_stars, repo_details
from pollhouse.sources.story_feed import ranked_ids, top_stories
from tests.support import (
    NOON,
    event,
    make_df,
    item,
    page,
    ranking,
    collect_sorted,
    settings,
    make_table_df,
)


def test_pagination_stops_at_first_missing_empty_or_invalid_page(spark):
    invalid_bodies = [
        None,
        [],
        "null",
        {"id": "x"},
        '[{"id": "x"}',
        '[{"id": "x"}] trailing',
        "<html>",
    ]
    pages = [page(poll_id, 2, body) for poll_id, body in enumerate(invalid_bodies)]
    pages += [
        page(poll_id, number, [event(f"on {number}")])
        for poll_id in range(len(invalid_bodies) + 1)
        for number in (1, 3)
    ]
    pages += [page(99, 2, [event("no first page")])]
    actual = collect_sorted(
        poll_events(make_table_df(spark, EVENT_PAGES, pages)), "poll_id", "id"
    )
    assert actual == [(poll_id, "on 1") for poll_id in range(len(invalid_bodies) + 1)]


@pytest.mark.parametrize("max_pages", [1, 3, 4])
def test_poll_events_respects_max_pages(spark, max_pages):
    pages = make_table_df(
        spark,
        EVENT_PAGES,
        [page(1, number, [event(number)]) for number in range(6)] * 2,
    )
    assert collect_sorted(poll_events(pages, max_pages), "page") == [
        (number,) for number in range(1, max_pages + 1)
    ]


def test_deduplication_keeps_first_event_per_id_even_if_invalid(spark):
    first_page_events = [
        event(None),
        event(""),
        {},
        7,
        None,
        event(5, type=None),
        event("5"),
    ]
    pages = make_table_df(
        spark,
        EVENT_PAGES,
        [page(1, 2, [event("5"), event("0")]), page(1, 1, first_page_events)],
    )
    actual = collect_sorted(poll_events(pages), "id", "page", "position", "type")
    assert actual == [("0", 2, 2, "PushEvent"), ("5", 1, 6, None)]


def test_field_type_mismatch_does_not_drop_event_or_page(spark):
    pages = make_table_df(
        spark,
        EVENT_PAGES,
        [page(1, 1, [event("1", actor="ann"), event("2", actor={"login": "bo"})])],
    )
    assert collect_sorted(poll_events(pages), "id", "actor.login") == [
        ("1", None),
        ("2", "bo"),
    ]


def test_payloads_are_minified_and_preserve_key_order(spark):
    pages = make_table_df(
        spark,
        EVENT_PAGES,
        [page(1, 1, [event("1", payload={"z": "é😀", "a": [1, None]}), event("2")])],
    )
    assert collect_sorted(poll_events(pages), "payload") == [
        (None,),
        ('{"z":"é😀","a":[1,null]}',),
    ]
    assert collect_sorted(poll_events(pages, keep_payload=False), "payload_size") == [
        (2,),
        (23,),
    ]


def test_rankings_are_truncated_at_limit_and_invalid_elements_leave_position_gaps(
    spark,
):
    bodies = [list(range(1, 201)), [None, "2", 3.0, 9, 9], None, "[1, 2", {"error": 1}]
    rankings = [ranking(poll_id, body) for poll_id, body in enumerate(bodies)]
    ranked = ranked_ids(make_table_df(spark, STORY_RANKINGS, rankings * 2), 50)
    expected = [(0, position, position) for position in range(1, 51)] + [
        (1, 4, 9),
        (1, 5, 9),
    ]
    assert collect_sorted(ranked, "poll_id", "position", "item_id") == expected


def test_story_candidates_are_capped_at_twice_the_limit(spark):
    rankings = [ranking(1, [1, 2, 3, 4, 5]), ranking(2, [3, 1, 3, 5])]
    items = [
        item(1, 1, type="job"),
        item(1, 3),
        item(1, 4, title=""),
        item(1, 5),
        item(2, 3, title=" "),
        item(2, 5),
    ]
    stories = top_stories(
        make_table_df(spark, STORY_RANKINGS, rankings),
        make_table_df(spark, STORY_ITEMS, items * 2),
        limit=2,
    )
    assert collect_sorted(stories, "poll_id", "position", "id") == [
        (1, 3, 3),
        (2, 1, 3),
        (2, 3, 3),
    ]


def test_reused_repo_name_resolves_to_latest_repository(spark):
    repos = [
        {"repo_id": 9, "repo_name": "a/b", "updated_at": None, "language": "Go"},
        {"repo_id": 1, "repo_name": "a/b", "updated_at": NOON, "language": "C"},
        {"repo_id": 2, "repo_name": "a/b", "updated_at": NOON},
    ]
    names = make_df(spark, "repo_name string", [("a/b",), ("a/b",), ("A/b",), (None,)])
    details = repo_details(names, make_table_df(spark, REPOS, repos))
    assert collect_sorted(details, "repo_name", "repo_id", "language") == [
        ("A/b", None, None),
        ("a/b", 2, None),
    ]


def test_top_repos_require_more_than_100_stars(spark):
    rows = [
        (100, "Python"),
        (101, "PYTHON"),
        (101, "python "),
        (500, None),
        (None, "python"),
    ]
    records = [
        {"repo_id": repo_id, "stars": stars, "language": language}
        for repo_id, (stars, language) in enumerate(rows)
    ]
    repos = make_table_df(spark, REPOS, records)
    assert [row.repo_id for row in top_repos_by_stars(repos).collect()] == [3, 1, 2]
    assert collect_sorted(top_repos_by_stars(repos, "Python"), "repo_id") == [(1,)]


def test_jdbc_write_overwrites_table_and_round_trips_losslessly(spark, tmp_path):
    stories = [
        {
            "hn_id": -5,
            "title": "",
            "url": None,
            "time_posted": datetime(2025, 3, 9, 2, 30, 0, 123456),
        },
        {"hn_id": 2**62, "title": " é😀 " * 20_000, "url": "", "score": -(2**31)},
    ]
    df = make_table_df(spark, STORIES, stories)
    database = Database.embedded(spark, tmp_path)
    for source_df in (df, df, df.limit(0)):
        database.write(source_df, "stories")
        assert collect_sorted(
            database.read("stories", split_by="hn_id")
        ) == collect_sorted(source_df)
    assert database.read("stories").dtypes == df.dtypes


def test_database_is_configured_from_spark_conf(spark):
    assert Database.configured(spark) is None
    # The URL and password are dummy values.
    with settings(
        spark,
        {
            "spark.pollhouse.jdbc.url": "jdbc:example://db",
            "spark.pollhouse.jdbc.password": "made-up",
        },
    ):
        database = Database.configured(spark)
    assert (database.url, database.options) == (
        "jdbc:example://db",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
