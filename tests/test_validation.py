"""Tests for raw record validation, record conversion, and table constraints."""

import json
from datetime import datetime

import pytest

from pollhouse.ingestion import constraints, conversion, queries, validation
from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED
from pollhouse.schemas import EVENT_BATCH, EVENT_RECORDS, EVENTS, STORIES, STORY_RECORDS
from tests.support import (
    LOAD_TIME,
    event,
    make_df,
    read_records,
    collect_sorted,
    make_table_df,
)


def make_sequenced_df(spark, spec, records):
    """Build a DataFrame with ``seq`` numbered from 1 and the rows in reverse order."""
    sequenced_records = [
        {"seq": seq, "batch_id": 1} | record for seq, record in enumerate(records, 1)
    ]
    return make_table_df(spark, spec, reversed(sequenced_records))


@pytest.mark.parametrize("validate", [validation.validate, validation.validate_polls])
def test_event_validation_uses_first_matching_rule(spark, validate):
    records = [event(None), event(""), event(""), event("0", type=" ")]
    records += [event("7", type=None), event("7"), event("7", batch_id=2)]
    validated_df = validate(
        make_sequenced_df(spark, EVENT_RECORDS, records), EVENT_FEED
    )
    assert collect_sorted(validated_df, "seq", "verdict", "reason") == [
        (1, "invalid", "missing_id"),
        (2, "invalid", "missing_id"),
        (3, "invalid", "missing_id"),
        (4, "valid", None),
        (5, "invalid", "missing_type"),
        (6, "duplicate", "repeated_id"),
        (7, "valid", None),
    ]
    reports = collect_sorted(validation.report(validated_df, EVENT_FEED))
    assert reports == [
        ("github_events", 1, 6, 1, 4, 1),
        ("github_events", 2, 1, 1, 0, 0),
    ]
    messages = [
        message
        for _, message in collect_sorted(
            validation.issues(validated_df, EVENT_FEED), "seq", "message"
        )
    ]
    assert messages == ["Missing event id"] * 3 + ["Missing event_type for id=7"]


def test_stories_require_id_and_non_blank_title(spark):
    rows = [
        (None, "a"),
        (0, "a"),
        (1, "\t\u00a0"),
        (1, "a"),
        (2, None),
        (3, "\u200b"),
        (-4, "a"),
    ]
    records_df = make_sequenced_df(
        spark,
        STORY_RECORDS,
        [{"id": story_id, "title": title} for story_id, title in rows],
    )
    validated_df = validation.validate(records_df, STORY_FEED)
    reasons = [reason for _, reason in collect_sorted(validated_df, "seq", "reason")]
    assert reasons == [
        "missing_id",
        "missing_id",
        "empty_title",
        "repeated_id",
        "empty_title",
        None,
        None,
    ]
    assert collect_sorted(
        validation.filter_valid_records(records_df, STORY_FEED), "seq"
    ) == [(6,), (7,)]
    messages = collect_sorted(validation.issues(validated_df, STORY_FEED), "message")
    assert messages == [("Empty title for id=1",), ("Empty title for id=2",)]


def test_events_are_flattened_with_defaults(spark):
    full_event = event(
        "1",
        actor={"id": 1, "login": "ann"},
        repo={"id": 100, "name": "ann/tools"},
        public=False,
        created_at="2024-01-15T10:00:00Z",
        payload='{"commits":[]}',
    )
    records_df = conversion.with_payload_size(
        make_sequenced_df(
            spark, EVENT_RECORDS, [full_event, event("2", created_at="junk")]
        )
    )
    assert collect_sorted(conversion.flatten_event_records(records_df)) == [
        (
            "1",
            "PushEvent",
            1,
            "ann",
            100,
            "ann/tools",
            False,
            datetime(2024, 1, 15, 10),
            14,
        ),
        ("2", "PushEvent", None, None, None, None, True, None, 2),
    ]


def test_stories_are_normalized_with_defaults(spark):
    full_story = {
        "id": 1,
        "type": "ask",
        "title": " a  b\n",
        "url": "",
        "score": "12.7",
        "by_user": "ann",
    }
    full_story |= {"descendants": "3", "unix_time": 1705312800}
    records = [full_story, {"id": 2, "title": "c", "score": "n/a", "unix_time": 0}]
    assert collect_sorted(
        conversion.normalize_story_records(
            make_sequenced_df(spark, STORY_RECORDS, records)
        )
    ) == [
        (1, "a  b", "", 12, "ann", 3, "ask", datetime(2024, 1, 15, 10)),
        (2, "c", None, 0, None, 0, "story", None),
    ]


def test_literal_payload_size_matches_python_repr_length(spark, tiny_dir):
    records = read_records(tiny_dir, EVENT_RECORDS)
    expected = {
        record["seq"]: len(repr(json.loads(record["payload"] or "{}")))
        for record in records
    }
    assert dict(queries.literal_payload_size(spark, tiny_dir).collect()) == expected


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    batch_df = make_df(
        spark,
        "hn_id int, title string, score int, unknown string",
        [(1, "a", None, "x")],
    )
    conformed_df = constraints.conform(batch_df, STORIES, LOAD_TIME)
    assert conformed_df.dtypes == [(field.name, field.type) for field in STORIES.fields]
    assert collect_sorted(conformed_df) == [
        (1, "a", None, None, None, 0, "story", None, LOAD_TIME)
    ]


def test_each_constraint_violation_is_reported_separately(spark, either_join):
    rows = [("old", None), ("old", "x" * 65), (None, "T"), (None, "T"), ("é" * 64, "")]
    batch_df = make_sequenced_df(
        spark,
        EVENT_BATCH,
        [
            {"event_id": event_id, "event_type": event_type}
            for event_id, event_type in rows
        ],
    )
    violations_df = constraints.find_violations(
        batch_df, make_table_df(spark, EVENTS, [{"event_id": "old"}]), EVENTS
    )
    assert collect_sorted(violations_df, "seq", "column_name", "rule") == [
        (1, "event_id", "stored_key"),
        (1, "event_type", "not_null"),
        (2, "event_id", "repeated_key"),
        (2, "event_id", "stored_key"),
        (2, "event_type", "too_long"),
        (3, "event_id", "not_null"),
        (4, "event_id", "not_null"),
    ]
