"""Tests for loading flat batches and polls: stored rows, audit counts, failure recovery and idempotency."""

from dataclasses import astuple
from datetime import timedelta

import pytest

from pollhouse.functions.times import utc_now
from pollhouse.ingestion import audit
from pollhouse.ingestion.batches import load_batch, load_batch_audited
from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED
from pollhouse.ingestion.polls import load_event_polls, load_story_polls
from pollhouse.schemas import (
    AUDIT_LOG,
    EVENT_BATCH,
    EVENT_PAGES,
    EVENTS,
    STORIES,
    STORY_BATCH,
    STORY_ITEMS,
    STORY_RANKINGS,
    VALIDATION_ISSUES,
    VALIDATION_REPORTS,
)
from tests.support import (
    LOAD_TIME,
    event,
    item,
    page,
    ranking,
    collect_sorted,
    make_table_df,
    unwritable,
)

LATER = LOAD_TIME + timedelta(days=1)
COUNTS = ("records_fetched", "records_inserted", "records_skipped", "status")

EVENT_POLLS = [
    page(1, 1, [event("a", type="first"), event("b", type=None)]),
    page(2, 1, [event("c", type="lost"), event("a", actor={"login": "x" * 256})]),
    page(3, 1, None),
    page(
        4,
        1,
        [
            event("a", type="second"),
            event("b", type="mended"),
            event("c", type="again"),
        ],
    ),
]
STORED_EVENTS = [("a", "first"), ("b", "mended"), ("c", "again")]
EVENT_AUDIT = [
    (1, 2, 1, 0, "success"),
    (2, 0, 0, 0, "failed"),
    (3, 0, 0, 0, "success"),
    (4, 3, 2, 1, "success"),
]


def event_batch(spark, *rows):
    records = [
        {"seq": seq, "event_id": event_id, "event_type": event_type}
        for seq, (event_id, event_type) in enumerate(rows)
    ]
    return make_table_df(spark, EVENT_BATCH, reversed(records))


def story_batch(spark, *rows):
    records = [
        dict(zip(("hn_id", "title", "url", "score"), row), seq=seq)
        for seq, row in enumerate(rows)
    ]
    return make_table_df(spark, STORY_BATCH, reversed(records))


def test_event_load_deduplicates_and_preserves_existing_rows(spark, warehouse):
    def load(*rows):
        return astuple(load_batch(warehouse, EVENT_FEED, event_batch(spark, *rows)))[1:]

    assert load(("1", None), ("1", "a"), ("1", "b"), ("2", "c")) == (4, 1, 2, 1, 0)
    assert load(("2", "changed"), ("3", "d")) == (2, 0, 1, 1, 0)
    assert load() == (0, 0, 0, 0, 0)
    assert collect_sorted(warehouse.read(EVENTS), "event_id", "event_type") == [
        ("1", "a"),
        ("2", "c"),
        ("3", "d"),
    ]


def test_story_upsert_preserves_text_and_updates_metrics(spark, warehouse):
    load_batch(
        warehouse,
        STORY_FEED,
        story_batch(spark, (1, "A", None, 5), (2, "untouched", None, 1)),
        LOAD_TIME,
    )
    batch = story_batch(
        spark,
        (1, "B", "link", 2),
        (3, "C", None, 7),
        (3, "D", "link", None),
        (3, None, None, 99),
    )
    assert astuple(load_batch(warehouse, STORY_FEED, batch, LATER))[1:] == (
        4,
        1,
        1,
        2,
        2,
    )
    assert collect_sorted(
        warehouse.read(STORIES), "hn_id", "title", "url", "score", "ingested_at"
    ) == [
        (1, "A", None, 2, LATER),
        (2, "untouched", None, 1, LOAD_TIME),
        (3, "C", None, None, LATER),
    ]


def test_failed_and_successful_loads_are_audited_with_wall_clock_times(
    spark, warehouse
):
    start_time = utc_now()
    with unwritable(warehouse.table(EVENTS).path), pytest.raises(
        Exception, match=EVENTS.name
    ):
        load_batch_audited(warehouse, EVENT_FEED, event_batch(spark, ("1", "a")))
    load_batch_audited(
        warehouse, EVENT_FEED, event_batch(spark, ("1", "a"), ("1", "b"))
    )

    failed, succeeded = warehouse.read(AUDIT_LOG).orderBy("started_at").collect()
    assert [failed[name] for name in COUNTS] == [0, 0, 0, "failed"]
    assert [succeeded[name] for name in COUNTS] == [2, 1, 1, "success"]
    assert failed.error_message and succeeded.error_message is None
    assert failed.id != succeeded.id
    assert (
        start_time
        <= failed.started_at
        < failed.finished_at
        < succeeded.started_at
        < succeeded.finished_at
        <= utc_now()
    )


def test_audit_write_failure_does_not_fail_load(spark, warehouse):
    with unwritable(warehouse.table(AUDIT_LOG).path):
        assert (
            load_batch_audited(
                warehouse, EVENT_FEED, event_batch(spark, ("1", "a"))
            ).inserted
            == 1
        )


def test_event_poll_loads_are_atomic_and_idempotent(spark, warehouse):
    for load_time in (LOAD_TIME, LATER):
        result = load_event_polls(
            warehouse,
            make_table_df(spark, EVENT_PAGES, EVENT_POLLS),
            load_time=load_time,
        )
        assert (result.records, result.failed_polls, result.audited) == (7, 1, True)
        stored = collect_sorted(
            warehouse.read(EVENTS), "event_id", "event_type", "ingested_at"
        )
        assert stored == [(*row, LOAD_TIME) for row in STORED_EVENTS]
        assert (
            collect_sorted(audit.read_poll_audit(warehouse), "poll_id", *COUNTS)
            == EVENT_AUDIT
        )
        assert collect_sorted(
            warehouse.read(VALIDATION_ISSUES), "batch_id", "message"
        ) == [(1, "Missing event_type for id=b")]
        reports = collect_sorted(
            warehouse.read(VALIDATION_REPORTS), "batch_id", "total", "invalid"
        )
        assert reports == [(1, 2, 1), (2, 2, 0), (3, 0, 0), (4, 3, 0)]
    assert (
        "actor_login"
        in audit.read_poll_audit(warehouse)
        .filter("status = 'failed'")
        .first()
        .error_message
    )


def test_backfilled_audit_rows_have_original_counts(spark, warehouse):
    pages = make_table_df(spark, EVENT_PAGES, EVENT_POLLS)
    with unwritable(warehouse.table(AUDIT_LOG).path):
        assert not load_event_polls(warehouse, pages).audited
    assert load_event_polls(warehouse, pages).audited
    assert (
        collect_sorted(warehouse.read(EVENTS), "event_id", "event_type")
        == STORED_EVENTS
    )
    assert (
        collect_sorted(audit.read_poll_audit(warehouse), "poll_id", *COUNTS)
        == EVENT_AUDIT
    )


def test_late_arriving_page_is_loaded_by_next_run(spark, warehouse):
    pages = [page(1, 1, [event("a")]), page(1, 3, [event("c")])]
    load_event_polls(warehouse, make_table_df(spark, EVENT_PAGES, pages))
    load_event_polls(
        warehouse, make_table_df(spark, EVENT_PAGES, [*pages, page(1, 2, [event("b")])])
    )
    assert collect_sorted(warehouse.read(EVENTS), "event_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted(audit.read_poll_audit(warehouse), *COUNTS) == [
        (3, 3, 0, "success")
    ]


def test_story_polls_apply_in_order_and_replay_does_not_overwrite_newer_data(
    spark, warehouse
):
    rankings = [ranking(1, [1, 1, 2]), ranking(2, [1, 3]), ranking(3, [1, 2])]
    items = [
        item(1, 1, title=" first ", score=9),
        item(1, 2, title=" "),
        item(2, 1, score=50),
        item(2, 3, by="x" * 256),
        item(3, 1, title="edited", url="link", score="4.5"),
        item(3, 2, title="mended"),
    ]

    def load(polls, load_time):
        source_dfs = make_table_df(spark, STORY_RANKINGS, polls), make_table_df(
            spark, STORY_ITEMS, items
        )
        load_story_polls(warehouse, *source_dfs, load_time=load_time)
        return collect_sorted(
            warehouse.read(STORIES), "hn_id", "title", "url", "score", "ingested_at"
        )

    expected = [(1, "first", None, 4, LOAD_TIME), (2, "mended", None, 0, LOAD_TIME)]
    assert load(rankings, LOAD_TIME) == expected
    assert load(rankings[:1], LATER) == expected
    audit_rows = collect_sorted(audit.read_poll_audit(warehouse), "poll_id", *COUNTS)
    assert audit_rows == [
        (1, 3, 1, 0, "success"),
        (2, 0, 0, 0, "failed"),
        (3, 2, 1, 1, "success"),
    ]
