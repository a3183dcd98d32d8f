"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pollhouse import cli
from pollhouse.ingestion.audit import read_poll_audit
from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED
from pollhouse.ingestion.polls import LoadOptions
from pollhouse.portable_sql import expand_references, portable_sql
from pollhouse.schemas import (
    AUDIT_LOG,
    EVENT_PAGES,
    EVENT_RECORDS,
    EVENTS,
    STORIES,
    STORY_ITEMS,
    STORY_RANKINGS,
)
from pollhouse.sources.tables import stream_table
from pollhouse.storage.warehouse import Warehouse
from pollhouse.streaming import loads, summaries
from pollhouse.streaming.runner import STATE_STORE_DEFAULTS
from tests.support import (
    LOAD_TIME,
    assert_matches_sql,
    event,
    expire_folders,
    page,
    read_records,
    collect_sorted,
    make_table_df,
    unwritable,
    write_table,
)

OPTIONS = LoadOptions(load_time=LOAD_TIME)
AUDIT_COLUMNS = (
    "poll_id, records_fetched, records_inserted, records_skipped, status, error_message"
)


def split_into_thirds(records, column):
    """Split records into three groups by ascending ``column``, keeping equal values in the same group."""
    values = sorted({record[column] for record in records})
    group_by_value = {
        value: 3 * index // len(values) for index, value in enumerate(values)
    }
    return [
        [record for record in records if group_by_value[record[column]] == group]
        for group in range(3)
    ]


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (commits_dir,) = Path(warehouse.root).glob("progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_replay(warehouse, start_stream, write_batch, batches):
    """Process the first batch, then restart the stream to replay it and process the rest as one micro-batch each."""
    write_batch(batches[0])
    start_stream().drained()
    delete_last_commit(warehouse)
    for batch in batches[1:]:
        write_batch(batch)
    stream = start_stream()
    result_df = stream.drained()
    assert [progress.batchId for progress in stream.query.recentProgress] == list(
        range(len(batches))
    )
    return result_df


def assert_audit_matches_batch(warehouse, data_dir, pipeline):
    statement = expand_references(
        f"SELECT {AUDIT_COLUMNS} FROM $ingest_all WHERE pipeline = '{pipeline}'"
    )
    assert_matches_sql(
        read_poll_audit(warehouse).select(*AUDIT_COLUMNS.split(", ")),
        data_dir,
        statement,
    )


def test_streamed_event_polls_match_batch(spark, odd_dir, landing):
    warehouse = Warehouse.copy_of(spark, odd_dir, EVENTS)
    start_stream = partial(
        loads.stream_polls, warehouse, EVENT_FEED, landing, OPTIONS, files_per_batch=1
    )
    batches = split_into_thirds(read_records(odd_dir, EVENT_PAGES), "poll_id")
    result_df = run_with_replay(
        warehouse, start_stream, partial(write_table, landing, EVENT_PAGES), batches
    )
    assert_matches_sql(result_df, odd_dir, portable_sql("ingest_events"))
    assert_audit_matches_batch(warehouse, odd_dir, "github_events")


def test_streamed_story_polls_match_batch(spark, odd_dir, landing):
    items = read_records(odd_dir, STORY_ITEMS)

    def write_batch(rankings):
        poll_ids = {ranking["poll_id"] for ranking in rankings}
        write_table(
            landing,
            STORY_ITEMS,
            [item for item in items if item["poll_id"] in poll_ids],
        )
        write_table(landing, STORY_RANKINGS, rankings)

    warehouse = Warehouse.copy_of(spark, odd_dir, STORIES)
    start_stream = partial(
        loads.stream_polls, warehouse, STORY_FEED, landing, OPTIONS, files_per_batch=1
    )
    result_df = run_with_replay(
        warehouse,
        start_stream,
        write_batch,
        split_into_thirds(read_records(odd_dir, STORY_RANKINGS), "poll_id"),
    )
    assert_matches_sql(result_df, odd_dir, portable_sql("ingest_stories"))
    assert_audit_matches_batch(warehouse, odd_dir, "hn_stories")


@pytest.mark.parametrize(
    ("job", "spec", "arrival_order", "statement"),
    [
        (summaries.stream_summary, EVENTS, "event_id", "mart_github_summary"),
        (summaries.stream_leaderboard, EVENTS, "event_id", "mart_repo_leaderboard"),
        (summaries.stream_timeline, EVENT_RECORDS, "seq", "stream_hourly_timeline"),
    ],
    ids=["summary", "leaderboard", "timeline"],
)
def test_streaming_summaries_match_batch(
    spark, warehouse, odd_dir, landing, job, spec, arrival_order, statement
):
    start_stream = partial(
        job, warehouse, stream_table(spark, landing, spec, files_per_batch=1)
    )
    batches = split_into_thirds(read_records(odd_dir, spec), arrival_order)
    result_df = run_with_replay(
        warehouse, start_stream, partial(write_table, landing, spec), batches
    )
    assert_matches_sql(result_df, odd_dir, portable_sql(statement))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_leaderboard_counts_full_event_history_of_new_top_repo(spark, landing):
    def make_events(*repo_names):
        return [
            {"event_id": "any", "event_type": "PushEvent", "repo_name": name}
            for name in repo_names
        ]

    def run_leaderboard():
        stream = summaries.stream_leaderboard(
            warehouse, warehouse.stream(EVENTS, "leaderboard"), k=1
        )
        return collect_sorted(stream.drained(), "repo_name", "total_events")

    write_table(landing, EVENTS, make_events("early", "early", "late"))
    warehouse = Warehouse.copy_of(spark, landing, EVENTS)
    table = warehouse.table(EVENTS)
    assert run_leaderboard() == [("early", 2)]
    table.append(make_table_df(spark, EVENTS, make_events("late", "late")))
    table.compact()
    assert run_leaderboard() == [("late", 3)]


def test_new_streaming_summary_includes_compacted_and_expired_history(
    spark, warehouse, monkeypatch
):
    def append_events(*repo_names):
        events = [
            {"event_id": "any", "event_type": "PushEvent", "repo_name": name}
            for name in repo_names
        ]
        warehouse.table(EVENTS).append(make_table_df(spark, EVENTS, events))

    monkeypatch.setattr("pollhouse.storage.table._SHELF_SIZE", 3)
    append_events("old", "old", "new")
    warehouse.table(EVENTS).compact()
    expire_folders(warehouse.superseded())
    append_events("old")
    warehouse.table(EVENTS).compact()
    append_events("new")
    stream = summaries.stream_leaderboard(
        warehouse, warehouse.stream(EVENTS, "leaderboard")
    )
    assert collect_sorted(stream.drained(), "repo_name", "total_events") == [
        ("new", 2),
        ("old", 3),
    ]


def test_stream_fails_on_audit_write_error_and_recovers_on_restart(
    spark, warehouse, landing
):
    write_table(landing, EVENT_PAGES, [page(1, 1, [event("a")])])
    start_stream = partial(loads.stream_polls, warehouse, EVENT_FEED, landing)
    with unwritable(warehouse.table(AUDIT_LOG).path), pytest.raises(
        StreamingQueryException, match="audit rows"
    ):
        start_stream().drained()
    assert collect_sorted(start_stream().drained(), "event_id") == [("a",)]
    assert collect_sorted(
        read_poll_audit(warehouse), "poll_id", "records_inserted"
    ) == [(1, 1)]


def test_cli_stream_loads_polls_split_across_files(spark, warehouse, landing):
    for page_number in (1, 3, 2):
        write_table(landing, EVENT_PAGES, [page(1, page_number, [event(page_number)])])
    assert (
        cli.main(
            [
                "stream",
                warehouse.root,
                "events",
                "--landing",
                landing,
                "--files-per-batch",
                "1",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted(warehouse.read(EVENTS), "event_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert read_poll_audit(warehouse).count() == 1


def test_stream_with_trigger_interval_processes_files_added_after_start(
    spark, warehouse, landing
):
    records_df = stream_table(spark, landing, EVENT_RECORDS)
    stream = summaries.stream_timeline(
        warehouse, records_df, interval="100 milliseconds"
    )
    try:
        write_table(
            landing,
            EVENT_RECORDS,
            [event("a", seq=1, created_at="2025-01-15T12:30:00Z")],
        )
        stream.query.processAllAvailable()
        assert collect_sorted(stream.read(), "events") == [(1,)]
        assert stream.query.isActive
    finally:
        stream.query.stop()
