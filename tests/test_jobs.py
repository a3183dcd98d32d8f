"""End-to-end tests for the jobs and CLI, covering failure isolation and reporting."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from pollhouse import cli
from pollhouse.ingestion.audit import read_poll_audit
from pollhouse.models.catalog import MODELS, compute_model, mart_table, rebuild_mart
from pollhouse.plans import incremental
from pollhouse.plans.data_tests import check_warehouse
from pollhouse.plans.ingest import ingest_feeds
from pollhouse.plans.refresh import refresh
from pollhouse.plans.serving import run_sql, serve_model
from pollhouse.plans.transform import publish_models
from pollhouse.schemas import (
    AUDIT_LOG,
    DATA_TEST_RESULTS,
    EVENT_PAGES,
    EVENTS,
    STORIES,
    STORY_ITEMS,
    STORY_RANKINGS,
    VALIDATION_REPORTS,
)
from pollhouse.sources.relational import Database
from pollhouse.storage.warehouse import Warehouse
from tests.support import (
    LOAD_TIME,
    NOON,
    event,
    item,
    page,
    ranking,
    collect_sorted,
    settings,
    make_table_df,
    write_table,
)

LEADERBOARD = "mart_repo_leaderboard"


def store_events(warehouse, *events):
    defaults = {
        "event_type": "PushEvent",
        "actor_login": "ann",
        "repo_name": "a/b",
        "created_at": NOON,
    }
    warehouse.table(EVENTS).append(
        make_table_df(warehouse.spark, EVENTS, [defaults | fields for fields in events])
    )


def land_event_poll(landing):
    write_table(
        landing,
        EVENT_PAGES,
        [page(1, 1, [event("1", actor={"login": "ann"}, created_at="2025-01-15")])],
    )


def land_story_poll(landing):
    write_table(landing, STORY_RANKINGS, [ranking(1, [5])])
    write_table(landing, STORY_ITEMS, [item(1, 5, score=3)])


def test_failed_feed_does_not_block_other_feed(warehouse, landing):
    land_story_poll(landing)
    result = ingest_feeds(warehouse, landing)
    assert list(result.failures) == ["github_events"]
    assert collect_sorted(warehouse.read(STORIES), "hn_id") == [(5,)]
    audit_rows = collect_sorted(warehouse.read(AUDIT_LOG), "pipeline", "status")
    assert audit_rows == [("github_events", "failed"), ("hn_stories", "success")]


def test_incremental_ingest_loads_only_polls_with_new_or_late_data(warehouse, landing):
    def ingest(*pages, **options):
        write_table(landing, EVENT_PAGES, pages)
        result = ingest_feeds(warehouse, landing, **options).require_success()
        totals = collect_sorted(
            result.report, "pipeline", "polls", "total", "inserted", "skipped"
        )[0][1:]
        return totals, collect_sorted(result.issues, "batch_id")

    land_story_poll(landing)
    assert ingest(
        page(2, 1, [event("b")]), page(3, 1, [event("c"), event("x", type="")])
    ) == ((2, 3, 2, 0), [(3,)])
    assert ingest(
        page(1, 1, [event("late poll")]), page(2, 2, [event("late page")])
    ) == ((2, 3, 2, 1), [])
    assert ingest() == ((0, 0, 0, 0), [])
    assert ingest(rescan=True) == ((3, 5, 0, 4), [(3,)])
    assert collect_sorted(warehouse.read(EVENTS), "event_id") == [
        ("b",),
        ("c",),
        ("late page",),
        ("late poll",),
    ]
    audit_df = read_poll_audit(warehouse).filter("pipeline = 'github_events'")
    assert collect_sorted(
        audit_df, "poll_id", "records_fetched", "records_inserted"
    ) == [(1, 1, 1), (2, 2, 2), (3, 2, 1)]
    assert collect_sorted(warehouse.read(VALIDATION_REPORTS), "batch_id", "total") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_failed_audit_write_is_reported_without_failing_the_run(
    warehouse, landing, monkeypatch
):
    land_event_poll(landing)
    land_story_poll(landing)
    monkeypatch.setattr(warehouse.table(AUDIT_LOG), "upsert", None)
    result = ingest_feeds(warehouse, landing)
    assert result.succeeded and "audit rows" in str(result)
    assert collect_sorted(result.report, "inserted", "audited") == [(1, False)] * 2


def test_pages_are_served_from_warehouse_with_and_without_marts(
    spark, warehouse, landing, tmp_path
):
    def query_page(*args):
        output_path = str(tmp_path / f"page-{len(list(tmp_path.iterdir()))}")
        assert (
            cli.main(["page", warehouse.root, *args, "--output", output_path], spark)
            == 0
        )
        predicate = "figure IN ('match', 'actor_choice') OR label IN ('total_events', 'stories', 'avg_score')"
        return collect_sorted(spark.read.parquet(output_path).filter(predicate))

    rows = [
        ("1", "ann", "PushEvent"),
        ("2", "bob", "PushEvent"),
        ("3", "cy", "WatchEvent"),
    ]
    events = [
        event(event_id, type=event_type, actor={"login": login})
        for event_id, login, event_type in rows
    ]
    write_table(landing, EVENT_PAGES, [page(1, 1, events)])
    write_table(landing, STORY_RANKINGS, [ranking(1, [5, 6, 7])])
    write_table(
        landing,
        STORY_ITEMS,
        [item(1, 5, score=3), item(1, 6, score=20), item(1, 7, score=40)],
    )
    for command in ("ingest", "refresh"):
        assert cli.main([command, warehouse.root, landing], spark) == 0
        stories = query_page("stories", "--min-score", "10", "--search", "STORY [56]")
        assert stories == [
            ("kpi", "avg_score", 30),
            ("kpi", "stories", 2),
            ("match", "6", 1),
        ]
    assert query_page(
        "events", "--event-type", "PushEvent", "--actor", "bob", "--search", "^b"
    ) == [
        ("actor_choice", "ann", 1),
        ("actor_choice", "bob", 1),
        ("kpi", "total_events", 1),
        ("match", "2", 1),
    ]


def test_refresh_continues_after_failed_stage(warehouse, landing):
    land_event_poll(landing)
    results = refresh(warehouse, landing)
    stages = [(result.job, result.succeeded) for result in results]
    assert stages == [("ingest", False), ("transform", True), ("test", True)]
    assert collect_sorted(serve_model(warehouse, "mart_combined_activity").rows) == [
        (datetime(2025, 1, 15), 1, 1, 0, 0, 0)
    ]
    assert warehouse.read(DATA_TEST_RESULTS).filter("passed").count() == 24


def test_failed_rebuild_keeps_previous_version_and_does_not_block_unrelated_marts(
    spark, warehouse, monkeypatch
):
    store_events(warehouse, {"event_id": "1"})
    assert publish_models(warehouse).succeeded
    assert all(spark.catalog.tableExists(name) for name in MODELS)

    store_events(warehouse, {"event_id": "2"})
    failing_model = replace(
        MODELS[LEADERBOARD],
        build=lambda df: df.selectExpr("string(raise_error('stop')) AS x"),
    )
    monkeypatch.setitem(MODELS, LEADERBOARD, failing_model)
    result = publish_models(warehouse)
    assert set(result.failures) == {LEADERBOARD, "mart_combined_trending"}
    assert collect_sorted(
        mart_table(warehouse, LEADERBOARD).read(), "total_events"
    ) == [(1,)]
    assert collect_sorted(
        spark.sql("SELECT total_events FROM mart_github_summary")
    ) == [(2,)]
    with pytest.raises(RuntimeError, match=LEADERBOARD):
        result.require_success()


def test_data_tests_count_failures_and_report_missing_tables(warehouse):
    store_events(
        warehouse, *({"event_id": event_id} for event_id in ("1", "1", "1", None, None))
    )
    store_events(warehouse, {"event_id": "2", "event_type": None})
    result = check_warehouse(warehouse)
    event_checks_df = result.report.filter(f"table_name = '{EVENTS.name}'")
    assert collect_sorted(event_checks_df, "column_name", "check_name", "failures") == [
        ("event_id", "not_null", 2),
        ("event_id", "unique", 1),
        ("event_type", "not_null", 1),
    ]
    assert len(result.failures) == 24
    assert result.failures["unique mart_run_health.id"] == "no such table"


def test_unreadable_table_fails_only_its_own_data_tests(warehouse):
    warehouse.create_tables()
    (folder,) = Path(warehouse.table(STORIES).path).iterdir()
    # Simulate a corrupt Parquet file.
    (folder / "damaged.parquet").write_text("not Parquet")
    result = check_warehouse(warehouse)
    assert set(collect_sorted(result.report.filter("passed"), "table_name")) == {
        (EVENTS.name,),
        (AUDIT_LOG.name,),
    }
    assert "damaged.parquet" in result.failures["unique hn_stories_raw.hn_id"]


def test_serving_falls_back_to_raw_when_mart_is_missing_or_empty(warehouse):
    def query_leaderboard():
        df, source = serve_model(warehouse, LEADERBOARD)
        return source, collect_sorted(df, "total_events")

    assert query_leaderboard() == ("raw", [])
    rebuild_mart(warehouse, LEADERBOARD)
    store_events(warehouse, {"event_id": "1"})
    assert query_leaderboard() == ("raw", [(1,)])
    rebuild_mart(warehouse, LEADERBOARD)
    store_events(warehouse, {"event_id": "2"})
    files_before = sorted(Path(warehouse.root).rglob("*"))
    assert query_leaderboard() == ("mart", [(1,)])
    assert sorted(Path(warehouse.root).rglob("*")) == files_before


def test_sql_parameters_are_bound_as_literals(warehouse):
    # Synthetic login that mimics a SQL injection attempt.
    login = "x' OR '1' = '1"
    store_events(warehouse, {"event_id": "1"}, {"event_id": "2", "actor_login": login})
    query = "SELECT event_id FROM STG_GITHUB_EVENTS WHERE actor_login = :who AND created_at = :at"
    assert collect_sorted(run_sql(warehouse, query, {"who": login, "at": NOON})) == [
        ("2",)
    ]
    with pytest.raises(AnalysisException):
        run_sql(warehouse, "SELECT no_such_column FROM github_events_raw")


def test_incremental_summary_upserts_only_affected_dates(spark, warehouse):
    next_day = NOON + timedelta(days=1)
    store_events(
        warehouse, {"event_id": "1"}, {"event_id": "2", "created_at": next_day}
    )
    assert incremental.update_summary(warehouse, LOAD_TIME).count() == 2

    late_event = {"event_id": "3", "ingested_at": LOAD_TIME}
    null_actor_event = {
        "event_id": "4",
        "ingested_at": LOAD_TIME,
        "created_at": next_day,
        "actor_login": None,
    }
    store_events(warehouse, late_event, null_actor_event)
    for _ in range(2):
        summary_df = incremental.update_summary(warehouse, LOAD_TIME)
        assert collect_sorted(summary_df.drop("refreshed")) == collect_sorted(
            compute_model(warehouse, incremental.SUMMARY)
        )
        assert collect_sorted(
            summary_df, "total_events", "unique_actors", "refreshed"
        ) == [(1, 1, False), (2, 1, True)]
    upserted_df = spark.read.parquet(
        f"{mart_table(warehouse, incremental.SUMMARY).path}/*-upsert-*/bucket=*"
    )
    assert set(collect_sorted(upserted_df, "event_date")) == {(datetime(2025, 1, 15),)}


def test_cli_runs_jobs_and_exits_nonzero_on_failure(
    spark, warehouse, landing, tmp_path, capsys
):
    def run_cli(command, *args):
        return cli.main([command, warehouse.root, *args], spark)

    land_event_poll(landing)
    assert run_cli("init") == 0
    assert run_cli("test") == 1
    land_story_poll(landing)
    assert run_cli("refresh", landing) == 0
    assert run_cli("stream", "summary") == 0
    assert collect_sorted(
        warehouse.mart("live_github_summary").read(), "total_events"
    ) == [(1,)]

    output_path = str(tmp_path / "answer")
    query = "SELECT title FROM mart_hn_summary WHERE score >= :low"
    assert run_cli("sql", query, "--param", "low=3", "--output", output_path) == 0
    assert collect_sorted(spark.read.parquet(output_path)) == [("story 5",)]
    assert cli.main(["query", "resolve_top_stories", landing], spark) == 0
    assert "story 5" in capsys.readouterr().out


def test_jdbc_export_and_import_copy_tables_between_warehouses(
    spark, warehouse, landing, tmp_path
):
    write_table(
        landing,
        EVENTS,
        [
            {
                "event_id": "1",
                "event_type": "PushEvent",
                "repo_id": 4,
                "created_at": NOON,
            }
        ],
    )
    with settings(
        spark, {"spark.pollhouse.jdbc.url": Database.embedded(spark, tmp_path).url}
    ):
        assert (
            cli.main(["init", str(tmp_path / "source"), "--adopt", landing], spark) == 0
        )
        assert cli.main(["export", str(tmp_path / "source"), EVENTS.name], spark) == 0
        for _ in range(2):
            assert (
                cli.main(
                    ["import", warehouse.root, EVENTS.name, "--split-by", "repo_id"],
                    spark,
                )
                == 0
            )
    assert collect_sorted(warehouse.read(EVENTS)) == collect_sorted(
        Warehouse.copy_of(spark, landing, EVENTS).read(EVENTS)
    )
