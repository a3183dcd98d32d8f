"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pollhouse.dashboard import queries as dashboard
from pollhouse.ingestion import queries as ingestion
from pollhouse.ingestion.polls import validate_event_polls, validate_story_polls
from pollhouse.ingestion.writers import read_matching_buckets
from pollhouse.insights import queries as insights
from pollhouse.models import marts
from pollhouse.models import queries as models
from pollhouse.operators import percentiles
from pollhouse.operators.merge import find_new_rows
from pollhouse.schemas import (
    EVENT_BATCH,
    EVENT_PAGES,
    EVENTS,
    STORY_ITEMS,
    STORY_RANKINGS,
)
from pollhouse.sources.tables import read_table
from tests.support import NOON, collect_sorted, settings, make_table_df


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "2000",
                "spark.sql.debug.maxToStringFields": "200",
            },
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def test_github_summary_prunes_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(marts.github_summary(models.stg_github_events(spark, tiny_dir)))
    assert "payload_size" not in plan and "ingested_at" not in plan
    assert "IsNotNull(created_at)" in plan
    assert len(find_shuffles(plan)) == 2


def test_dashboard_filters_are_pushed_down_to_scan(spark, tiny_dir, plan_of):
    plan = plan_of(dashboard.filter_events(spark, tiny_dir))
    assert "In(event_type" in plan and "In(actor_login" in plan


def test_top_k_queries_avoid_global_sort(spark, tiny_dir, plan_of):
    for query in (
        dashboard.recent_events,
        dashboard.numbered_top_stories,
        dashboard.stories_by_score,
    ):
        plan = plan_of(query(spark, tiny_dir))
        assert "TakeOrderedAndProject" in plan and not find_shuffles(plan)


def test_daily_trending_repos_applies_group_limit_before_shuffle(
    spark, tiny_dir, plan_of, monkeypatch
):
    # Bypass the intermediate checkpoint so the full plan is visible.
    monkeypatch.setattr("pollhouse.insights.trends.broadcast_if_small", lambda df: df)
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(insights.daily_trending_repos(spark, tiny_dir)),
    )


def test_story_ranking_and_enrichment_avoid_shuffles(spark, tiny_dir, plan_of):
    stories = models.stg_hn_stories(spark, tiny_dir)
    for mart in (marts.story_summary, marts.stories_with_domain_stats):
        plan = plan_of(mart(stories))
        assert "Window" not in plan and not find_shuffles(plan)


def test_event_polls_are_parsed_validated_and_cast_with_one_shuffle(
    spark, tiny_dir, plan_of
):
    assert (
        len(
            find_shuffles(
                plan_of(validate_event_polls(read_table(spark, tiny_dir, EVENT_PAGES)))
            )
        )
        == 1
    )
    assert len(find_shuffles(plan_of(ingestion.flatten_events(spark, tiny_dir)))) == 1


def test_each_story_response_is_parsed_once(spark, tiny_dir, plan_of):
    stories = validate_story_polls(
        read_table(spark, tiny_dir, STORY_RANKINGS),
        read_table(spark, tiny_dir, STORY_ITEMS),
    )
    assert plan_of(stories).count("from_json(StructField(value,StructType") == 1
    assert (
        plan_of(stories).count("from_json(StructField(value,ArrayType(VariantType") == 1
    )


def test_small_batch_does_not_shuffle_large_target_table(
    spark, tiny_dir, sample_dir, plan_of
):
    target = read_table(spark, sample_dir, EVENTS)
    batch = read_table(spark, tiny_dir, EVENT_BATCH)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        plan = plan_of(find_new_rows(target, batch, EVENTS.key))
    key_scan = (
        r".*Filter isnotnull.*\n.*FileScan parquet \[event_id#\d+\] .*github_events_raw"
    )
    assert re.search(rf"BroadcastHashJoin .* LeftSemi.*\n{key_scan}", plan)


def rows_scanned(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_read_from_day_prunes_older_files(spark, warehouse):
    for day in range(3):
        timestamp = NOON + timedelta(days=day)
        events = [
            {
                "event_id": f"{day}{number}",
                "created_at": timestamp,
                "ingested_at": timestamp,
            }
            for number in range(10)
        ]
        warehouse.table(EVENTS).append(make_table_df(spark, EVENTS, events))

    assert rows_scanned(warehouse.read(EVENTS)) == 30
    for time_column in EVENTS.pruned_by:
        assert (
            rows_scanned(
                warehouse.read_from_day(EVENTS, time_column, F.lit(timestamp.date()))
            )
            == 10
        )


def test_poll_with_old_and_non_numeric_ids_scans_only_matching_files(spark, warehouse):
    def make_events(*ids):
        return make_table_df(
            spark, EVENTS, [{"event_id": str(event_id)} for event_id in ids]
        )

    table = warehouse.table(EVENTS)
    for batch_id in range(20):
        table.append(
            make_events(
                f"junk {batch_id}",
                *range(batch_id * 7_000_000, batch_id * 7_000_000 + 49),
            )
        )
    poll = make_events(7, "junk 5", 133_000_001, 133_000_100, "new junk")
    assert rows_scanned(read_matching_buckets(table, poll)) == 150
    new_events = find_new_rows(read_matching_buckets(table, poll), poll, EVENTS.key)
    assert collect_sorted(new_events, "event_id") == [("133000100",), ("new junk",)]


def test_percentile_windows_are_partitioned_by_block_for_wide_value_range(
    spark, monkeypatch
):
    captured_dfs = []
    checkpoint_sized = percentiles.checkpoint_sized
    monkeypatch.setattr(
        percentiles,
        "checkpoint_sized",
        lambda df: captured_dfs.append(df) or checkpoint_sized(df),
    )
    five_year_lags = spark.range(1, 100_001).selectExpr(
        "1 AS day", "id * 1577000000 AS lag"
    )
    actual = percentiles.exact_percentiles(
        five_year_lags, "day", "lag", {"p50": 50, "p99": 99}
    )
    assert collect_sorted(actual) == [(1, 50_000 * 1577000000, 99_000 * 1577000000)]
    plan = captured_dfs[0]._jdf.queryExecution().toString()
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
