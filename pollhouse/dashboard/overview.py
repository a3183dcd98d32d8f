"""Metrics that span multiple tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.summaries import combine_summaries, union_by_name, value_counts
from pollhouse.operators.topk import numbered_top_k


def overview_kpis(events: DataFrame, stories: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row with the event, story and load run counts and the average story score."""
    return combine_summaries(
        events.selectExpr("count(*) AS github_events"),
        stories.selectExpr("count(*) AS hn_stories", "avg(score) AS hn_avg_score"),
        runs.selectExpr("count(*) AS runs"),
    )


def platform_kpis(events: DataFrame, stories: DataFrame) -> DataFrame:
    """Return one row of KPIs for both feeds. Averages are null when there are no non-null values."""
    return combine_summaries(
        events.selectExpr(
            "count(*) AS github_events",
            "count(DISTINCT actor_login) AS github_actors",
            "count(DISTINCT repo_name) AS github_repos",
        ),
        stories.selectExpr(
            "count(*) AS hn_stories",
            "avg(score) AS hn_avg_score",
            "avg(comment_count) AS hn_avg_comments",
        ),
    )


def warehouse_kpis(events: DataFrame, stories: DataFrame) -> DataFrame:
    """Return :func:`platform_kpis` without ``hn_avg_comments``. All values are 0 for an empty warehouse."""
    return (
        platform_kpis(events, stories)
        .drop("hn_avg_comments")
        .fillna({"hn_avg_score": 0.0})
    )


def filter_choices(
    events: DataFrame, stories: DataFrame, max_actors: int = 20
) -> DataFrame:
    """Return the filter options (all types and the top actors) as ``facet``, ``value`` and ``position``."""
    type_facets = union_by_name(
        [
            events.selectExpr("'event_type' AS facet", "event_type AS value"),
            stories.selectExpr("'story_type' AS facet", "story_type AS value"),
        ]
    )
    # The window runs after deduplication, so it processes one row per type, not per event or story.
    row_number = F.expr("row_number() OVER (PARTITION BY facet ORDER BY value)")
    top_actors = numbered_top_k(
        value_counts(events, ["actor_login"], "events"),
        max_actors,
        F.desc("events"),
        "actor_login",
    )
    return union_by_name(
        [
            type_facets.filter("value IS NOT NULL")
            .distinct()
            .withColumn("position", row_number),
            top_actors.selectExpr(
                "'actor' AS facet", "actor_login AS value", "position"
            ),
        ]
    )
