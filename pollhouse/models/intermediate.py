"""Intermediate models: staged data aggregated by actor, repository and domain.

Spark partitions a distinct count by both grouping key and value before counting, so a high-volume actor or
repository does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.numbers import rounded_mean
from pollhouse.functions.text import repo_owner, repo_short_name
from pollhouse.functions.times import day_start


def attributed_events(events: DataFrame) -> DataFrame:
    """Filter to staged events with an actor and timestamp, adding the timestamp truncated to day as ``event_date``."""
    attributed = events.filter("actor_login IS NOT NULL AND created_at IS NOT NULL")
    return attributed.withColumn("event_date", day_start("created_at"))


def event_counts(events: DataFrame) -> DataFrame:
    """Count attributed events by actor, day, type and repository owner. Null owners form their own group."""
    grouped = attributed_events(events).groupBy(
        "actor_login", "event_date", "event_type", "repo_owner"
    )
    return grouped.agg(F.expr("count(*) AS event_count"))


def repo_activity(events: DataFrame) -> DataFrame:
    """Compute event, contributor and event type counts, and first and last event times, per repository name."""
    profiles = (
        events.filter("repo_name IS NOT NULL")
        .groupBy("repo_name")
        .agg(
            F.expr("count(*) AS total_events"),
            F.expr("count(DISTINCT actor_login) AS unique_contributors"),
            F.expr("count(DISTINCT event_type) AS event_type_count"),
            F.expr("min(created_at) AS first_event_at"),
            F.expr("max(created_at) AS last_event_at"),
        )
    )
    return with_name_parts(profiles)


def with_name_parts(profiles: DataFrame) -> DataFrame:
    """Add owner and short name columns after ``repo_name``. Deriving them last avoids shuffling them."""
    return profiles.select(
        "repo_name",
        repo_owner("repo_name").alias("repo_owner"),
        repo_short_name("repo_name").alias("repo_short_name"),
        *(name for name in profiles.columns if name != "repo_name"),
    )


def actor_activity(events: DataFrame) -> DataFrame:
    """Compute event, repository and event type counts, and first and last event times, per actor login."""
    return (
        events.filter("actor_login IS NOT NULL")
        .groupBy("actor_login")
        .agg(
            F.expr("count(*) AS total_events"),
            F.expr("count(DISTINCT repo_name) AS repos_touched"),
            F.expr("count(DISTINCT event_type) AS event_types_used"),
            F.expr("min(created_at) AS first_seen_at"),
            F.expr("max(created_at) AS last_seen_at"),
        )
    )


def domain_stats(stories: DataFrame, *more: Column) -> DataFrame:
    """Compute story, score and comment statistics per domain (including ``self``), plus any aggregates in ``more``."""
    return stories.groupBy("domain").agg(
        F.expr("count(*) AS story_count"),
        rounded_mean("score").alias("avg_score"),
        F.expr("sum(comment_count) AS total_comments"),
        F.expr("max(score) AS max_score"),
        F.expr("min(score) AS min_score"),
        *more,
    )
