"""Staging models: filter invalid rows from the stored tables and derive the columns used downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pollhouse.functions.text import link_domain, repo_owner, repo_short_name
from pollhouse.functions.times import day_of, seconds_between


def staged_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null id and type, and split the repository name into owner and short name."""
    return events.filter("event_id IS NOT NULL AND event_type IS NOT NULL").select(
        "event_id",
        "event_type",
        "actor_id",
        "actor_login",
        "repo_id",
        "repo_name",
        repo_owner("repo_name").alias("repo_owner"),
        repo_short_name("repo_name").alias("repo_short_name"),
        "public",
        "created_at",
        "payload_size",
        "ingested_at",
    )


def staged_stories(stories: DataFrame) -> DataFrame:
    """Filter to stories with a non-null id and a non-blank title, and add the link domain and posting day."""
    return stories.filter("hn_id IS NOT NULL AND trim(title) <> ''").select(
        "hn_id",
        "title",
        "url",
        link_domain("url").alias("domain"),
        "score",
        "author",
        "comment_count",
        "story_type",
        "time_posted",
        day_of("time_posted").alias("posted_day"),
        "ingested_at",
    )


def staged_runs(audit_log: DataFrame) -> DataFrame:
    """Return load runs with their duration, which is null for unfinished runs and may be negative."""
    runs = audit_log.filter("pipeline IS NOT NULL")
    return runs.withColumn(
        "duration_seconds", seconds_between("started_at", "finished_at")
    )
