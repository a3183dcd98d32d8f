"""Filters and aggregations for stored events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import day_of, day_start, hour_start, parse_iso_time
from pollhouse.operators.filters import search, where_in
from pollhouse.operators.summaries import most_frequent, value_counts
from pollhouse.operators.topk import filter_top_k_groups, top_k


def with_day_and_hour(
    df: DataFrame, time_col: str = "created_at", prefix: str = "event"
) -> DataFrame:
    """Add ``PREFIX_day`` and ``PREFIX_hour`` (0 to 23) in UTC. Strings are parsed as ISO 8601, or null if invalid."""
    timestamp = (
        parse_iso_time(time_col) if dict(df.dtypes)[time_col] == "string" else time_col
    )
    return df.withColumns(
        {f"{prefix}_day": day_of(timestamp), f"{prefix}_hour": F.hour(timestamp)}
    )


def select_events(
    events: DataFrame, types: Sequence[str] = (), actors: Sequence[str] = ()
) -> DataFrame:
    """Filter events by type and actor. An empty list disables that filter."""
    return where_in(where_in(events, "event_type", types), "actor_login", actors)


def find_events(events: DataFrame, pattern: str, regex: bool = True) -> DataFrame:
    """Return events whose repository name or actor login contains a match for ``pattern``."""
    return search(events, ["repo_name", "actor_login"], pattern, regex)


def latest_events(events: DataFrame, k: int = 2000) -> DataFrame:
    """Return the ``k`` most recent events, sorting null timestamps first."""
    return top_k(events, k, F.desc_nulls_first("created_at"), "event_id")


def headline(events: DataFrame) -> DataFrame:
    """Return one row of KPIs: the event count and the distinct actor, repository and type counts."""
    return events.selectExpr(
        "count(*) AS total_events",
        "count(DISTINCT actor_login) AS unique_actors",
        "count(DISTINCT repo_name) AS unique_repos",
        "count(DISTINCT event_type) AS event_types",
    )


def count_by_type(events: DataFrame) -> DataFrame:
    """Count events by type."""
    return value_counts(events, ["event_type"], "events")


def count_by_day(events: DataFrame) -> DataFrame:
    """Count events by date, excluding null timestamps."""
    return value_counts(with_day_and_hour(events), ["event_day"], "events")


def count_by_day_and_type(events: DataFrame) -> DataFrame:
    """Count events by date and type, excluding null timestamps but including null actors."""
    return value_counts(
        with_day_and_hour(events), ["event_day", "event_type"], "events"
    )


def count_by_hour_of_day(events: DataFrame) -> DataFrame:
    """Count events by hour of day across all dates, excluding null timestamps."""
    return value_counts(with_day_and_hour(events), ["event_hour"], "events")


def count_by_hour(events: DataFrame) -> DataFrame:
    """Count events by calendar hour, excluding null timestamps. Hours with no events are omitted."""
    timestamped_events = events.filter("created_at IS NOT NULL")
    return timestamped_events.groupBy(hour_start("created_at").alias("hour_start")).agg(
        F.expr("count(*) AS events")
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events and distinct actors per day across all event types, excluding null timestamps."""
    return (
        events.filter("created_at IS NOT NULL")
        .groupBy(day_start("created_at").alias("activity_date"))
        .agg(
            F.expr("count(*) AS github_events"),
            F.expr("count(DISTINCT actor_login) AS github_unique_actors"),
        )
    )


def top_actors(events: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` actors by event count."""
    return most_frequent(
        value_counts(events, ["actor_login"], "events"), "actor_login", "events", k
    )


def top_actor_profiles(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` actors by event count, with their distinct event type and repository counts."""
    return (
        filter_top_k_groups(events.filter("actor_login IS NOT NULL"), "actor_login", k)
        .groupBy("actor_login")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count(DISTINCT event_type) AS event_types"),
            F.expr("count(DISTINCT repo_name) AS repos"),
        )
        .transform(most_frequent, "actor_login", "events", k)
    )


def top_repos(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` repositories by event count."""
    return most_frequent(
        value_counts(events, ["repo_name"], "total_events"),
        "repo_name",
        "total_events",
        k,
    )


def top_repos_with_actors(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` repositories by event count, with distinct actor counts. Null names rank as one group."""
    return (
        filter_top_k_groups(events, "repo_name", k)
        .groupBy("repo_name")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count(DISTINCT actor_login) AS unique_actors"),
        )
        .transform(top_k, k, F.desc("events"), F.asc_nulls_last("repo_name"))
    )
