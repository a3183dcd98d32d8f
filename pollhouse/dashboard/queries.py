"""Predefined dashboard page and metric queries over a data directory. Keyword arguments set the filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pollhouse.dashboard import events, overview, pages, runs, stories
from pollhouse.models.queries import stg_hn_stories
from pollhouse.operators import summaries
from pollhouse.schemas import AUDIT_LOG, EVENTS, STORIES
from pollhouse.sources.tables import read_table

_EVENT_LISTING_COLUMNS = (
    "event_id",
    "event_type",
    "actor_login",
    "repo_name",
    "created_at",
)


def dashboard_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the home page."""
    return pages.home_page(*_read_overview_tables(spark, data_dir))


def dashboard_events(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = (
        "PushEvent",
        "PullRequestEvent",
        "IssuesEvent",
        "WatchEvent",
    ),
    actors: Sequence[str] = (),
) -> DataFrame:
    """Build the events page, filtered by event type and actor."""
    return pages.events_page(
        events.select_events(read_table(spark, data_dir, EVENTS), types, actors)
    )


def dashboard_stories(
    spark: SparkSession,
    data_dir: str,
    min_score: int = 10,
    types: Sequence[str] = ("story", "show"),
) -> DataFrame:
    """Build the stories page, filtered by minimum score and story type."""
    return pages.stories_page(filter_stories(spark, data_dir, min_score, types))


def dashboard_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page that compares the two feeds."""
    return pages.combined_page(*_read_overview_tables(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event, staged story and load run counts and the average story score."""
    return overview.overview_kpis(*_read_overview_tables(spark, data_dir))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for events and staged stories in one row."""
    return overview.platform_kpis(
        read_table(spark, data_dir, EVENTS), stg_hn_stories(spark, data_dir)
    )


def warehouse_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five KPIs computed over the unfiltered event and story tables."""
    return overview.warehouse_kpis(
        read_table(spark, data_dir, EVENTS), read_table(spark, data_dir, STORIES)
    )


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types, story types and actors available as filter options."""
    return overview.filter_choices(
        read_table(spark, data_dir, EVENTS), stg_hn_stories(spark, data_dir)
    )


def with_date_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its UTC date and hour."""
    return events.with_day_and_hour(
        read_table(spark, data_dir, EVENTS).select(*_EVENT_LISTING_COLUMNS)
    )


def filter_events(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = ("PushEvent", "PullRequestEvent"),
    actors: Sequence[str] = ("vorlo-sync[bot]", "mirzavel", "tokundra"),
) -> DataFrame:
    """Return events filtered by type and actor, with their date and hour."""
    return events.select_events(with_date_and_hour(spark, data_dir), types, actors)


def search_events(
    spark: SparkSession, data_dir: str, text: str = "café|cache.*kit|^mirza"
) -> DataFrame:
    """Return all events whose repository name or actor login matches a pattern."""
    return events.find_events(read_table(spark, data_dir, EVENTS), text).select(
        *_EVENT_LISTING_COLUMNS
    )


def recent_events(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """Return the ``k`` most recent events."""
    events_df = read_table(spark, data_dir, EVENTS).select(
        *_EVENT_LISTING_COLUMNS, "payload_size", "ingested_at"
    )
    return events.latest_events(events_df, k)


def event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and their distinct actors, repositories and types."""
    return events.headline(read_table(spark, data_dir, EVENTS))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type."""
    return events.count_by_type(read_table(spark, data_dir, EVENTS))


def category_share(
    spark: SparkSession, data_dir: str, column: str = "event_type", k: int | None = None
) -> DataFrame:
    """Return the count and share of each value in an event column, optionally limited to the top ``k``."""
    return summaries.category_share(read_table(spark, data_dir, EVENTS), column, k)


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by date."""
    return events.count_by_day(read_table(spark, data_dir, EVENTS))


def events_per_day_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by date and type."""
    return events.count_by_day_and_type(read_table(spark, data_dir, EVENTS))


def events_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day."""
    return events.count_by_hour_of_day(read_table(spark, data_dir, EVENTS))


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by calendar hour."""
    return events.count_by_hour(read_table(spark, data_dir, EVENTS))


def daily_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct actors per day, deduplicating actors across event types."""
    return events.daily_activity(read_table(spark, data_dir, EVENTS))


def most_active_actors(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` actors by event count."""
    return events.top_actors(read_table(spark, data_dir, EVENTS), k)


def top_actor_profiles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` actors by event count, with their distinct event type and repository counts."""
    return events.top_actor_profiles(read_table(spark, data_dir, EVENTS), k)


def top_repos_by_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` repositories by event count."""
    return events.top_repos(read_table(spark, data_dir, EVENTS), k)


def top_repos_with_actors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` repositories by event count, with distinct actor counts. Null names rank as one group."""
    return events.top_repos_with_actors(read_table(spark, data_dir, EVENTS), k)


def filter_stories(
    spark: SparkSession,
    data_dir: str,
    min_score: int = 10,
    types: Sequence[str] = ("story", "show"),
) -> DataFrame:
    """Filter staged stories (those with a title) by minimum score and type."""
    return stories.select_stories(stg_hn_stories(spark, data_dir), min_score, types)


def search_stories(
    spark: SparkSession, data_dir: str, text: str = "café|quer(y|ies)|^zu"
) -> DataFrame:
    """Return all staged stories whose title or author matches a pattern."""
    return stories.find_stories(stg_hn_stories(spark, data_dir), text)


def story_kpis(
    spark: SparkSession, data_dir: str, min_score: int = 0, types: Sequence[str] = ()
) -> DataFrame:
    """Return the KPIs for the filtered stories."""
    return stories.headline(filter_stories(spark, data_dir, min_score, types))


def stories_per_day(
    spark: SparkSession, data_dir: str, min_score: int = 0, types: Sequence[str] = ()
) -> DataFrame:
    """Return the daily count and average score of the filtered stories."""
    return stories.daily_stats(filter_stories(spark, data_dir, min_score, types))


def story_type_counts(
    spark: SparkSession, data_dir: str, min_score: int = 0, types: Sequence[str] = ()
) -> DataFrame:
    """Count the filtered stories by type."""
    return stories.per_type(filter_stories(spark, data_dir, min_score, types))


def score_vs_comments(
    spark: SparkSession, data_dir: str, min_score: int = 0, types: Sequence[str] = ()
) -> DataFrame:
    """Return the data for the scatter plot of score against comment count."""
    return stories.scatter_points(filter_stories(spark, data_dir, min_score, types))


def score_histogram(
    spark: SparkSession, data_dir: str, min_score: int = 0, types: Sequence[str] = ()
) -> DataFrame:
    """Compute a score histogram with at most 30 equal-width bins."""
    return stories.score_histogram(filter_stories(spark, data_dir, min_score, types))


def score_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored stories by score tier."""
    return stories.count_by_score_tier(read_table(spark, data_dir, STORIES))


def comments_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comment-to-score ratio for every stored story."""
    return stories.comments_per_point(read_table(spark, data_dir, STORIES))


def numbered_top_stories(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the top ``k`` staged stories by score, each with a unique rank."""
    return stories.rank_top_stories(stg_hn_stories(spark, data_dir), k)


def stories_by_score(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Return the top ``k`` stored stories by score, the fallback served before any mart is built."""
    return stories.top_stored_stories(read_table(spark, data_dir, STORIES), k)


def top_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` authors by number of stored stories."""
    return stories.top_authors(read_table(spark, data_dir, STORIES), k)


def top_domains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` domains by number of staged stories."""
    return stories.top_domains(stg_hn_stories(spark, data_dir), k)


def domain_performance(
    spark: SparkSession, data_dir: str, min_score: int = 100, types: Sequence[str] = ()
) -> DataFrame:
    """Return the top 15 domains by average score among those with at least one story matching the filter."""
    return stories.top_domains_by_score(
        stg_hn_stories(spark, data_dir), min_score, types
    )


def recent_runs(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the ``k`` most recent load runs."""
    return runs.latest_runs(read_table(spark, data_dir, AUDIT_LOG), k)


def run_volumes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the fetched and inserted record counts for the latest ``k`` load runs."""
    return runs.volumes(read_table(spark, data_dir, AUDIT_LOG), k)


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load runs by feed and status."""
    return runs.count_by_status(read_table(spark, data_dir, AUDIT_LOG))


def _read_overview_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, EVENTS),
        stg_hn_stories(spark, data_dir),
        read_table(spark, data_dir, AUDIT_LOG),
    )
