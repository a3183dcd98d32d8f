"""Predefined queries over the saved responses and the repository table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.operators.summaries import union_by_name
from pollhouse.schemas import (
    EVENT_PAGES,
    EVENTS,
    REPOS,
    STORIES,
    STORY_ITEMS,
    STORY_RANKINGS,
)
from pollhouse.sources import event_feed, repositories, story_feed
from pollhouse.sources.relational import Database
from pollhouse.sources.tables import read_table


def scan_event_pages(
    spark: SparkSession, data_dir: str, max_pages: int = event_feed.DEFAULT_PAGES
) -> DataFrame:
    """Return each poll's raw events, deduplicated by ID, up to its first missing, empty or invalid page."""
    return event_feed.poll_events(
        read_table(spark, data_dir, EVENT_PAGES), max_pages
    ).selectExpr(
        "poll_id",
        "id",
        "page",
        "position",
        "type",
        "actor.id AS actor_id",
        "actor.login AS actor_login",
        "repo.id AS repo_id",
        "repo.name AS repo_name",
        "public",
        "created_at",
        "payload",
    )


def scan_ranked_ids(
    spark: SparkSession, data_dir: str, limit: int = story_feed.DEFAULT_STORY_LIMIT
) -> DataFrame:
    """Return the top story IDs and their positions from each saved ranking."""
    return story_feed.ranked_ids(
        read_table(spark, data_dir, STORY_RANKINGS), limit
    ).drop("fetched_at")


def resolve_top_stories(
    spark: SparkSession, data_dir: str, limit: int = story_feed.DEFAULT_STORY_LIMIT
) -> DataFrame:
    """Resolve each poll's ranking to its first ``limit`` valid stories."""
    rankings_df = read_table(spark, data_dir, STORY_RANKINGS)
    items_df = read_table(spark, data_dir, STORY_ITEMS)
    stories_df = story_feed.top_stories(rankings_df, items_df, limit)
    return stories_df.select(
        "poll_id", "position", "item_id", "id", "type", "title", "url", "by_user"
    )


def lookup_repo_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the metadata for every repository name in the events table."""
    return repositories.repo_details(
        read_table(spark, data_dir, EVENTS), read_table(spark, data_dir, REPOS)
    )


def trending_repos(
    spark: SparkSession, data_dir: str, languages: tuple[str, ...] = ("", "python")
) -> DataFrame:
    """Return the 30 most starred repositories for each of ``languages``. An empty string matches any language."""
    repos_df = read_table(spark, data_dir, REPOS)
    return union_by_name(
        repositories.top_repos_by_stars(repos_df, language).select(
            F.lit(language).alias("language_filter"), "*"
        )
        for language in languages
    )


def relational_table_io(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export the story table to a relational database and read it back.

    Connects to ``url`` if given, falling back to the database in the session config, then to an embedded test database.
    """
    database = (
        Database(spark, url)
        if url
        else Database.configured(spark) or Database.embedded(spark, data_dir)
    )
    database.write(read_table(spark, data_dir, STORIES), STORIES.name)
    return database.read(STORIES.name, split_by="hn_id")
