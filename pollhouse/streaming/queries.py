"""Queries that run each streaming job over all available files in a data directory, writing to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.ingestion.feeds import EVENT_FEED, STORY_FEED
from pollhouse.ingestion.queries import SAMPLE_LOAD_OPTIONS
from pollhouse.schemas import EVENT_RECORDS, EVENTS, STORIES
from pollhouse.sources.tables import stream_table
from pollhouse.storage.warehouse import Warehouse
from pollhouse.streaming import loads, summaries


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved pages as a stream and return the event table."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS)
    return loads.stream_polls(
        warehouse, EVENT_FEED, data_dir, SAMPLE_LOAD_OPTIONS
    ).drained()


def stream_merge_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved rankings and items as a stream and return the story table."""
    warehouse = Warehouse.copy_of(spark, data_dir, STORIES)
    return loads.stream_polls(
        warehouse, STORY_FEED, data_dir, SAMPLE_LOAD_OPTIONS
    ).drained()


def stream_github_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary per event type from a stream of stored events."""
    return summaries.stream_summary(
        Warehouse.copy_of(spark, data_dir), stream_table(spark, data_dir, EVENTS)
    ).drained()


def stream_repo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 50 repositories from a stream of stored events."""
    events = stream_table(spark, data_dir, EVENTS)
    return summaries.stream_leaderboard(
        Warehouse.copy_of(spark, data_dir), events
    ).drained()


def stream_hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated hourly event counts from a stream of raw event records."""
    records = stream_table(spark, data_dir, EVENT_RECORDS)
    return summaries.stream_timeline(
        Warehouse.copy_of(spark, data_dir), records
    ).drained()
