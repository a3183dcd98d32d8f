"""Entry points that run each model on a data directory. Marts are written to a warehouse copy and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.models import intermediate, staging
from pollhouse.models.catalog import rebuild_mart
from pollhouse.schemas import AUDIT_LOG, EVENTS, STORIES
from pollhouse.sources.tables import read_table
from pollhouse.storage.warehouse import Warehouse


def stg_github_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the repository name split into owner and short name."""
    return staging.staged_events(read_table(spark, data_dir, EVENTS))


def stg_hn_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stories that have a title, with their link domain and posting day."""
    return staging.staged_stories(read_table(spark, data_dir, STORIES))


def stg_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log with each run's duration."""
    return staging.staged_runs(read_table(spark, data_dir, AUDIT_LOG))


def int_github_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per actor, day, event type and repository owner."""
    return intermediate.event_counts(stg_github_events(spark, data_dir))


def int_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity metrics per repository."""
    return intermediate.repo_activity(stg_github_events(spark, data_dir))


def int_actor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity metrics per actor."""
    return intermediate.actor_activity(stg_github_events(spark, data_dir))


def int_hn_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return story, score and comment statistics per link domain."""
    return intermediate.domain_stats(stg_hn_stories(spark, data_dir))


def mart_github_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event, actor and repository owner counts per event type."""
    return rebuild_mart(
        Warehouse.copy_of(spark, data_dir, EVENTS), "mart_github_summary"
    )


def mart_repo_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 repositories by event count."""
    return rebuild_mart(
        Warehouse.copy_of(spark, data_dir, EVENTS), "mart_repo_leaderboard"
    )


def mart_hn_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stories enriched with domain statistics."""
    return rebuild_mart(
        Warehouse.copy_of(spark, data_dir, STORIES), "mart_hn_top_stories"
    )


def mart_hn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stories with their score tier and their ranks by score and comment count."""
    return rebuild_mart(Warehouse.copy_of(spark, data_dir, STORIES), "mart_hn_summary")


def mart_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 load runs with their duration and insert rate."""
    return rebuild_mart(
        Warehouse.copy_of(spark, data_dir, AUDIT_LOG), "mart_run_health"
    )


def mart_combined_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GitHub and Hacker News activity, joined on date."""
    return rebuild_mart(
        Warehouse.copy_of(spark, data_dir, EVENTS, STORIES), "mart_combined_activity"
    )


def mart_combined_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the most active repositories and the highest-scoring stories."""
    return rebuild_mart(
        Warehouse.copy_of(spark, data_dir, EVENTS, STORIES), "mart_combined_trending"
    )
