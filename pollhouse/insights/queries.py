"""Query entry points that run each analysis against a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pollhouse.dashboard.stories import select_stories
from pollhouse.ingestion.polls import validate_story_polls
from pollhouse.insights import estimates, health, network, popularity, segments, trends
from pollhouse.models import marts
from pollhouse.models.queries import (
    stg_github_events,
    stg_hn_stories,
    stg_ingestion_log,
)
from pollhouse.schemas import EVENTS, REPOS, STORIES, STORY_ITEMS, STORY_RANKINGS
from pollhouse.sources.story_feed import ranked_ids
from pollhouse.sources.tables import read_table
from pollhouse.storage.scratch import checkpoint
from pollhouse.storage.warehouse import Warehouse


def story_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each story's score and comment count, and return the stored table."""
    validated_stories = validate_story_polls(
        read_table(spark, data_dir, STORY_RANKINGS),
        read_table(spark, data_dir, STORY_ITEMS),
    )
    return (
        Warehouse.copy_of(spark, data_dir)
        .mart("story_score_history")
        .replace(trends.score_history(validated_stories))
    )


def ranking_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each story's tenure and positions in the top 100."""
    return trends.ranking_tenure(
        ranked_ids(read_table(spark, data_dir, STORY_RANKINGS))
    )


def daily_trending_repos(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` repositories per day with their previous-day event counts."""
    return trends.daily_leaderboards(read_table(spark, data_dir, EVENTS), k)


def language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity by programming language."""
    return trends.language_activity(
        read_table(spark, data_dir, EVENTS), read_table(spark, data_dir, REPOS)
    )


def story_repo_lift(
    spark: SparkSession, data_dir: str, site: str = "https://code.example/"
) -> DataFrame:
    """Count a repository's events in the 24 hours before and after a story links to it."""
    return trends.story_lift(
        read_table(spark, data_dir, STORIES), read_table(spark, data_dir, EVENTS), site
    )


def cross_source_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = 3
) -> DataFrame:
    """Compute same-day and lagged correlations between daily story and event volumes."""
    summary = marts.github_summary(stg_github_events(spark, data_dir))
    activity = marts.combined_activity(summary, stg_hn_stories(spark, data_dir))
    return trends.lagged_correlation(
        checkpoint(activity.select("activity_date", "hn_stories", "github_events")),
        max_lag,
    )


def comment_score_fit(
    spark: SparkSession, data_dir: str, min_score: int = 0
) -> DataFrame:
    """Fit a linear regression of comment count on score for each story type."""
    return trends.fit_comment_regression(
        select_stories(stg_hn_stories(spark, data_dir), min_score)
    )


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate, insert rate and duration of ingestion runs per feed and day."""
    return health.run_reliability(stg_ingestion_log(spark, data_dir))


def ingestion_lag(
    spark: SparkSession, data_dir: str, target_seconds: int = 300
) -> DataFrame:
    """Summarize event ingestion lag per load day."""
    return health.ingestion_lag(read_table(spark, data_dir, EVENTS), target_seconds)


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts and drops in event volume relative to the same hour over the previous seven days."""
    return health.detect_volume_anomalies(read_table(spark, data_dir, EVENTS))


def approx_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actors and repositories per day, and distinct actors over the trailing week."""
    return estimates.estimate_active_actors(read_table(spark, data_dir, EVENTS))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of scores and comment counts per story type."""
    return estimates.estimate_score_quantiles(read_table(spark, data_dir, STORIES))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent actors and repositories in the event feed, with estimated counts."""
    events = read_table(spark, data_dir, EVENTS)
    return estimates.find_heavy_hitters(
        events, {"actor": "actor_login", "repo": "repo_name"}, min_share
    )


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into connected components linked by shared contributors."""
    return network.find_repo_communities(read_table(spark, data_dir, EVENTS))


def repo_influence(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each repository's PageRank in the contributor network."""
    return network.compute_repo_pagerank(
        read_table(spark, data_dir, EVENTS), iterations
    )


def actor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster actors into four segments by event type distribution."""
    return segments.segment_actors(read_table(spark, data_dir, EVENTS))


def story_popularity_model(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Train on stories posted before ``split_at`` and predict each later story's probability of becoming popular."""
    return popularity.predict_popularity(read_table(spark, data_dir, STORIES), split_at)
