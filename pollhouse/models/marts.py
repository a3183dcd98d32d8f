"""Marts: reporting tables built from the staged events, stories and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.numbers import percent, rounded_mean, tier
from pollhouse.functions.times import day_start
from pollhouse.models import intermediate
from pollhouse.operators.cumulative import with_descending_ranks
from pollhouse.operators.lookup import Lookup
from pollhouse.operators.summaries import most_frequent
from pollhouse.operators.topk import filter_top_k_groups, top_k, top_ranked

LEADERBOARD_SIZE = 50
POPULAR_SCORE = 100

# Minimum score per tier, in descending order. All other stories fall back to BASE_TIER.
SCORE_TIERS = (
    (500, "Viral"),
    (200, "Trending"),
    (POPULAR_SCORE, "Popular"),
    (50, "Good"),
)
BASE_TIER = "Normal"

# Domain-level metrics joined onto each story.
DOMAIN_METRICS = (
    "story_count AS domain_story_count",
    "avg_score AS domain_avg_score",
    "max_score AS domain_max_score",
)


def github_summary(events: DataFrame) -> DataFrame:
    """Count events, distinct actors and distinct repository owners per day and event type."""
    return (
        intermediate.attributed_events(events)
        .groupBy("event_date", "event_type")
        .agg(
            F.expr("count(*) AS total_events"),
            F.expr("count(DISTINCT actor_login) AS unique_actors"),
            F.expr("count(DISTINCT repo_owner) AS unique_repo_owners"),
        )
    )


def repo_leaderboard(events: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return activity metrics for the top ``k`` repositories by event count, breaking ties by ascending name."""
    return intermediate.repo_activity(
        filter_top_k_groups(events.filter("repo_name IS NOT NULL"), "repo_name", k)
    )


def stories_with_domain_stats(stories: DataFrame) -> DataFrame:
    """Enrich each story with its domain's story count, mean score and maximum score."""
    lookup = Lookup(
        intermediate.domain_stats(stories).drop("total_comments", "min_score"),
        "domain",
        "story_count",
    )
    return lookup.attach(stories.drop("posted_day"), *DOMAIN_METRICS, spread_by="hn_id")


def story_summary(stories: DataFrame) -> DataFrame:
    """Return each story with its score tier and its global ranks by score and comment count.

    Ties share a rank and leave a gap, as with SQL ``rank()``. Nulls rank first.
    """
    tiered_stories = stories.select(
        "hn_id",
        "title",
        "url",
        "score",
        "author",
        "comment_count",
        "story_type",
        tier("score", SCORE_TIERS, BASE_TIER).alias("score_tier"),
        "time_posted",
        "posted_day",
    )
    return with_descending_ranks(
        tiered_stories,
        {"score_rank": "score", "comment_rank": "comment_count"},
        spread_by="hn_id",
    )


def combined_activity(summary: DataFrame, stories: DataFrame) -> DataFrame:
    """Aggregate :func:`github_summary` and the stories by day, and full outer join them on date.

    ``github_unique_actors`` sums the summary's per-type counts, so an actor is counted once per event type.
    Missing metrics default to 0.
    """
    daily_events = summary.groupBy(F.expr("event_date AS activity_date")).agg(
        F.expr("sum(total_events) AS github_events"),
        F.expr("sum(unique_actors) AS github_unique_actors"),
    )
    daily_stories = (
        stories.filter("time_posted IS NOT NULL")
        .groupBy(day_start("time_posted").alias("activity_date"))
        .agg(
            F.expr("count(*) AS hn_stories"),
            rounded_mean("score").alias("hn_avg_score"),
            F.expr("sum(comment_count) AS hn_total_comments"),
        )
    )
    return daily_events.join(daily_stories, "activity_date", "full").fillna(0)


def combined_trending(
    leaderboard: DataFrame, stories: DataFrame, k: int = 20
) -> DataFrame:
    """Union the top ``k`` rows of :func:`repo_leaderboard` with the top ``k`` stories, ranked within each feed.

    Ties between stories are kept, so the result may contain more than ``k`` stories.
    """
    top_repos = most_frequent(leaderboard, "repo_name", "total_events", k).selectExpr(
        "'github' AS source",
        "repo_name AS name",
        "string(NULL) AS url",
        "total_events AS score_or_activity",
        "unique_contributors AS engagement",
        "last_event_at AS published_at",
        "bigint(rank() OVER (ORDER BY total_events DESC)) AS source_rank",
    )
    top_stories = top_ranked(stories, "score", k, "source_rank").selectExpr(
        "'hacker_news' AS source",
        "title AS name",
        "url",
        "bigint(score) AS score_or_activity",
        "bigint(comment_count) AS engagement",
        "time_posted AS published_at",
        "source_rank",
    )
    return top_repos.unionByName(top_stories)


def run_health(runs: DataFrame, k: int = 100) -> DataFrame:
    """Return the latest ``k`` load runs (null start times first) with the percentage of fetched records inserted."""
    latest_runs = top_k(runs, k, F.desc_nulls_first("started_at"), "id")
    return latest_runs.withColumn(
        "insert_rate_pct", percent("records_inserted", "records_fetched")
    )
