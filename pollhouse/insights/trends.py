"""Story and repository trends over time, and relationships between the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.numbers import correlation, has_multiple_values
from pollhouse.functions.text import extract_repo_name
from pollhouse.functions.times import EPOCH, micros_between, time_literal
from pollhouse.operators.cumulative import add_preceding_sums
from pollhouse.operators.lookup import Lookup, broadcast_if_small
from pollhouse.operators.summaries import union_by_name
from pollhouse.operators.topk import top_k_per_group
from pollhouse.operators.versions import collapse_into_versions
from pollhouse.sources.repositories import get_latest_repos
from pollhouse.storage.scratch import checkpoint

# Running totals per repository are computed in blocks of 2**28 microseconds, about 4.5 minutes.
_TIMELINE_BLOCK_BITS = 28


def score_history(validated_stories: DataFrame) -> DataFrame:
    """Build the version history of each story's score and comment count from the polls that include it.

    The story table overwrites this history. A story's absence from a poll does not close its current version.
    """
    observations = validated_stories.filter("verdict = 'valid'").withColumnRenamed(
        "batch_id", "poll_id"
    )
    return collapse_into_versions(
        observations, "hn_id", "poll_id", "fetched_at", ["score", "comment_count"]
    )


def ranking_tenure(ranked_ids: DataFrame) -> DataFrame:
    """Summarize each story's appearances and positions. Duplicate IDs in a poll count once, at the best position."""
    return (
        ranked_ids.groupBy("poll_id", "fetched_at", "item_id")
        .agg(F.expr("min(position) AS position"))
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("count_if(position <= 10) AS top_ten_polls"),
            F.expr("min(position) AS best_position"),
            F.expr("avg(position) AS avg_position"),
            F.expr("min(fetched_at) AS first_seen_at"),
            F.expr("max(fetched_at) AS last_seen_at"),
        )
    )


def daily_leaderboards(events: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's top ``k`` repositories by event count, with contributor and previous-day event counts.

    Repositories are ranked by row count first, so only the top ones' events for those two days are re-aggregated.
    """
    repo_events = _filter_dated_events(events).filter("repo_name IS NOT NULL")
    counts = repo_events.groupBy("event_day", "repo_name").count()
    top_repos = top_k_per_group(
        counts, ["event_day"], k, F.desc("count"), "repo_name"
    ).selectExpr(
        "event_day AS leading_day",
        "position",
        "repo_name",
        "explode(array(event_day, event_day - 1)) AS event_day",
    )
    return (
        repo_events.join(broadcast_if_small(top_repos), ["event_day", "repo_name"])
        .groupBy("leading_day", "position", "repo_name")
        .agg(
            F.expr("count_if(event_day = leading_day) AS events"),
            F.expr(
                "count(DISTINCT if(event_day = leading_day, actor_login, NULL)) AS unique_contributors"
            ),
            F.expr("count_if(event_day < leading_day) AS previous_day_events"),
        )
        .withColumnRenamed("leading_day", "event_day")
    )


def language_activity(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Count events, actors and repositories per day and programming language. Unknown languages form one group."""
    dated_events = _filter_dated_events(events).select(
        "event_day", "created_at", "repo_name", "actor_login"
    )
    latest_repos = get_latest_repos(
        repos.select("repo_name", "repo_id", "updated_at", "language")
    ).drop("repo_id", "updated_at")
    language_lookup = Lookup(
        dated_events.groupBy("repo_name")
        .count()
        .join(latest_repos, "repo_name", "left"),
        "repo_name",
        "count",
    )
    return (
        language_lookup.attach(
            dated_events, "language", spread_by="struct(created_at, actor_login)"
        )
        .groupBy("event_day", "language")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count(DISTINCT actor_login) AS unique_actors"),
            F.expr("count(DISTINCT repo_name) AS unique_repos"),
        )
    )


def story_lift(stories: DataFrame, events: DataFrame, site: str) -> DataFrame:
    """Count events for a repository under ``site`` in the 24 hours before and after each story that links to it.

    A direct join would pair every story about a popular repository with all of its events. Instead, each story
    adds three probe rows to the repository's timeline, one day apart, and the counts are the differences between
    the running totals at those rows. Each window includes its start and excludes its end.
    """
    links = stories.select(
        "hn_id", extract_repo_name("url", site).alias("repo_name"), "time_posted"
    ).dropna()
    probes = links.selectExpr("*", "explode(array(-1, 0, 1)) AS probe").selectExpr(
        "*", "time_posted + make_dt_interval(probe) AS moment", "0L AS events"
    )
    probe_days = probes.selectExpr(
        "repo_name", "to_date(moment) AS event_day"
    ).distinct()
    event_counts = (
        _filter_dated_events(events)
        .join(broadcast_if_small(probe_days), ["repo_name", "event_day"], "left_semi")
        .groupBy("repo_name", F.expr("created_at AS moment"))
        .agg(F.expr("count(*) AS events"))
    )
    block = F.shiftright(
        micros_between(time_literal(EPOCH), "moment"), _TIMELINE_BLOCK_BITS
    )
    # Break ties by event count so probe rows sort before events with the same timestamp.
    order_cols = ["moment", "events"]
    timeline = add_preceding_sums(
        checkpoint(union_by_name([probes, event_counts])),
        ["repo_name"],
        order_cols,
        block,
        {"so_far": "events"},
    )
    start_total, posted_total, end_total = (
        f"max(so_far) FILTER (WHERE probe = {probe})" for probe in (-1, 0, 1)
    )
    return (
        timeline.filter("probe IS NOT NULL")
        .groupBy("hn_id", "repo_name", "time_posted")
        .agg(
            F.expr(f"{posted_total} - {start_total} AS events_before"),
            F.expr(f"{end_total} - {posted_total} AS events_after"),
        )
    )


def lagged_correlation(daily_activity: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlate daily story counts with event counts ``lag_days`` later, for lags from ``-max_lag`` to ``max_lag``."""
    lags = daily_activity.sparkSession.range(
        -max_lag, max_lag + 1, numPartitions=1
    ).selectExpr("int(id) AS lag_days")
    pairs = (
        daily_activity.selectExpr(
            "*", f"explode(sequence({-max_lag}, {max_lag})) AS lag_days"
        )
        .selectExpr(
            "lag_days",
            "hn_stories",
            "activity_date + make_dt_interval(lag_days) AS activity_date",
        )
        .join(daily_activity.select("activity_date", "github_events"), "activity_date")
    )
    return (
        union_by_name([pairs, lags])
        .groupBy("lag_days")
        .agg(
            F.expr("count(activity_date) AS day_pairs"),
            correlation("hn_stories", "github_events").alias("correlation"),
        )
    )


def fit_comment_regression(stories: DataFrame) -> DataFrame:
    """Fit a least-squares regression of comment count on score per story type. The fit is null for constant scores."""
    slope = F.when(
        has_multiple_values("score"),
        F.try_divide(F.covar_pop("score", "comment_count"), F.var_pop("score")),
    )
    return (
        stories.filter("score IS NOT NULL AND comment_count IS NOT NULL")
        .groupBy("story_type")
        .agg(
            F.expr("count(*) AS stories"),
            slope.alias("slope"),
            (F.avg("comment_count") - slope * F.avg("score")).alias("intercept"),
            correlation("score", "comment_count").alias("correlation"),
        )
    )


def _filter_dated_events(events: DataFrame) -> DataFrame:
    return events.filter("created_at IS NOT NULL").withColumn(
        "event_day", F.to_date("created_at")
    )
