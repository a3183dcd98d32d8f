"""Filters and aggregations for stories. Functions that read ``domain`` or ``posted_day`` require staged stories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.numbers import safe_divide, tier
from pollhouse.functions.text import link_domain
from pollhouse.models.intermediate import domain_stats
from pollhouse.models.marts import DOMAIN_METRICS
from pollhouse.operators.filters import search
from pollhouse.operators.summaries import most_frequent, value_counts
from pollhouse.operators.topk import numbered_top_k, top_k

# (minimum score, label) for each tier, in descending order. All other stories fall into LOWEST_TIER.
SCORE_TIERS = (
    (500, "Viral (500+)"),
    (100, "Popular (100-499)"),
    (10, "Moderate (10-99)"),
)
LOWEST_TIER = "Low (<10)"

LISTING_COLUMNS = (
    "hn_id",
    "title",
    "score",
    "comment_count",
    "author",
    "domain",
    "story_type",
)


def select_stories(
    stories: DataFrame, min_score: int = 0, types: Sequence[str] = ()
) -> DataFrame:
    """Filter stories by ``min_score`` (inclusive) and, if given, by ``types``. Null scores are always excluded."""
    return stories.filter(_filter_condition(min_score, types))


def find_stories(
    stories: DataFrame,
    pattern: str,
    columns: Sequence[str] = ("title", "author"),
    regex: bool = True,
) -> DataFrame:
    """Return ``LISTING_COLUMNS`` for stories where any of ``columns`` contains a match for ``pattern``."""
    return search(stories, columns, pattern, regex).select(*LISTING_COLUMNS)


def headline(stories: DataFrame) -> DataFrame:
    """Return one row of KPIs: story count, average score and comments, distinct author count and maximum score."""
    return stories.selectExpr(
        "count(*) AS stories",
        "avg(score) AS avg_score",
        "avg(comment_count) AS avg_comments",
        "count(DISTINCT author) AS unique_authors",
        "max(score) AS max_score",
    )


def daily_stats(stories: DataFrame) -> DataFrame:
    """Compute the story count and average score per ``posted_day``, excluding null dates."""
    dated_stories = stories.filter("posted_day IS NOT NULL")
    return dated_stories.groupBy("posted_day").agg(
        F.expr("count(*) AS stories"), F.expr("avg(score) AS avg_score")
    )


def per_type(stories: DataFrame) -> DataFrame:
    """Count stories by type, excluding null types."""
    return value_counts(stories, ["story_type"], "stories")


def count_by_score_tier(stories: DataFrame) -> DataFrame:
    """Count stories by ``tier``, as defined in :data:`SCORE_TIERS`."""
    return stories.groupBy(tier("score", SCORE_TIERS, LOWEST_TIER).alias("tier")).agg(
        F.expr("count(*) AS stories")
    )


def score_histogram(stories: DataFrame, bins: int = 30) -> DataFrame:
    """Count non-null scores in up to ``bins`` bins of equal integer width from the minimum; upper edges exclusive."""
    if bins < 1:
        raise ValueError("a histogram has at least one bin")
    scores = stories.filter("score IS NOT NULL").selectExpr("bigint(score) AS score")
    bin_spec = scores.selectExpr(
        f"struct(min(score) AS low, (max(score) - min(score)) div {bins} + 1 AS width)"
    )
    return (
        scores.withColumn("grid", bin_spec.scalar())
        .selectExpr(
            "int((score - grid.low) div grid.width) AS bin", "grid.low", "grid.width"
        )
        .groupBy("bin", "low", "width")
        .count()
        .selectExpr(
            "bin",
            "low + bin * width AS lower_edge",
            "lower_edge + width AS upper_edge",
            "count AS stories",
        )
    )


def scatter_points(stories: DataFrame) -> DataFrame:
    """Select each story's score, comment count and tooltip columns for the scatter plot."""
    return stories.select(
        "hn_id", "score", "comment_count", "title", "author", "domain", "story_type"
    )


def comments_per_point(stories: DataFrame) -> DataFrame:
    """Compute each story's comment-to-score ratio, or null if the score is 0."""
    ratio = safe_divide("comment_count", "score")
    return stories.select(
        "hn_id", "score", "comment_count", ratio.alias("comments_per_point")
    )


def rank_top_stories(stories: DataFrame, k: int = 25) -> DataFrame:
    """Return ``LISTING_COLUMNS`` and a unique rank for the top ``k`` stories by score, sorting null scores last."""
    return numbered_top_k(
        stories.select(*LISTING_COLUMNS), k, F.desc_nulls_last("score"), "hn_id"
    )


def top_stored_stories(stored_stories: DataFrame, k: int = 500) -> DataFrame:
    """Return the top ``k`` stored stories by score with their domain, sorting null scores first."""
    top_stories = top_k(
        stored_stories.drop("ingested_at"), k, F.desc_nulls_first("score"), "hn_id"
    )
    return top_stories.withColumn("domain", link_domain("url"))


def top_authors(stories: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` authors by story count, with their average score and total comments."""
    return (
        stories.filter("author IS NOT NULL")
        .groupBy("author")
        .agg(
            F.expr("count(*) AS stories"),
            F.expr("avg(score) AS avg_score"),
            F.expr("sum(comment_count) AS total_comments"),
        )
        .transform(most_frequent, "author", "stories", k)
    )


def top_domains(stories: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` domains by story count, including ``self``."""
    return most_frequent(
        value_counts(stories, ["domain"], "stories"), "domain", "stories", k
    )


def top_domains_by_score(
    stories: DataFrame, min_score: int = 0, types: Sequence[str] = (), k: int = 15
) -> DataFrame:
    """Return the top ``k`` domains by average score among those with at least one story matching the filter.

    The filter only determines which domains are eligible; metrics are aggregated over all of their stories.
    """
    stats = domain_stats(
        stories, F.bool_or(_filter_condition(min_score, types)).alias("takes_part")
    )
    eligible_domains = stats.filter("takes_part").selectExpr("domain", *DOMAIN_METRICS)
    return top_k(eligible_domains, k, F.desc("domain_avg_score"), "domain")


def _filter_condition(min_score: int, types: Sequence[str]) -> Column:
    meets_min_score = F.col("score") >= min_score
    return (
        meets_min_score & F.col("story_type").isin(list(types))
        if types
        else meets_min_score
    )
