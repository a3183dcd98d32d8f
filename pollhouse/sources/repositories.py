"""Lookups against the repository metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.text import matches, quote_pattern
from pollhouse.operators.dedup import keep_last
from pollhouse.operators.topk import top_k


def get_latest_repos(repos_df: DataFrame) -> DataFrame:
    """Deduplicate reused repository names, keeping the latest ``updated_at``, then the highest ``repo_id``."""
    return keep_last(repos_df, ["repo_name"], ["updated_at", "repo_id"])


def repo_details(df: DataFrame, repos_df: DataFrame) -> DataFrame:
    """Return the metadata for each distinct non-null ``repo_name`` in ``df``, with nulls for unmatched names."""
    names_df = df.select("repo_name").filter("repo_name IS NOT NULL").distinct()
    return names_df.join(
        get_latest_repos(repos_df.drop("ingested_at")), "repo_name", "left"
    )


def top_repos_by_stars(
    repos_df: DataFrame, language: str = "", k: int = 30, star_threshold: int = 100
) -> DataFrame:
    """Return the top ``k`` repositories by stars, filtered by ``language`` (case-insensitive) unless it is empty."""
    filtered_df = repos_df.filter(F.col("stars") > star_threshold)
    if language:
        filtered_df = filtered_df.filter(
            matches("language", rf"\A{quote_pattern(language)}\z")
        )
    columns = (
        "repo_id",
        "repo_name",
        "owner",
        "language",
        "stars",
        "forks",
        "html_url",
    )
    return top_k(filtered_df.select(*columns), k, F.desc("stars"), "repo_id")
