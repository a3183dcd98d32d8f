"""Queries that run each warehouse job on a copy of a data directory's stored tables and return its output."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pollhouse.dashboard.serving import PAGES, Filters, serve_page
from pollhouse.ingestion.audit import read_poll_audit
from pollhouse.ingestion.polls import LoadOptions
from pollhouse.ingestion.queries import SAMPLE_LOAD_TIME, SAMPLE_LOAD_OPTIONS
from pollhouse.models.catalog import mart_table
from pollhouse.operators.summaries import union_by_name
from pollhouse.plans import incremental
from pollhouse.plans.data_tests import check_warehouse
from pollhouse.plans.ingest import ingest_feeds
from pollhouse.plans.refresh import refresh
from pollhouse.plans.serving import run_sql
from pollhouse.plans.transform import publish_models
from pollhouse.schemas import AUDIT_LOG, EVENTS, STORED_TABLES, STORIES
from pollhouse.sources.event_feed import DEFAULT_PAGES
from pollhouse.sources.story_feed import DEFAULT_STORY_LIMIT
from pollhouse.storage.warehouse import Warehouse

OWNER_ACTIVITY_SQL = """
    SELECT repo_owner, count(*) AS events, count(DISTINCT actor_login) AS unique_actors
    FROM stg_github_events
    WHERE event_type = :kind AND created_at >= :since
    GROUP BY repo_owner
"""
OWNER_ACTIVITY_PARAMETERS = MappingProxyType(
    {"kind": "PullRequestEvent", "since": datetime(2025, 2, 1)}
)
EXAMPLE_FILTERS = Filters(
    event_types=("PushEvent", "IssueCommentEvent"),
    actors=("vorlo-sync[bot]", "quenbuild[bot]", "mirzavel"),
    min_score=50,
    story_types=("story", "ask"),
    search="cache|café|^mirza",
)


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    max_pages: int = DEFAULT_PAGES,
    story_limit: int = DEFAULT_STORY_LIMIT,
) -> DataFrame:
    """Load the saved polls of both feeds and return the audit row for each poll.

    A feed that raised, or whose audit rows could not be written, is reported in a failed row with a null ``poll_id``.
    """
    warehouse = _copy_warehouse(spark, data_dir)
    report_df = ingest_feeds(
        warehouse, data_dir, LoadOptions(max_pages, story_limit, SAMPLE_LOAD_TIME)
    ).report
    failures_df = report_df.filter("error IS NOT NULL OR NOT audited").selectExpr(
        "pipeline",
        "'failed' AS status",
        "nvl(error, 'the audit rows could not be written') AS error_message",
    )
    count_cols = ("records_fetched", "records_inserted", "records_skipped")
    audit_df = read_poll_audit(warehouse).select(
        "pipeline", "poll_id", "source", *count_cols, "status", "error_message"
    )
    return union_by_name([audit_df, failures_df])


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven views and seven marts and return the row count of each."""
    return publish_models(_copy_warehouse(spark, data_dir)).require_success().report


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models, run the data tests on the models and stored tables, and return all results."""
    warehouse = _copy_warehouse(spark, data_dir)
    publish_models(warehouse)
    return check_warehouse(warehouse).report


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, transform and test stages and return the published daily activity mart."""
    warehouse = _copy_warehouse(spark, data_dir)
    refresh(warehouse, data_dir, SAMPLE_LOAD_OPTIONS)
    return mart_table(warehouse, "mart_combined_activity").read()


def serve_dashboard(
    spark: SparkSession, data_dir: str, filters: Filters = EXAMPLE_FILTERS
) -> DataFrame:
    """Load both feeds and serve all four dashboard pages, before and after building the marts."""
    warehouse = _copy_warehouse(spark, data_dir)

    def serve_all_pages(scenario: str) -> list[DataFrame]:
        return [
            serve_page(warehouse, page, filters).selectExpr(
                f"'{scenario}' AS situation", f"'{page}' AS page", "*"
            )
            for page in PAGES
        ]

    ingest_feeds(warehouse, data_dir, SAMPLE_LOAD_OPTIONS)
    raw_dfs = serve_all_pages("raw")
    publish_models(warehouse).require_success()
    # Exclude the record counts of the latest runs because they depend on wall-clock time.
    return union_by_name(raw_dfs + serve_all_pages("mart")).filter(
        "figure NOT IN ('records_fetched', 'records_inserted')"
    )


def incremental_github_summary(
    spark: SparkSession, data_dir: str, loaded_since: datetime = datetime(2025, 3, 31)
) -> DataFrame:
    """Build the daily summary as of ``loaded_since``, then incrementally update it with the events loaded since."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS)
    incremental.build_summary_as_of(warehouse, loaded_since)
    return incremental.update_summary(warehouse, loaded_since)


def sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = OWNER_ACTIVITY_SQL,
    parameters: Mapping[str, Any] = OWNER_ACTIVITY_PARAMETERS,
) -> DataFrame:
    """Run SQL against the models. The default query returns pull request activity per repository owner."""
    return run_sql(
        Warehouse.copy_of(spark, data_dir, *STORED_TABLES), statement, parameters
    )


def _copy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.copy_of(spark, data_dir, EVENTS, STORIES, AUDIT_LOG)
