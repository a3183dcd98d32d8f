"""Populate the repository table from the event table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import utc_now
from pollhouse.ingestion.constraints import conform, refusal
from pollhouse.ingestion.writers import insert_if_absent
from pollhouse.schemas import EVENTS, REPOS
from pollhouse.storage.scratch import staged
from pollhouse.storage.warehouse import Warehouse


def load_repos_from_events(
    warehouse: Warehouse, load_time: datetime | None = None
) -> DataFrame:
    """Insert new repositories referenced by events and return the inserted rows.

    Each name comes from the repository's latest event, treating null timestamps as oldest and breaking ties by name
    ascending. Repositories whose name or owner is too long are rejected. Existing rows are never updated.
    """
    recency_sort_key = (
        "timestampdiff(MICROSECOND, created_at, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    repos_df = (
        warehouse.read(EVENTS)
        .filter("repo_id IS NOT NULL AND repo_name IS NOT NULL")
        .groupBy("repo_id", "repo_name")
        .agg(F.max("created_at").alias("created_at"))
        .groupBy("repo_id")
        .agg(
            F.expr(
                f"min((created_at IS NULL, {recency_sort_key}, repo_name)).repo_name AS repo_name"
            )
        )
        .withColumn("owner", F.substring_index("repo_name", "/", 1))
    )
    with staged(
        conform(repos_df, REPOS, load_time or utc_now()).filter(refusal(REPOS).isNull())
    ) as valid_df:
        return insert_if_absent(warehouse.table(REPOS), valid_df)
