"""Incremental refresh of the daily summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import day_of, time_literal
from pollhouse.models import marts
from pollhouse.models.catalog import compute_model, mart_table
from pollhouse.models.intermediate import attributed_events
from pollhouse.models.staging import staged_events
from pollhouse.schemas import EVENTS
from pollhouse.storage.scratch import checkpoint
from pollhouse.storage.warehouse import Warehouse

SUMMARY = "mart_github_summary"


def build_summary_as_of(warehouse: Warehouse, cutoff: datetime) -> None:
    """Rebuild the summary from events ingested before ``cutoff`` or with a null ingestion time."""
    ingested_since_cutoff = F.col("ingested_at") >= time_literal(cutoff)
    events = compute_model(warehouse, "stg_github_events").filter(
        ~ingested_since_cutoff | F.isnull("ingested_at")
    )
    mart_table(warehouse, SUMMARY).replace(marts.github_summary(events))


def update_summary(warehouse: Warehouse, loaded_since: datetime) -> DataFrame:
    """Recompute and upsert the summary for only the creation dates of events loaded since ``loaded_since``.

    Distinct counts are not additive, so each affected day is recomputed from all its events, which also makes the
    update idempotent. If the summary does not exist yet, all days are built. Returns the whole summary, where
    ``refreshed`` flags the days upserted since its last full write.
    """
    table = mart_table(warehouse, SUMMARY)
    events = (
        _read_affected_days(warehouse, loaded_since)
        if table.exists()
        else compute_model(warehouse, "stg_github_events")
    )
    table.upsert(marts.github_summary(events))
    return table.read(flag_upserts="refreshed")


def _read_affected_days(warehouse: Warehouse, loaded_since: datetime) -> DataFrame:
    """Read all staged events for the days that have new events. Both scans prune files that are too old to match."""
    since = time_literal(loaded_since)
    new_events = warehouse.read_from_day(EVENTS, "ingested_at", day_of(since)).filter(
        F.col("ingested_at") >= since
    )
    days = checkpoint(
        attributed_events(new_events)
        .selectExpr("to_date(created_at) AS touched_day")
        .distinct()
    )
    recent_events = warehouse.read_from_day(
        EVENTS, "created_at", days.agg(F.min("touched_day")).scalar()
    )
    # Safe to broadcast: there is at most one row per calendar day.
    return staged_events(recent_events).join(
        F.broadcast(days), F.expr("to_date(created_at) = touched_day"), "left_semi"
    )
