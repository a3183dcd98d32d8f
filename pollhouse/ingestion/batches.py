"""Load flat batches, rejecting rows that violate table constraints and loading the rest."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import utc_now
from pollhouse.ingestion import audit
from pollhouse.ingestion.constraints import conform, refusal
from pollhouse.ingestion.feeds import Feed
from pollhouse.ingestion.writers import upsert_feed_rows
from pollhouse.session import describe_error, run_concurrently
from pollhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a batch load, where ``batch_rows = refused + inserted + skipped``.

    ``updated`` counts the skipped rows that were applied as updates, whether or not a value changed.
    """

    target: str
    batch_rows: int
    refused: int
    inserted: int
    skipped: int
    updated: int


def load_batch(
    warehouse: Warehouse,
    feed: Feed,
    batch: DataFrame,
    load_time: datetime | None = None,
) -> LoadCounts:
    """Load a batch in ``seq`` order. It must contain ``seq`` and may have any subset of the table's columns.

    Existing events are never updated. For existing stories, only the score, comment count and load time are updated.
    Reloading the same batch inserts no rows.
    """
    checked_df = conform(batch, feed.table, load_time or utc_now(), "seq").withColumn(
        "refusal", refusal(feed.table)
    )
    valid_df = checked_df.filter("refusal IS NULL").drop("refusal")
    inserted, (batch_rows, rejected) = run_concurrently(
        warehouse.spark,
        lambda: upsert_feed_rows(
            warehouse, feed, valid_df, "seq", poll_id=F.expr("bigint(NULL)")
        ).count(),
        checked_df.selectExpr("count(*)", "count(refusal)").first,
    )
    skipped = batch_rows - rejected - inserted
    counts = LoadCounts(
        feed.table.name,
        batch_rows,
        rejected,
        inserted,
        skipped,
        skipped if feed.mutable else 0,
    )
    logger.info("%s", counts)
    return counts


def load_batch_audited(
    warehouse: Warehouse,
    feed: Feed,
    batch: DataFrame,
    load_time: datetime | None = None,
) -> LoadCounts:
    """Run :func:`load_batch` and write one audit row, whether the load succeeds or raises."""
    started_at = utc_now()
    try:
        counts = load_batch(warehouse, feed, batch, load_time)
    except Exception as error:
        audit.log_load(warehouse, feed, started_at, error_message=describe_error(error))
        raise
    audit.log_load(
        warehouse,
        feed,
        started_at,
        fetched=counts.batch_rows,
        inserted=counts.inserted,
        skipped=counts.skipped,
    )
    return counts
