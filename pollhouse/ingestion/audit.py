"""Audit logging with one row per poll or load. A failed audit write never fails the load itself."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import time_literal, utc_now
from pollhouse.ingestion.feeds import Feed
from pollhouse.schemas import AUDIT_LOG
from pollhouse.storage.table import ParquetTable
from pollhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("fetched", "inserted", "skipped")


def log_polls(
    warehouse: Warehouse,
    feed: Feed,
    metrics_df: DataFrame,
    started_at: datetime,
    polls: str,
) -> bool:
    """Upsert one audit row per poll and return whether the write succeeded.

    ``metrics_df`` has ``poll_id``, ``fetched``, ``inserted``, ``skipped`` and ``error_message``. The row id is a
    hash of the feed name and poll id, so reloading a poll does not create a duplicate. ``polls`` is a SQL
    predicate on ``poll_id`` that limits the scan of existing rows and must match every poll in ``metrics_df``.
    """
    keyed_df = metrics_df.withColumn("id", F.xxhash64(F.lit(feed.name), "poll_id"))
    return _write_audit_log(
        warehouse,
        feed,
        keyed_df,
        started_at,
        write=partial(_upsert_changed_rows, polls),
    )


def log_load(
    warehouse: Warehouse,
    feed: Feed,
    started_at: datetime,
    *,
    fetched: int = 0,
    inserted: int = 0,
    skipped: int = 0,
    error_message: str | None = None,
) -> bool:
    """Append an audit row for a non-poll load and return True if written. ``error_message`` marks the load failed."""
    metrics_df = warehouse.spark.sql(
        """
        SELECT xxhash64(:run) AS id, bigint(NULL) AS poll_id, string(:error) AS error_message,
               :fetched AS fetched, :inserted AS inserted, :skipped AS skipped
        """,
        {
            "run": uuid.uuid4().hex,
            "error": error_message,
            "fetched": fetched,
            "inserted": inserted,
            "skipped": skipped,
        },
    )
    return _write_audit_log(
        warehouse, feed, metrics_df, started_at, write=ParquetTable.append
    )


def read_poll_audit(warehouse: Warehouse) -> DataFrame:
    """Read the audit rows that have a ``poll_id``."""
    return warehouse.table(AUDIT_LOG).read().filter("poll_id IS NOT NULL")


def _upsert_changed_rows(polls: str, table: ParquetTable, rows: DataFrame) -> DataFrame:
    """Upsert only new or changed rows, so an identical replay preserves the original timestamps."""
    comparison_columns = [
        "id",
        "status",
        *(f"records_{column}" for column in _COUNT_COLUMNS),
    ]
    return table.upsert(
        rows.join(table.read().filter(polls), comparison_columns, "left_anti")
    )


def _write_audit_log(
    warehouse: Warehouse,
    feed: Feed,
    metrics_df: DataFrame,
    started_at: datetime,
    write: Callable[[ParquetTable, DataFrame], DataFrame],
) -> bool:
    audit_df = metrics_df.selectExpr(
        "id",
        "poll_id",
        f"'{feed.name}' AS pipeline",
        f"'{feed.origin}' AS source",
        *(
            f"try_cast({column} AS int) AS records_{column}"
            for column in _COUNT_COLUMNS
        ),
        "if(error_message IS NULL, 'success', 'failed') AS status",
        "error_message",
    ).withColumns(
        {"started_at": time_literal(started_at), "finished_at": time_literal(utc_now())}
    )
    try:
        write(warehouse.table(AUDIT_LOG), audit_df)
    except Exception:
        logger.exception("could not write the audit rows of %s", feed.name)
        return False
    return True
