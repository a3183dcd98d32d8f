"""Write strategies for keyed tables. Each is a single atomic write whose cost scales with the batch size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pollhouse.ingestion.feeds import Feed
from pollhouse.operators.dedup import keep_first
from pollhouse.operators.merge import (
    find_new_rows,
    collect_distinct_if_small,
    compute_upserts,
)
from pollhouse.storage.table import ParquetTable
from pollhouse.storage.warehouse import Warehouse


def read_matching_buckets(table: ParquetTable, df: DataFrame) -> DataFrame:
    """Read only the buckets that can contain the keys in ``df``, or the whole table for a backfill."""
    return table.read(collect_distinct_if_small(df, table.bucket))


def insert_if_absent(table: ParquetTable, df: DataFrame) -> DataFrame:
    """Append and return the rows whose key is not already in the table. Expects one row per key."""
    return table.append(find_new_rows(table.read(), df, table.key))


def upsert_feed_rows(
    warehouse: Warehouse, feed: Feed, df: DataFrame, order_col: str, poll_id: Column
) -> DataFrame:
    """Upsert conformed rows into the feed's table as if applied sequentially by ``order_col``.

    New keys are inserted, and existing keys have the feed's mutable columns updated, if any. ``poll_id`` is
    each row's source poll, or null, and is stored as lineage. Returns the inserted rows.
    """
    table = warehouse.table(feed.table)
    lineage = {field.name: poll_id for field in feed.table.lineage}
    existing_df = read_matching_buckets(table, df).select(*feed.table.columns, *lineage)
    df = df.withColumns(lineage)
    if not feed.mutable:
        return table.append(
            find_new_rows(
                existing_df, keep_first(df, table.key, [order_col]), table.key
            )
        )
    changes = compute_upserts(
        existing_df,
        df,
        table.key,
        order_col,
        feed.mutable,
        version="last_poll_id",
        stamp="ingested_at",
    )
    table.create()
    return table.upsert(changes).filter("is_new").drop("is_new")
