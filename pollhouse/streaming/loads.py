"""Streaming ingestion of polls, including late and out-of-order responses.

The stream only identifies polls with newly landed responses. Each micro-batch loads those polls from all of their
saved responses, so the only state is the stored tables and the list of processed files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from pollhouse.ingestion.feeds import Feed
from pollhouse.ingestion.polls import LoadOptions, PollLoadResult, load_saved_polls
from pollhouse.sources.tables import stream_table
from pollhouse.storage.warehouse import Warehouse
from pollhouse.streaming.runner import RunningStream, start_stream


def require_audit(load: PollLoadResult) -> None:
    """Fail the batch if its audit write failed, so a restart retries it. Committed batches are never replayed."""
    if not load.audited:
        raise RuntimeError(
            f"the polls of {load.feed} are stored, but their audit rows could not be written"
        )


def stream_polls(
    warehouse: Warehouse,
    feed: Feed,
    landing_dir: str,
    options: LoadOptions = LoadOptions(),
    interval: str | None = None,
    files_per_batch: int | None = None,
    on_load: Callable[[PollLoadResult], None] = require_audit,
) -> RunningStream:
    """Stream files from ``landing_dir`` into the feed's table, calling ``on_load`` with each load result."""
    response_dfs = (
        stream_table(warehouse.spark, landing_dir, spec, files_per_batch)
        for spec in feed.responses
    )
    poll_ids_df = reduce(DataFrame.union, (df.select("poll_id") for df in response_dfs))

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        on_load(load_saved_polls(warehouse, feed, landing_dir, options, batch_df))

    query = start_stream(
        warehouse, f"{feed.name}_landings", poll_ids_df, load_batch, interval
    )
    return RunningStream(query, lambda: warehouse.read(feed.table))
