"""Helpers for starting streaming queries that write to a warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pollhouse.storage.warehouse import Warehouse

# State is never evicted and would outgrow the heap, so keep it on disk in RocksDB. Changelog checkpointing uploads
# only each batch's changes, and disabling row count tracking avoids a read before every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a ``read`` function for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Wait for the query to terminate and return its output table. Raises if the query failed."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``process_batch``, resuming from the checkpoint for ``name``.

    A batch can be replayed after a restart, so ``process_batch`` must be idempotent. With a trigger ``interval`` such
    as ``"30 minutes"`` the query runs until stopped; otherwise it processes all available data and terminates.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.progress_folder(name)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, _temporary_defaults(df.sparkSession, STATE_STORE_DEFAULTS):
        return writer.foreachBatch(process_batch).start()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a streaming query inherits them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
