"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names, where they outlive executors."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_FOLDER_LOCK = threading.Lock()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="pollhouse-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
                )
            checkpoint_dir = Path(_local_folder().name).as_uri()
        # Spark only reads this config at startup, so apply later changes explicitly.
        if (
            not active_dir
            or urlparse(checkpoint_dir).path.rstrip("/") not in active_dir
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`checkpoint`, but also return SQL aggregates computed in the same pass."""
    # Avoid the equivalent Observation API: in Spark 4.1 it breaks MLlib models for the whole session.
    observed_df = rows.observe(
        "totals", *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    checkpointed_df = checkpoint(observed_df)
    return checkpointed_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("totals").json()
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it recursively on exit."""
    temp_dir = new_folder(spark, label)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame as a temporary Parquet table that is deleted on exit.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "staged") as staging_dir:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(files.escape_glob(staging_dir))
