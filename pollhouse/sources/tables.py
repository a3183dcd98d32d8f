"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollhouse.schemas import TableSpec
from pollhouse.storage.files import escape_glob, exists, stream_pattern, stream_reader


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the table's ``NAME.parquet`` path in ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(spec.ddl()).parquet(
        escape_glob(table_path(data_dir, spec))
    )


def read_table_or_empty(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist yet."""
    if exists(spark, table_path(data_dir, spec)):
        return read_table(spark, data_dir, spec)
    return spark.createDataFrame([], spec.ddl()).limit(0)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream that processes each file once, oldest first."""
    reader = stream_reader(spark, files_per_batch).schema(spec.ddl())
    return reader.parquet(stream_pattern(table_path(data_dir, spec)))
