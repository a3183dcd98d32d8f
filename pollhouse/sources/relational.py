"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

logger = logging.getLogger(__name__)

WRITE_ATTEMPTS = 3

# Session config prefix for the database connection: url, plus any other JDBC option such as user and password.
SETTINGS_PREFIX = "spark.pollhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC database that is reachable from every executor.

    ``options`` (credentials, column types, etc.) are passed to Spark's JDBC source. ``connections`` is the maximum
    number of concurrent connections. Table names are treated as raw SQL and are not escaped.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 5000

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by the ``spark.pollhouse.jdbc.*`` settings, or None if no URL is set."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession, label: str) -> Database:
        """Return an in-memory test database, one per ``label``. It is only accessible from the driver JVM."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"executors cannot see an embedded database; name a shared one in {SETTINGS_PREFIX}url"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", os.devnull
        )
        return cls(
            spark,
            f"jdbc:derby:memory:trial_{hashlib.sha256(str(label).encode()).hexdigest()[:16]};create=true",
        )

    def write(self, df: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``df``.

        Tasks commit independently, so a task retried after its commit writes duplicate rows. The row count is
        therefore verified afterwards, and the write is retried on a mismatch.
        """
        expected_count = df.count()
        writer = df.repartition(self.connections).write.format("jdbc").mode("overwrite")
        writer = writer.options(
            url=self.url, dbtable=table, batchsize=self.rows_per_trip
        ).options(**self.options)
        for _ in range(WRITE_ATTEMPTS):
            writer.save()
            (actual_count,) = self._ask(f"SELECT COUNT(*) AS stored_rows FROM {table}")
            if actual_count == expected_count:
                return
            logger.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows written to it"
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read ``table`` with NTZ timestamps. ``split_by`` is an integer partition column for parallel reads."""
        reader = self._reader().option("dbtable", table)
        if split_by:
            dialects = getattr(
                self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
            )
            column = dialects.get(self.url).quoteIdentifier(split_by)
            low, high = self._ask(
                f"SELECT MIN({column}) AS low_end, MAX({column}) AS high_end FROM {table}"
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=int(low),
                    upperBound=int(high),
                    numPartitions=self.connections,
                )
        return reader.load()

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.rows_per_trip
        )
        return reader.option("preferTimestampNTZ", True).options(**self.options)

    def _ask(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()
