"""Skew-aware joins of per-key aggregates back to their source rows.

Adaptive query execution (AQE) does not split a skewed join whose other side has just been aggregated on the join
key, which is always the case here. :class:`Lookup` measures that side and chooses the join strategy itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.storage.scratch import checkpoint_with_metrics

# A key is salted once its rows exceed this fraction of an average shuffle partition.
_HOT_KEY_FRACTION = 0.25


class Lookup:
    """A lookup table with one row per ``key``, checkpointed and measured on construction.

    The ``weight`` column holds the key's row count on the other side of the join. A lookup within the session's
    broadcast threshold is broadcast, which avoids shuffling that side. A larger one is joined on key
    and salt, with only the hot keys salted.

    Attributes:
        rows: The checkpointed lookup DataFrame.
        size: Its row count.
    """

    def __init__(self, lookup_df: DataFrame, key: str, weight: str) -> None:
        spark = lookup_df.sparkSession
        self.rows, metrics = checkpoint_with_metrics(
            lookup_df,
            size="count(*)",
            weight=f"nvl(sum({weight}), 0)",
            bytes=_total_bytes(lookup_df),
        )
        self.size = metrics["size"]
        self._key, self._weight = key, weight
        self._fits_broadcast = metrics["bytes"] <= _broadcast_threshold(spark)
        partitions = _shuffle_partitions(spark)
        self._rows_per_salt = (
            int(metrics["weight"] * _HOT_KEY_FRACTION / partitions) + 1
        )

    def salts(self, weight: str) -> str:
        """Return a SQL expression for the number of salt buckets for a key with ``weight`` rows.

        Fewer than ``partitions / _HOT_KEY_FRACTION`` keys can have multiple buckets, regardless of data size.
        """
        return f"int(({weight} - 1) div {self._rows_per_salt} + 1)"

    def attach(
        self, rows: DataFrame, *columns: str, spread_by: str, on: str | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup where ``on`` equals its key, adding ``columns`` (SQL over the lookup).

        The join is null-safe, and the lookup must contain every key in ``rows``. The salt is derived from
        ``spread_by``, a SQL expression over ``rows`` with high cardinality per key, such as a row id.
        """
        on = on or self._key
        key = f"{self._key} AS _key"
        if self._fits_broadcast:
            return rows.join(
                F.broadcast(self.rows.selectExpr(key, *columns)),
                F.expr(f"{on} <=> _key"),
            ).drop("_key")

        salts = self.salts(self._weight)
        hot_keys = self.rows.selectExpr(key, f"{salts} AS _salts").filter("_salts > 1")
        salted = (
            rows.join(F.broadcast(hot_keys), F.expr(f"{on} <=> _key"), "left")
            .withColumn("_row_salt", F.expr(f"nvl(pmod(hash({spread_by}), _salts), 0)"))
            .drop("_key", "_salts")
        )
        exploded = self.rows.selectExpr(
            key, f"explode(sequence(0, {salts} - 1)) AS _salt", *columns
        ).hint("merge")
        return salted.join(
            exploded, F.expr(f"{on} <=> _key AND _row_salt = _salt")
        ).drop("_key", "_salt", "_row_salt")


def checkpoint_sized(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Eagerly checkpoint ``rows``, returning the result and whether it fits the session's broadcast threshold."""
    checkpointed, metrics = checkpoint_with_metrics(rows, bytes=_total_bytes(rows))
    return checkpointed, metrics["bytes"] <= _broadcast_threshold(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and add a broadcast hint if the result fits the session's broadcast threshold.

    Larger DataFrames get a sort-merge join with a plain shuffle of both sides, so AQE can split skewed partitions.
    """
    checkpointed, fits_broadcast = checkpoint_sized(rows)
    return checkpointed.hint("broadcast" if fits_broadcast else "merge")


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _total_bytes(rows: DataFrame) -> str:
    """Return a SQL aggregate that estimates the uncompressed size of a DataFrame with a flat schema."""
    fixed_bytes = str(8 * (len(rows.columns) + 1))
    string_bytes = (
        f"nvl(octet_length({name}), 0)"
        for name, sql_type in rows.dtypes
        if sql_type == "string"
    )
    return f"nvl(sum({' + '.join([fixed_bytes, *string_bytes])}), 0)"
