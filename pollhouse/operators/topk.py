"""Top-k selection. Each task computes a local top k first, so no task receives more than k rows from another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName

# Per-partition results are merged on a single node. Large scans are coalesced to cap that at about this many rows.
_MERGED_ROWS = 5_000_000


def top_k(rows: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order``, which should end with a unique column as a tiebreaker."""
    max_partitions = max(
        _MERGED_ROWS // max(k, 1), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.coalesce(max_partitions).orderBy(*order).limit(k)


def numbered_top_k(rows: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return :func:`top_k` with a leading 1-based ``position`` column. The window runs over only those ``k`` rows."""
    return top_k(rows, k, *order).select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], k: int, *order: ColumnOrName
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit before the shuffle for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def top_ranked(rows: DataFrame, column: str, k: int, rank_col: str) -> DataFrame:
    """Rank rows by ``column``, descending with nulls first, and keep those whose ``rank_col`` is at most ``k``.

    Ties can produce any number of rows, but at most ``k`` distinct values. Only those values are ranked and
    broadcast, so the tied rows are not shuffled.
    """
    order = F.desc_nulls_first("_value")
    preceding_count = F.sum("count").over(
        Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    values = top_k(rows.groupBy(F.col(column).alias("_value")).count(), k, order)
    ranked = values.select(
        "_value", (F.zeroifnull(preceding_count) + 1).alias(rank_col)
    ).filter(F.col(rank_col) <= k)
    return rows.join(F.broadcast(ranked), F.expr(f"{column} <=> _value")).drop("_value")


def filter_top_k_groups(rows: DataFrame, key: str, k: int) -> DataFrame:
    """Return all rows for the ``k`` most frequent keys, breaking ties by ascending key with nulls last.

    Row counts are cheap to pre-aggregate and distinct counts are not, so reports use this to filter to the top keys
    before computing detailed metrics.
    """
    counts = rows.groupBy(F.col(key).alias("_key")).count()
    top_keys = top_k(counts, k, F.desc("count"), F.asc_nulls_last("_key"))
    return rows.join(F.broadcast(top_keys), F.expr(f"{key} <=> _key"), "left_semi")
