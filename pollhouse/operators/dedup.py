"""Deduplication by key. Uses aggregates, so partial aggregation removes duplicates before each shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. Nulls sort first."""
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key. Nulls sort first."""
    return _deduplicate(df, keys, order_by, F.max_by)


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], seq_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true when a row with a smaller ``seq_col`` has the same key.

    ``seq_col`` must be unique. First occurrences are joined back on it rather than on the key to avoid join skew.
    """
    first_occurrences = (
        df.groupBy(*keys)
        .agg(F.min(seq_col).alias(seq_col))
        .selectExpr(seq_col, f"false AS {flag_col}")
    )
    return df.join(first_occurrences, seq_col, "left").fillna({flag_col: True})


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, without a shuffle or state. Duplicates across batches remain.

    In a streaming query, ``dropDuplicates`` sends all duplicates of a row to one task. This supplies the partial
    aggregation that it gets in a batch query.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    selected_row = agg_func(
        F.struct(*(name for name in columns if name not in keys)), F.struct(*order_by)
    )
    grouped = df.groupBy(*keys).agg(selected_row.alias("chosen"))
    return grouped.selectExpr(
        *(name if name in keys else f"chosen.{name}" for name in columns)
    )
