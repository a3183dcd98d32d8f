"""Helpers for computing counts, shares and rollups, and for combining small summaries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollhouse.operators.topk import top_k
from pollhouse.storage.scratch import checkpoint


def create_small_df(
    spark: SparkSession, ddl: str, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few records, such as job metrics. Uses Arrow, so no Python workers are needed."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row. The inputs are computed in parallel."""
    unioned = union_by_name(summaries)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def value_counts(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count the rows for each combination of non-null keys, as ``count_col``."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.expr(f"count(*) AS {count_col}"))
    )


def most_frequent(counts: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest count, breaking ties by ascending key."""
    return top_k(counts, k, F.desc(count), key)


def with_share(
    counts: DataFrame, key: str, count: str, k: int | None = None
) -> DataFrame:
    """Add each row's ``share`` of the total. If ``k`` is set, keep only the top ``k`` rows and use their total."""
    if k is None:
        return counts.withColumn(
            "share", F.try_divide(count, counts.agg(F.sum(count)).scalar())
        )
    total = F.sum(count).over(Window.partitionBy())
    return most_frequent(counts, key, count, k).withColumn(
        "share", F.try_divide(count, total)
    )


def category_share(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Return ``value``, ``count`` and ``share`` for a column's non-null values, or for the ``k`` most frequent."""
    counts = value_counts(df.select(F.col(column).alias("value")), ["value"], "count")
    return with_share(counts, "value", "count", k)


def compute_rollups(
    df: DataFrame, groupings: Sequence[Sequence[str]], *measures: Column
) -> list[DataFrame]:
    """Aggregate ``measures`` in a single scan and shuffle, returning one DataFrame per grouping set.

    Groups with a null key are excluded. The empty grouping set gives the grand total, or no row for empty input.
    """
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))
    aggregated = checkpoint(
        df.groupingSets(groupings, *keys).agg(
            F.grouping_id().alias("_grouping"), *measures
        )
    )

    def select_grouping(grouping: Sequence[str]) -> DataFrame:
        excluded_keys = [key for key in keys if key not in grouping]
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key in excluded_keys
        )
        predicate = " AND ".join(
            [f"_grouping = {grouping_id}", *(f"{key} IS NOT NULL" for key in grouping)]
        )
        return aggregated.where(predicate).drop("_grouping", *excluded_keys)

    return [select_grouping(grouping) for grouping in groupings]
