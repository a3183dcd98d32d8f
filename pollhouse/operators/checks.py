"""Not-null and uniqueness checks for any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.summaries import value_counts


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column in one scan, returning ``column_name``, ``checked_rows``, ``failures`` and ``passed``."""
    map_entries = ", ".join(f"'{name}', count(*) - count(`{name}`)" for name in columns)
    return (
        df.selectExpr("count(*) AS checked_rows", f"map({map_entries}) AS by_column")
        .selectExpr("checked_rows", "explode(by_column) AS (column_name, failures)")
        .selectExpr("column_name", "checked_rows", "failures", "failures = 0 AS passed")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return ``column_name``, ``value`` (cast to string) and ``occurrences`` for each duplicated non-null value."""
    duplicates = value_counts(df, [column], "occurrences").filter("occurrences > 1")
    return duplicates.select(
        F.lit(column).alias("column_name"),
        F.expr(f"string(`{column}`) AS value"),
        "occurrences",
    )


def count_failures(
    df: DataFrame, not_null_cols: Sequence[str], unique_col: str | None = None
) -> list[int]:
    """Count nulls in each of ``not_null_cols``, followed by duplicated values in ``unique_col``, in one scan."""
    null_counts = [
        F.expr(f"count_if(`{name}` IS NULL) AS nulls_{index}")
        for index, name in enumerate(not_null_cols)
    ]
    if unique_col is None:
        return list(df.agg(*null_counts).first())
    counts_by_value = df.groupBy(unique_col).agg(
        F.expr(f"count(`{unique_col}`) AS copies"), *null_counts
    )
    total_nulls = (f"nvl(sum(nulls_{index}), 0)" for index in range(len(not_null_cols)))
    return list(
        counts_by_value.selectExpr(*total_nulls, "count_if(copies > 1)").first()
    )
