"""Change detection for merging a batch into a keyed table.

The target table is first filtered to the batch's keys. Spark broadcasts those if they fit its broadcast threshold,
so a small load scans a large table without shuffling it; a backfill uses a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_IN_LIST_SIZE = 2000


def collect_distinct_if_small(df: DataFrame, int_expr: str) -> list[int] | None:
    """Collect the distinct non-null values of a SQL expression, or return None if there are too many for an IN list."""
    values = (
        df.selectExpr(f"{int_expr} AS value")
        .dropna()
        .distinct()
        .limit(_MAX_IN_LIST_SIZE + 1)
        .collect()
    )
    return [value for (value,) in values] if len(values) <= _MAX_IN_LIST_SIZE else None


def build_in_predicate(int_expr: str, values: Collection[int]) -> str:
    """Build a SQL IN predicate. If ``int_expr`` is a plain column, it is pushed down to the Parquet scan."""
    return (
        f"({int_expr} IN ({', '.join(f'{value}L' for value in sorted(values))}))"
        if values
        else "false"
    )


def find_existing_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in the batch."""
    return target.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def find_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target. Only the target's key columns are read."""
    return batch.join(
        find_existing_rows(target.select(*keys), batch, keys), list(keys), "left_anti"
    )


def compute_upserts(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str,
    mutable_cols: Sequence[str],
    version: str,
    stamp: str,
) -> DataFrame:
    """Return the new state of every key the batch changes, as if its rows were applied in ``order_by`` order.

    ``mutable_cols`` come from the key's last batch row. Other columns come from the target row, nulls included,
    or from the first batch row for inserts, which ``is_new`` flags. A key is skipped if its target ``version`` is
    higher than the batch's, or equal with no change other than to ``stamp``. A null version always applies.
    """
    fixed_cols = [
        name for name in target.columns if name not in (*keys, *mutable_cols, version)
    ]
    incoming = batch.groupBy(*keys).agg(
        F.min_by(F.struct(*fixed_cols), order_by).alias("first_row"),
        F.max_by(F.struct(*mutable_cols, version), order_by).alias("last_row"),
    )
    tracked_cols = [name for name in mutable_cols if name != stamp]
    existing = find_existing_rows(target, batch, keys).select(
        *keys, F.struct(*fixed_cols).alias("stored_row"), version, *tracked_cols
    )
    unchanged = " AND ".join(f"last_row.{name} <=> {name}" for name in tracked_cols)
    return (
        incoming.join(existing, list(keys), "left")
        .filter(
            f"(last_row.{version} < {version} OR last_row.{version} = {version} AND {unchanged}) IS NOT TRUE"
        )
        .selectExpr(
            *keys,
            *(
                f"coalesce(stored_row, first_row).{name} AS {name}"
                for name in fixed_cols
            ),
            *(f"last_row.{name}" for name in mutable_cols),
            f"coalesce(last_row.{version}, {version}) AS {version}",
            "stored_row IS NULL AS is_new",
        )
    )
