"""Collapse repeated observations into versions, as in a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.storage.scratch import checkpoint


def collapse_into_versions(
    observations: DataFrame,
    key: str,
    order_by: str,
    time_col: str,
    columns: Sequence[str],
    block_bits: int = 16,
) -> DataFrame:
    """Return one row for each run of a key's consecutive observations in which ``columns`` are unchanged.

    Each row has a 1-based ``version``, the tracked columns, the number of ``observations``, the first observation's
    order and time as ``from_<order_by>`` and ``valid_from``, and the next version's start time as ``valid_to``.

    ``order_by`` must be an integer that is unique within a key, and ``time_col`` must not be null. A key may have any
    number of observations, so changes are detected within blocks of ``2 ** block_bits`` order values. Only the first
    and last row of each block feed the per-key window, which numbers the versions across block boundaries.
    """
    block_window = f"OVER (PARTITION BY {key}, block ORDER BY {order_by})"
    key_window = f"OVER (PARTITION BY {key} ORDER BY block)"
    with_changes = checkpoint(
        observations.selectExpr(
            key,
            order_by,
            time_col,
            f"struct({', '.join(columns)}) AS state",
            f"shiftright({order_by}, {block_bits}) AS block",
        )
        .selectExpr(
            "*",
            f"state <> lag(state) {block_window} AS changed",
            f"lead({time_col}) {block_window} AS next_time",
        )
        .selectExpr("*", f"count_if(changed) {block_window} AS changes")
    )
    block_boundaries = (
        with_changes.filter("changed IS NULL OR next_time IS NULL")
        .groupBy(key, "block")
        .agg(
            F.expr(f"min_by(state, {order_by}) AS first_state"),
            F.expr(f"max_by(state, {order_by}) AS last_state"),
            F.expr(f"min_by({time_col}, {order_by}) AS first_time"),
            F.expr("max(changes) AS changes"),
        )
        .selectExpr(
            "*",
            f"int(first_state IS DISTINCT FROM lag(last_state) {key_window}) AS opens",
        )
        .selectExpr(
            key,
            "block",
            f"sum(opens + changes) {key_window} - changes AS first_version",
            f"lead(first_time) {key_window} AS next_block_time",
        )
    )
    return (
        with_changes.join(block_boundaries, [key, "block"])
        .selectExpr("*", "state.*", "int(first_version + changes) AS version")
        .groupBy(key, "version", *columns)
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(f"min({order_by}) AS from_{order_by}"),
            F.expr(f"min_by({time_col}, {order_by}) AS valid_from"),
            F.expr(f"max_by(nvl(next_time, next_block_time), {order_by}) AS valid_to"),
        )
    )
