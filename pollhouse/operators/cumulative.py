"""Running totals and global ranks that avoid putting all of a key's rows in a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.operators.lookup import Lookup

# 32-bit values fall into at most 2**16 + 1 blocks of at most 2**16 distinct values each.
_RANK_BLOCK_BITS = 16


def add_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add that column's running total per key, excluding the current row.

    ``block`` splits the rows into contiguous ranges and must be non-decreasing in ``order_cols``. Rows are summed
    within each block, so the per-key window only processes block totals. Keys and blocks must not be null.
    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(column).over(window))

    df = df.withColumn("_block", block)
    block_key = [*keys, "_block"]
    offsets = (
        df.groupBy(*block_key)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .select(
            *block_key,
            *(sum_preceding(name, keys, ["_block"]).alias(name) for name in totals),
        )
    )
    return (
        df.join(offsets, block_key)
        .withColumns(
            {
                name: F.col(name) + sum_preceding(column, block_key, order_cols)
                for name, column in totals.items()
            }
        )
        .drop("_block")
    )


def with_descending_ranks(
    df: DataFrame, ranks: Mapping[str, str], spread_by: str
) -> DataFrame:
    """For each ``name: column`` in ``ranks``, add the row's global rank by that 32-bit column.

    Equivalent to ``rank() OVER (ORDER BY column DESC NULLS FIRST)``, but sorts only the distinct values.
    Their ranks are computed eagerly, in one pass for all columns, and joined back.
    """
    sort_keys = {
        name: f"nvl(-bigint({column}), {-(2**31)}L)" for name, column in ranks.items()
    }
    counts = (
        df.selectExpr(
            f"posexplode(array({', '.join(sort_keys.values())})) AS (measure, place)"
        )
        .groupBy("place")
        .agg(
            *(
                F.expr(f"count_if(measure = {index}) AS {name}_rows")
                for index, name in enumerate(ranks)
            )
        )
    )
    count_cols = {name: f"{name}_rows" for name in ranks}
    preceding_counts = add_preceding_sums(
        counts, [], ["place"], F.shiftright("place", _RANK_BLOCK_BITS), count_cols
    )
    weight_expr = " + ".join(count_cols.values())
    lookup = Lookup(
        preceding_counts.selectExpr("place", f"{weight_expr} AS weight", *ranks),
        "place",
        "weight",
    )
    for name, sort_key in sort_keys.items():
        df = lookup.attach(
            df, f"{name} + 1 AS {name}", on=sort_key, spread_by=spread_by
        )
    return df
