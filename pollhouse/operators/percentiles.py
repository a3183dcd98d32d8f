"""Exact percentiles for groups of any size, using a selection algorithm instead of a full sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.cumulative import add_preceding_sums
from pollhouse.operators.lookup import broadcast_if_small, checkpoint_sized
from pollhouse.storage.scratch import checkpoint

# Each key's cumulative counts are computed in buckets of 2**14 blocks, regardless of its value range.
_BLOCK_BITS = 14


def exact_percentiles(
    df: DataFrame,
    key: str,
    value: str,
    percentiles: Mapping[str, int],
    block_bits: int = 20,
) -> DataFrame:
    """Compute nearest-rank percentiles per key.

    Each ``name: percent`` entry selects the value at rank ``ceil(n * percent / 100)`` of the key's ``n`` values.

    Keys and values must not be null, and values must be integers. The first pass builds a histogram with blocks
    of width ``2 ** block_bits`` to find the block containing each rank. The second pass searches only those blocks.
    Both passes shuffle counts rather than rows.
    """
    binned = df.selectExpr(
        key, f"{value} AS value", f"shiftright({value}, {block_bits}) AS block"
    )
    ranks = ", ".join(
        f"'{name}', (total * {percent} + 99) div 100 - ahead"
        for name, percent in percentiles.items()
    )
    counts = checkpoint(binned.groupBy(key, "block").count())
    bucket = F.shiftright("block", _BLOCK_BITS)
    totals = broadcast_if_small(counts.groupBy(key).agg(F.sum("count").alias("total")))
    targets, fits_broadcast = checkpoint_sized(
        add_preceding_sums(counts, [key], ["block"], bucket, {"ahead": "count"})
        .join(totals, key)
        .selectExpr(key, "block", "count", f"explode(map({ranks})) AS (name, place)")
        .filter("place BETWEEN 1 AND count")
        .drop("count")
    )
    if fits_broadcast:
        candidates = (
            binned.join(F.broadcast(targets), [key, "block"])
            .groupBy(key, "name", "place", "value")
            .count()
        )
    else:
        # Pre-aggregate to one row per distinct value in each block to avoid join skew.
        candidates = (
            binned.groupBy(key, "block", "value")
            .count()
            .join(targets.hint("merge"), [key, "block"])
        )
    return (
        candidates.repartition(key)
        .selectExpr(
            "*", f"sum(count) OVER (PARTITION BY {key}, name ORDER BY value) AS reached"
        )
        .filter("reached >= place")
        .groupBy(key)
        .agg(
            *(
                F.expr(f"min(value) FILTER (WHERE name = '{name}') AS {name}")
                for name in percentiles
            )
        )
    )
