"""Compute connected components using only DataFrame operations.

Each iteration merges every node into its lowest-priority neighbour, and the contracted graph is the input to the next
iteration. Priorities are hashes that are reseeded every two iterations. A star therefore collapses in two iterations,
and even a path shrinks by a constant factor (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
contractions", 2018). Skew from high-degree nodes only affects aggregations, which combine map-side, and joins, which
adaptive query execution splits.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.lookup import broadcast_if_small
from pollhouse.storage.scratch import checkpoint_with_metrics


def equivalence_classes(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another by a ``src``-``dst`` edge to the ``root`` node of its component.

    Edges are undirected. Self-loops and edges with a null endpoint are ignored.
    """
    mappings = []
    for iteration in count():
        edges = edges.filter("src <> dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = checkpoint_with_metrics(edges.distinct(), edges="count(*)")
        if not metrics["edges"]:
            break
        mappings.append(broadcast_if_small(_min_neighbours(edges, seed=iteration // 2)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "src", mappings[-1]), "dst", mappings[-1]
        )

    components = (
        mappings.pop()
        if mappings
        else edges.selectExpr("src AS node", "dst AS root").limit(0)
    )
    for mapping in reversed(mappings):
        components = broadcast_if_small(_relabel_nodes(mapping, "root", components))
    return components.select("node", "root")


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ", ".join(
        f"(xxhash64({seed}, {column}) AS priority, {column} AS node)"
        for column in ("src", "dst")
    )
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"least({endpoints}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS root"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.selectExpr(f"node AS {column}", "root AS new_name")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.nvl("new_name", column))
        .drop("new_name")
    )
