"""Connected components by iterative graph contraction.

Each iteration shuffles the edges by node, and each task contracts the components in its own partition. A node that
appears in several partitions links its local roots, and those links form the next iteration's graph. Roots are chosen
by a hash that is reseeded every iteration, so even a path graph shrinks by a constant factor each time (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).

The result is correct for any partitioning, so Spark can split a high-degree node's edges across many tasks.
"""

from __future__ import annotations

from itertools import count
from math import ceil

from pyspark.sql import DataFrame

from pollhouse.operators.contraction import local_roots
from pollhouse.operators.lookup import Lookup
from pollhouse.storage.scratch import checkpoint, checkpoint_with_metrics

# Larger partitions allow more local contraction, so the partition count is reduced as the graph shrinks.
_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by an arbitrary member node.

    ``src`` and ``dst`` must be non-null strings. Represent isolated nodes as self-loops.
    """
    levels, num_partitions = [], None
    for seed in count():
        merges, metrics = checkpoint_with_metrics(
            _merge_local_components(edges, seed, num_partitions),
            links="count_if(root <> component)",
        )
        levels.append(merges.filter("is_first").select("node", "component"))
        if not metrics["links"]:
            break
        symmetric_edges_expr = (
            "stack(2, root, component, component, root) AS (src, dst)"
        )
        edges = (
            merges.filter("root <> component")
            .selectExpr(symmetric_edges_expr)
            .distinct()
        )
        num_partitions = ceil(metrics["links"] / _EDGES_PER_TASK)

    components = levels.pop()
    for level in reversed(levels):
        components = _relabel_components(level, components)
    return components


def _merge_local_components(
    edges: DataFrame, seed: int, num_partitions: int | None
) -> DataFrame:
    """Find each node's root in every partition that contains it, and select one of them as its ``component``."""
    rebalanced = edges.hint("rebalance", "src")
    prioritised = (
        rebalanced.coalesce(num_partitions) if num_partitions else rebalanced
    ).selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_priority",
        f"xxhash64({seed}, dst) AS dst_priority",
    )
    # Local roots depend on edge order, so checkpoint them to avoid nondeterministic recomputation after a failure.
    roots = checkpoint(prioritised.mapInArrow(local_roots, "node string, root string"))
    priority_window = f"OVER (PARTITION BY node ORDER BY xxhash64({seed}, root), root)"
    return roots.selectExpr(
        "*",
        f"first(root) {priority_window} AS component",
        f"row_number() {priority_window} = 1 AS is_first",
    )


def _relabel_components(level: DataFrame, final_components: DataFrame) -> DataFrame:
    """Replace one iteration's component labels with the final labels assigned by later iterations."""
    label_mapping = final_components.selectExpr(
        "node AS component", "component AS merged_into"
    )
    lookup = Lookup(
        level.groupBy("component").count().join(label_mapping, "component", "left"),
        "component",
        "count",
    )
    joined = lookup.attach(level, "merged_into", spread_by="node")
    return joined.selectExpr("node", "nvl(merged_into, component) AS component")
