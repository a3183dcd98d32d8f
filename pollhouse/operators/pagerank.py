"""PageRank on an undirected bipartite graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.lookup import Lookup
from pollhouse.session import run_concurrently
from pollhouse.storage.scratch import checkpoint, staged

# Iterations between checkpoints. They reuse one shuffle of the edges and are recomputed together after a failure.
_ITERATIONS_PER_PLAN = 10


def bipartite_pagerank(
    df: DataFrame,
    node_col: str,
    neighbor_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the ``degree`` and ``rank`` of every node in ``node_col`` using a fixed number of iterations.

    Each distinct pair of non-null ``node_col`` and ``neighbor_col`` is an edge. Ranks sum to 1 across both sides.

    A side's ranks depend only on the other side's previous ranks, so each iteration computes just one side.
    Nodes use numeric ids while iterating. A high-degree node's edges are salted, and its rank is replicated per salt.
    """
    edges = checkpoint(df.select(node_col, neighbor_col).dropna().distinct())
    sides = (node_col, neighbor_col)
    nodes = dict(
        zip(
            sides,
            run_concurrently(
                df.sparkSession,
                *(partial(_build_node_lookup, edges, side) for side in sides),
            ),
        )
    )
    node_count = max(nodes[node_col].size + nodes[neighbor_col].size, 1)

    for side, other_side in (sides, sides[::-1]):
        columns = (f"id AS {side}_id", f"{nodes[side].salts('degree')} AS salts")
        edges = nodes[side].attach(edges, *columns, spread_by=other_side)
        edges = edges.withColumn(
            f"{side}_salt", F.pmod(F.hash(other_side), "salts")
        ).drop("salts")

    src, dst = sides[::-1] if iterations % 2 else sides
    ranks = nodes[src].rows.selectExpr("id", "degree", f"1D / {node_count} AS rank")
    new_rank = F.expr(
        f"(1D - {damping}D) / {node_count} + {damping}D * sum(share) AS rank"
    )
    with staged(edges.drop(*sides)) as indexed_edges:
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
                ranks = checkpoint(ranks)
            contributions = ranks.selectExpr(
                f"id AS {src}_id",
                f"explode(sequence(0, {nodes[src].salts('degree')} - 1)) AS {src}_salt",
                "rank / degree AS share",
            )
            messages = indexed_edges.join(contributions, [f"{src}_id", f"{src}_salt"])
            ranks = messages.groupBy(F.expr(f"{dst}_id AS id")).agg(
                F.expr("count(*) AS degree"), new_rank
            )
            src, dst = dst, src
        return checkpoint(
            nodes[node_col].rows.join(ranks.drop("degree"), "id").drop("id")
        )


def _build_node_lookup(edges: DataFrame, side: str) -> Lookup:
    """Build a lookup of ``degree`` and a unique ``id`` for one side's nodes. Checkpointing keeps the ids stable."""
    degrees = edges.groupBy(side).agg(F.expr("count(*) AS degree"))
    return Lookup(
        degrees.withColumn("id", F.monotonically_increasing_id()), side, "degree"
    )
