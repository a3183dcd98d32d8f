"""Graph analytics on the bipartite network of actors and repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.components import connected_components
from pollhouse.operators.lookup import Lookup
from pollhouse.operators.pagerank import bipartite_pagerank


def find_repo_communities(events: DataFrame) -> DataFrame:
    """Label each repository with its ``community`` (the minimum member name) and ``community_size``.

    A community is a connected component of repositories linked by shared contributors. Actors are also nodes,
    so a bot active in every repository adds one edge per repository rather than one per repository pair.
    """
    edges = (
        events.filter("repo_name IS NOT NULL")
        .select("actor_login", "repo_name")
        .distinct()
    )
    # Prefix node IDs by type so an actor and a repository with the same name do not collide.
    prefixed_edges = edges.selectExpr(
        "nvl('a' || actor_login, 'r' || repo_name) AS src", "'r' || repo_name AS dst"
    )
    repos = (
        connected_components(prefixed_edges)
        .filter("node LIKE 'r%'")
        .selectExpr("substr(node, 2) AS repo_name", "component")
    )
    communities = repos.groupBy("component").agg(
        F.expr("min(repo_name) AS community"), F.expr("count(*) AS community_size")
    )
    lookup = Lookup(communities, "component", "community_size")
    return lookup.attach(
        repos, "community", "community_size", spread_by="repo_name"
    ).drop("component")


def compute_repo_pagerank(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank (``influence``) on the actor-repository graph for each repository with ``contributors``."""
    ranks = bipartite_pagerank(events, "repo_name", "actor_login", iterations)
    return ranks.selectExpr("repo_name", "degree AS contributors", "rank AS influence")
