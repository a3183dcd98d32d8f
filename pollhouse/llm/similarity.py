"""Cluster near-duplicates with an exact Jaccard self-join on word shingles, without enumerating every pair.

The join is size-aware (Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees", 2018). Small sets
use the two-element subsets of their prefix as join keys. Large sets have too many subsets, so they are joined through
an inverted index of single shingles. The size boundary between the two is chosen to minimize the estimated cost.

Posting lists can be heavily skewed: one may contain a third of the corpus. Members are therefore first compared only
with a pivot, which connects a cluster of near-duplicates in linear time. Lists contained in a single component are then
pruned. In the remaining lists, every pair that could still merge two components is verified, so the components exactly
match those of the full join. Callers can also request every link, in which case long lists are partitioned into tiles
of bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.shingles import shingle_sets
from pollhouse.operators.components import connected_components
from pollhouse.operators.lookup import broadcast_if_small
from pollhouse.storage.scratch import checkpoint, checkpoint_with_metrics, staged

# Positional filter: neither set may exceed the size the other can match if this is their first common signature.
_CANDIDATE_PAIR_CONDITION = (
    "size <= other.reach AND other.size <= reach AND component <> other.component"
)

# Approximate number of posting list members on each side of a tile.
_TILE_MEMBERS = 512


class NearDuplicateResult(NamedTuple):
    """The result of :func:`find_near_duplicates`.

    Attributes:
        members: One row per document: ``doc_id``, ``n_shingles``, ``original_id`` (the canonical document, which has
            the smallest id with the same shingle set) and ``component_id`` (the smallest id in its connected
            component). With ``every_link``, also ``n_links``, the number of other documents linked to it, including
            exact duplicates.
        links: Verified pairs of canonical documents: ``left_id``, ``right_id``, ``similarity``. They span the
            components, and with ``every_link`` they include every matching pair.
        boundary: The minimum size at which a set was treated as large.
    """

    members: DataFrame
    links: DataFrame
    boundary: int


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    percent: int = 75,
    boundary: int | None = None,
    every_link: bool = False,
) -> NearDuplicateResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``text`` is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_size`` words
    yields one shingle. ``boundary`` overrides the estimated size boundary. ``every_link`` returns all links between
    distinct sets; their number is quadratic in the cluster size. Neither option affects the components.

    Null, empty and blank texts have no shingles and are never linked. The ``percent`` threshold is inclusive. Rows
    with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated by keeping the text that
    sorts last. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    with staged(shingle_sets(documents, shingle_size, percent)) as sets:
        distinct_sets = (
            sets.filter("prefix_size > 0")
            .groupBy("digest", "size", "n_shared", "list_cost", "prefix_size")
            .agg(F.min("doc_id").alias("doc_id"), F.any_value("shared").alias("shared"))
        )
        with staged(distinct_sets) as distinct_sets:
            if boundary is None:
                boundary = _choose_size_boundary(distinct_sets, percent)
            build_components = (
                _build_components_with_all_edges if every_link else _build_components
            )
            links, components = build_components(
                _build_postings(distinct_sets, boundary, percent),
                distinct_sets,
                percent,
            )
            digest_lookup = distinct_sets.join(components, "doc_id", "left")
            digest_lookup = broadcast_if_small(
                digest_lookup.selectExpr("digest", "doc_id AS original", "component")
            )
        members = sets.join(digest_lookup, "digest", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "nvl(original, doc_id) AS original_id",
            "coalesce(component, original, doc_id) AS component_id",
        )
        members = checkpoint(members)
    return NearDuplicateResult(
        _add_link_counts(members, links) if every_link else members, links, boundary
    )


def _choose_size_boundary(distinct_sets: DataFrame, percent: int) -> int:
    """Return the boundary that minimizes the total cost of subsets for small sets and posting lists for large ones."""
    size_buckets = (
        distinct_sets.groupBy(F.expr("ceil(pow(2, floor(4 * log2(size)) / 4)) AS size"))
        .agg(
            F.expr("sum(pow(prefix_size, 2) - prefix_size) / 2 AS subsets"),
            F.expr("sum(list_cost) AS lists"),
        )
        .collect()
    )

    def estimate_cost(boundary: int) -> float:
        subset_cost = sum(row.subsets for row in size_buckets if row.size < boundary)
        return subset_cost + sum(
            row.lists for row in size_buckets if 100 * row.size >= percent * boundary
        )

    sizes = sorted(row.size for row in size_buckets) or [1]
    return min([*sizes, 200 * sizes[-1] // percent], key=estimate_cost)


def _build_postings(distinct_sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Return one posting per set and signature.

    ``reach`` is the largest size a matching set can have if this is the pair's first common signature. A small set is
    also indexed by single shingles if it could match a large set, or if an overlap of one shingle is enough to match.
    """
    min_overlap = f"({percent} * size + 99) div 100"
    shingles = distinct_sets.selectExpr(
        "*", "posexplode(slice(shared, 1, prefix_size)) AS (place, shingle)"
    )
    shingle_postings = shingles.filter(
        f"(100 * size >= {percent * boundary} OR {min_overlap} < 2) AND n_shared - place >= {min_overlap}"
    ).selectExpr("shingle AS signature", "doc_id", "size", "n_shared - place AS room")
    subset_postings = (
        shingles.filter(f"size < {boundary}")
        .withColumn("rarer", F.expr("explode(slice(shared, 1, place))"))
        .selectExpr(
            "xxhash64(rarer, shingle) AS signature",
            "doc_id",
            "size",
            "n_shared - place + 1 AS room",
        )
    )
    reach_expr = f"{100 + percent} * room div {percent} - size AS reach"
    return shingle_postings.union(subset_postings).selectExpr(
        "signature", "doc_id", "size", reach_expr, "doc_id AS component"
    )


def _build_components(
    postings: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links and the ``component`` of each linked ``doc_id``."""
    links = postings.sparkSession.createDataFrame(
        [], "left_id long, right_id long, similarity double"
    ).limit(0)
    components = links.selectExpr("left_id AS doc_id", "right_id AS component")
    for generate_candidates in (
        _best_pivot_candidates,
        _all_pivot_candidates,
        _cross_component_candidates,
    ):
        postings, metrics = checkpoint_with_metrics(
            _active_postings(postings), postings="count(*)"
        )
        if not metrics["postings"]:
            break
        new_links, metrics = checkpoint_with_metrics(
            _verify_candidates(generate_candidates(postings), sets, percent),
            links="count(*)",
        )
        postings = postings.drop("other")
        if metrics["links"]:
            links = links.union(new_links)
            components = broadcast_if_small(_label_components(links))
            postings = postings.drop("component").join(components, "doc_id", "left")
            postings = checkpoint(
                postings.withColumn("component", F.nvl("component", "doc_id"))
            )
    return links, components


def _build_components_with_all_edges(
    postings: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_build_components`, but return every link.

    Each posting list's self-join is partitioned into a square grid of tiles, with each pair in exactly one tile.
    """
    postings = checkpoint(_active_postings(postings).drop("other"))
    grid_sizes = postings.groupBy("signature").agg(
        F.expr(f"int(ceil(count(*) / {_TILE_MEMBERS})) AS side")
    )
    postings = postings.join(broadcast_if_small(grid_sizes), "signature")
    hash_bucket = "pmod(hash(doc_id), side)"
    all_buckets = "explode(sequence(0, side - 1))"
    left = postings.selectExpr(
        "*", f"{hash_bucket} AS tile_row", f"{all_buckets} AS tile_column"
    )
    right = postings.selectExpr(
        "signature",
        "struct(doc_id, size, reach, component) AS other",
        f"{all_buckets} AS tile_row",
        f"{hash_bucket} AS tile_column",
    )
    pairs = left.join(
        right.hint("merge"), ["signature", "tile_row", "tile_column"]
    ).filter("doc_id < other.doc_id")
    links = checkpoint(_verify_candidates(_all_pivot_candidates(pairs), sets, percent))
    return links, broadcast_if_small(_label_components(links))


def _add_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, counting a document's exact duplicates plus all documents whose set is linked to its own."""
    group_sizes = broadcast_if_small(
        members.groupBy(F.col("original_id").alias("other_id")).count()
    )
    directed_links = links.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id) AS (original_id, other_id)"
    )
    near_counts = directed_links.join(group_sizes, "other_id").select(
        "original_id", "count"
    )
    exact_counts = group_sizes.filter("count > 1").selectExpr(
        "other_id AS original_id", "count - 1"
    )
    link_counts = broadcast_if_small(
        near_counts.union(exact_counts)
        .groupBy("original_id")
        .agg(F.sum("count").alias("n_links"))
    )
    return members.join(link_counts, "original_id", "left").selectExpr(
        *members.columns, "nvl(n_links, 0) AS n_links"
    )


def _active_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that could still merge two components, each with its list's pivot as ``other``.

    The pivot is the member with the most slack (``reach - size``), which is the least edited document in a cluster of
    near-duplicates.
    """
    list_stats = (
        postings.groupBy("signature")
        .agg(
            F.expr(
                "max(struct(reach - size AS spare, ~doc_id AS seniority, size, reach, component)) AS pivot"
            ),
            F.expr("min(size) AS smallest"),
            F.expr("max(reach) AS farthest"),
            F.expr("min(component) < max(component) AS is_open"),
        )
        .filter("is_open AND smallest <= farthest")
        .selectExpr(
            "signature",
            "smallest",
            "farthest",
            "struct(~pivot.seniority AS doc_id, pivot.size, pivot.reach, pivot.component) AS other",
        )
    )
    # Checkpoint first: AQE only splits a skewed partition if neither side of the join comes directly from an aggregate.
    members = postings.join(checkpoint(list_stats).hint("merge"), "signature")
    return members.filter("size <= farthest AND smallest <= reach").drop(
        "smallest", "farthest"
    )


def _all_pivot_candidates(postings: DataFrame) -> DataFrame:
    return postings.filter(_CANDIDATE_PAIR_CONDITION).selectExpr(
        "doc_id", "other.doc_id AS other_id"
    )


def _best_pivot_candidates(postings: DataFrame) -> DataFrame:
    """Pair each set with the most frequent candidate pivot across its posting lists."""
    pair_counts = _all_pivot_candidates(postings).groupBy("doc_id", "other_id").count()
    return pair_counts.groupBy("doc_id").agg(
        F.expr("max_by(other_id, (count, ~other_id)) AS other_id")
    )


def _cross_component_candidates(postings: DataFrame) -> DataFrame:
    """Pair each member outside a posting list's largest component with the list's members in any other component."""
    component_sizes = postings.groupBy("signature", "component").count()
    largest = component_sizes.groupBy("signature").agg(
        F.expr("max_by(component, (count, component)) AS component")
    )
    minority_postings = postings.drop("other").join(
        broadcast_if_small(largest), ["signature", "component"], "left_anti"
    )
    members = postings.selectExpr(
        "signature", "struct(doc_id, size, reach, component) AS other"
    )
    return _all_pivot_candidates(
        members.join(broadcast_if_small(minority_postings), "signature")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold. Only shared shingles can be in an intersection."""
    pairs = candidates.selectExpr(
        "least(doc_id, other_id) AS left_id", "greatest(doc_id, other_id) AS right_id"
    )
    pair_docs = broadcast_if_small(
        pairs.distinct().withColumn(
            "doc_id", F.expr("explode(array(left_id, right_id))")
        )
    )
    return (
        sets.join(pair_docs, "doc_id")
        .groupBy("left_id", "right_id")
        .agg(F.expr("sum(size) AS sizes"), F.expr("collect_list(shared) AS both"))
        .withColumn(
            "overlap", F.expr("bigint(size(array_intersect(both[0], both[1])))")
        )
        .filter(f"100 * overlap >= {percent} * (sizes - overlap)")
        .selectExpr("left_id", "right_id", "overlap / (sizes - overlap) AS similarity")
    )


def _label_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("string(left_id) AS src", "string(right_id) AS dst")
    nodes = connected_components(edges).selectExpr(
        "bigint(node) AS doc_id", "component AS root"
    )
    min_ids = nodes.groupBy("root").agg(F.min("doc_id").alias("component"))
    return nodes.join(broadcast_if_small(min_ids), "root").select("doc_id", "component")
