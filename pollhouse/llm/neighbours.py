"""Approximate maximum inner product search by collision counting (Huang et al., "Query-aware LSH", 2015).

Each shard of vectors stores one sorted array per random projection. A query centres a window on its projected value in
each array, and every vector inside a window counts as a collision. Only candidates with enough collisions are scored
exactly. If the top results lie outside the current search radius, the windows are widened without rehashing.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil, comb, erf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pollhouse.llm.blocks import shuffle_partitions
from pollhouse.storage.scratch import checkpoint_with_metrics

# Half the width of a window, as a multiple of the search radius.
_HALF_WIDTH = 1.2
_MIN_RADIUS = 1 / 64
_HEAD_START = 1.02

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    projections: int = 128,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both DataFrames have ``vec_id`` and ``embedding``. The result has ``query_id``, one-based ``rank``, ``vec_id`` and
    ``score``, the double-precision inner product of the original vectors. Ties are broken by ascending id. Each true
    neighbour is found with probability at least ``recall``. There is no training step, every vector is indexed, and
    each task holds about ``block_rows`` vectors and as many queries.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite element.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. A query is compared only with vectors of
    the same dimension and returns all of them if there are at most ``k``. If either input is empty, so is the result.
    """
    vectors, n_shards = _assign_vector_blocks(vectors, "shard", block_rows)
    queries, n_batches = _assign_vector_blocks(queries, "batch", block_rows)
    threshold = collision_threshold(projections, recall)

    def search_shard(shard: pa.Table, query_batch: pa.Table) -> pa.Table:
        results = [_NEIGHBOURS_SCHEMA.empty_table()]
        for dim in pc.list_value_length(query_batch["embedding"]).unique().to_pylist():
            ids, matrix = _to_ids_and_matrix(shard, dim)
            if len(ids):
                index = CollisionIndex(ids, matrix, projections, threshold, seed)
                results.append(index.search(*_to_ids_and_matrix(query_batch, dim), k))
        return pa.concat_tables(results)

    keys = ("shard", "batch")
    n_partitions = shuffle_partitions(vectors)
    vectors = vectors.withColumn(
        "batch", F.expr(f"explode(sequence(0L, {n_batches - 1}))")
    ).repartition(n_partitions, *keys)
    queries = queries.withColumn(
        "shard", F.expr(f"explode(sequence(0L, {n_shards - 1}))")
    ).repartition(n_partitions, *keys)
    cogrouped = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys))
    results = cogrouped.applyInArrow(
        lambda shard, batch: search_shard(shard, batch),
        from_arrow_schema(_NEIGHBOURS_SCHEMA),
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return results.selectExpr("query_id", rank, "vec_id", "score").where(f"rank <= {k}")


def collision_threshold(projections: int, recall: float) -> int:
    """Return the highest collision count that a vector within the search radius reaches with probability ``recall``."""
    p_collision = erf(_HALF_WIDTH / sqrt(2))
    pmf = (
        comb(projections, n) * p_collision**n * (1 - p_collision) ** (projections - n)
        for n in range(projections)
    )
    return sum(cdf <= 1 - recall for cdf in accumulate(pmf))


class CollisionIndex:
    """An LSH index of sorted random projections for one shard.

    An extra coordinate gives all vectors the same norm, so a larger inner product corresponds to a smaller distance.
    ``ranks`` holds each vector's position in each sorted array, so a window is a range of small integers.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        threshold: int,
        seed: int,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.threshold = threshold
        norms = _norms(vectors)
        self.scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.directions = np.random.default_rng(seed).standard_normal(
            (projections, unit_vectors.shape[1])
        )
        projected = self.directions @ unit_vectors.T
        order = np.argsort(projected, axis=1)
        self.ranks = np.empty(projected.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self.ranks, order, np.arange(len(ids)), axis=1)
        # Offset the arrays into disjoint value ranges and concatenate them, so one binary search finds every window.
        self.origins = (
            np.arange(projections) * 4 * (_norms(self.directions).max() + _HALF_WIDTH)
        )
        self.line = (
            np.take_along_axis(projected, order, axis=1) + self.origins[:, None]
        ).reshape(-1)
        self.first_places = np.arange(projections) * len(ids)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return the top ``k`` vectors per query. Each search starts just above the radius the previous one needed."""
        radius, rows, scores = _MIN_RADIUS, [], []
        for query_id, query, norm in zip(query_ids, queries, _norms(queries)):
            centres = self.directions[:, :-1] @ (query / norm) + self.origins
            is_seen, top_rows, top_scores = (
                self.ids == query_id,
                np.zeros(0, np.int64),
                np.zeros(0),
            )
            while True:
                candidates = np.flatnonzero(self.frequent(centres, radius) & ~is_seen)
                is_seen[candidates] = True
                new_scores = np.einsum(
                    "ij,j->i", self.vectors.take(candidates, axis=0), query
                )
                top_rows, top_scores = self._top(
                    np.append(top_rows, candidates),
                    np.append(top_scores, new_scores),
                    k,
                )
                kth_distance = (
                    sqrt(max(2 - 2 * top_scores[-1] / self.scale / norm, 0))
                    if len(top_rows) == k
                    else 2
                )
                if not kth_distance > radius or radius >= 2:
                    break
                radius = min(2 * radius, kth_distance)
            radius = max(_MIN_RADIUS, _HEAD_START * kth_distance)
            rows.append(top_rows)
            scores.append(top_scores)
        query_ids = np.repeat(query_ids, [len(top_rows) for top_rows in rows])
        return pa.table(
            [query_ids, self.ids[np.concatenate(rows)], np.concatenate(scores)],
            schema=_NEIGHBOURS_SCHEMA,
        )

    def frequent(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the vectors that meet the collision threshold. A radius of 2 covers the unit sphere."""
        if radius >= 2:
            return np.ones(len(self.ids), bool)
        bounds = np.searchsorted(
            self.line, [centres - _HALF_WIDTH * radius, centres + _HALF_WIDTH * radius]
        )
        low, high = (bounds - self.first_places).astype(self.ranks.dtype)[:, :, None]
        # Ranks are unsigned, so a rank below the window wraps around to a large value.
        collisions = (self.ranks - low < high - low).view(np.uint8)
        return (
            collisions.sum(axis=0, dtype=np.min_scalar_type(len(centres)))
            >= self.threshold
        )

    def _top(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_indices = np.lexsort([self.ids[rows], -scores])[:k]
        return rows[top_indices], scores[top_indices]


def _assign_vector_blocks(
    df: DataFrame, block_column: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their block id in ``block_column``, and the number of blocks."""
    valid_df = (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .where("forall(embedding, x -> abs(double(x)) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    valid_df, metrics = checkpoint_with_metrics(valid_df, vectors="count(*)")
    n_blocks = max(1, ceil(metrics["vectors"] / block_rows))
    return (
        valid_df.withColumn(
            block_column, F.expr(f"pmod(xxhash64(vec_id), {n_blocks})")
        ),
        n_blocks,
    )


def _to_ids_and_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.filter(
        pc.equal(pc.list_value_length(table["embedding"]), dim)
    ).sort_by("vec_id")
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(-1, dim)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
