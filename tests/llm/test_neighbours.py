"""Test nearest-neighbour recall against brute force, and the handling of invalid vectors."""

import numpy as np
import pytest

from pollhouse.llm import queries
from pollhouse.llm.neighbours import (
    CollisionIndex,
    collision_threshold,
    nearest_neighbours,
)
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def recall(results, vectors, k):
    """Return recall@k, asserting that the reported scores and ranks are exact."""
    scores, hits = vectors @ vectors.T, []
    for query_id in range(0, len(vectors), 20):
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, k + 1))
        assert [row[3] for row in neighbours] == pytest.approx(
            sorted(scores[query_id, [row[2] for row in neighbours]])[::-1], abs=1e-12
        )
        true_top_k = [
            vec_id for vec_id in np.argsort(-scores[query_id]) if vec_id != query_id
        ][:k]
        hits += [row[2] in true_top_k for row in neighbours]
    return np.mean(hits)


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    result = queries.embedding_neighbours(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(collect_sorted(result), vectors, 20) >= 0.9


def test_recall_with_varying_norms_across_many_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2000, 16)) * rng.lognormal(0, 0.7, (2000, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert (
        recall(
            collect_sorted(
                nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 5, block_rows=60)
            ),
            vectors,
            5,
        )
        >= 0.9
    )


def test_distant_vectors_are_pruned_before_verification():
    vectors = np.random.default_rng(1).standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(
        np.arange(3000), vectors, 128, collision_threshold(128, 0.95), seed=0
    )
    is_candidate = index.frequent(
        index.directions[:, :-1] @ vectors[0] + index.origins, radius=0.9
    )
    assert is_candidate[0] and is_candidate.mean() < 0.05


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0]),
    ]
    rows = embeddings(
        spark, [*rows, rows[0], (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    result = nearest_neighbours(rows, rows.filter("vec_id NOT IN (2, 3, 4)"))
    assert collect_sorted(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_corpus_or_query_set_returns_no_rows(spark):
    df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(df, empty_df).collect()
        == nearest_neighbours(empty_df, df).collect()
        == []
    )
