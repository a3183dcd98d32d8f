"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import pytest

from pollhouse.llm import queries, similarity
from pollhouse.llm.similarity import find_near_duplicates
from pollhouse.portable_sql import portable_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edited,
    max_text_by_id,
    random_text,
    brute_force_components,
    spaced_words,
)
from tests.support import assert_matches_sql, collect_sorted, settings


def brute_force_shingles_and_links(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in max_text_by_id(rows).items():
        words = spaced_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= threshold_pct * len(shingles[left] | shingles[right])
    ]
    return shingles, edges


def brute_force(rows, shingle_size, threshold_pct):
    shingles, edges = brute_force_shingles_and_links(rows, shingle_size, threshold_pct)
    return [
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in brute_force_components(shingles, edges).items()
    ]


@pytest.mark.parametrize(
    "size, percent, boundary",
    [(5, 75, None), (1, 75, 1), (1, 75, 1000), (1, 70, 8), (2, 30, 6)],
)
def test_components_match_brute_force_regardless_of_boundary(
    spark, size, percent, boundary
):
    rng = random.Random(percent + size)
    base = random_text(rng, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A b c d e f g h",
        "a b",
        "a\tB",
    ]
    texts += [" ".join(base[start : start + 60]) for start in range(0, 200, 7)]
    texts += [
        edited(rng, " ".join(base[:70]), rng.randrange(1, 4), vocabulary=2)
        for _ in range(60)
    ]
    texts += [random_text(rng, rng.randrange(1, 14), vocabulary=16) for _ in range(250)]
    rows = [
        *zip(rng.sample(range(-900, 900), len(texts)), texts),
        (None, "a b"),
        (950, "a b"),
        (950, None),
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB" if boundary else "-1"}
    ):
        result = find_near_duplicates(
            make_corpus(spark, rows + rows[:9]), size, percent, boundary
        )
    assert collect_sorted(
        result.members, "doc_id", "n_shingles", "component_id"
    ) == brute_force(rows, size, percent)
    assert result.links.filter(f"similarity < {percent / 100}").isEmpty()


@pytest.mark.parametrize("size, percent, boundary", [(5, 75, None), (1, 70, 8)])
def test_every_edge_is_listed_once_and_counted(
    spark, monkeypatch, size, percent, boundary
):
    monkeypatch.setattr(similarity, "_TILE_MEMBERS", 7)
    rng = random.Random(size)
    base = random_text(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        base,
        "a b c d e f g",
        "A b c d e f g h",
    ]
    texts += [edited(rng, base, rng.randrange(1, 4), vocabulary=2) for _ in range(50)]
    texts += [random_text(rng, rng.randrange(1, 14), vocabulary=16) for _ in range(200)]
    rows = [*zip(rng.sample(range(-900, 900), len(texts)), texts), (None, base)]
    result = find_near_duplicates(
        make_corpus(spark, rows + rows[:20]), size, percent, boundary, every_link=True
    )

    shingles, edges = brute_force_shingles_and_links(rows, size, percent)
    duplicate_ids = {
        right for left, right in edges if shingles[left] == shingles[right]
    }
    degrees = Counter(chain.from_iterable(edges))
    assert collect_sorted(result.links, "left_id", "right_id") == [
        edge for edge in edges if duplicate_ids.isdisjoint(edge)
    ]
    assert collect_sorted(result.members, "doc_id", "component_id", "n_links") == [
        (doc_id, component_id, degrees[doc_id])
        for doc_id, component_id in brute_force_components(shingles, edges).items()
    ]


def test_large_near_duplicate_cluster_produces_few_edges(spark):
    rng = random.Random(3)
    base = random_text(rng, 200)
    result = find_near_duplicates(
        make_corpus(
            spark, enumerate([edited(rng, base, 2) for _ in range(1500)] + [base] * 500)
        )
    )
    assert collect_sorted(result.members.groupBy("component_id").count()) == [(0, 2000)]
    assert result.links.count() < 3000
    assert result.boundary <= 196


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.near_copy_groups(spark, tiny_dir),
        tiny_dir,
        portable_sql("near_copy_groups"),
    )


@pytest.mark.parametrize("every_link", [False, True])
def test_empty_input_returns_no_rows(spark, every_link):
    assert (
        find_near_duplicates(
            make_corpus(spark, []), every_link=every_link
        ).members.collect()
        == []
    )
