"""Test phrase and proximity search against a brute-force scan of every position."""

import hashlib
import random

import pytest

from pollhouse.llm import queries
from pollhouse.llm.phrase_index import build_index, find_passages, read_index
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    plain_words,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def windows(text, size):
    words = plain_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def holds(words, subsequence):
    remaining = iter(words)
    return all(word in remaining for word in subsequence)


def brute_force_matches(text, items, size, slop):
    """Return (position, item ID, is_exact) for every word in a minimal span matching one of an item's n-grams."""
    words, matches = plain_words(text), set()
    for item_id, ngram in (
        (item_id, ngram) for item_id, item in items for ngram in windows(item, size)
    ):
        for start in (i for i, word in enumerate(words) if word == ngram[0]):
            for extra_words in range(slop + 1):
                span = words[start : start + len(ngram) + extra_words]
                if (
                    holds(span, ngram)
                    and not holds(span[1:], ngram)
                    and not holds(span[:-1], ngram)
                ):
                    matches |= {
                        (start + offset, str(item_id), len(span) == len(ngram))
                        for offset in range(len(span))
                    }
    return matches


@pytest.mark.parametrize("slop, pass_bytes", [(0, 2**20), (2, 150)])
def test_find_passages_matches_brute_force(spark, tmp_path, slop, pass_bytes):
    rng = random.Random(slop)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60), vocabulary=4) for _ in range(60)),
    ]
    items = [
        *enumerate(
            random_text(rng, rng.randrange(1, 9), vocabulary=4) for _ in range(8)
        )
    ]
    items += [
        items[0],
        (0, "a a a a a"),
        (None, "B c"),
        (20, None),
        (21, "..."),
        (22, "漢字"),
    ]
    build_index(
        make_corpus(spark, [*enumerate(texts), (None, "w1"), (7, texts[7])]),
        str(tmp_path / "index"),
        800,
    )
    result = find_passages(
        read_index(spark, str(tmp_path / "index")),
        benchmark(spark, items),
        4,
        slop,
        pass_bytes,
    )
    result = result.collect()
    assert sorted(row.doc_id for row in result) == sorted([*range(len(texts)), 7])
    for row in result:
        expected = brute_force_matches(texts[row.doc_id], items, 4, slop)
        assert {
            (pos, str(m.item_id), m.is_exact)
            for m in row.matches
            for pos in range(m.start, m.end)
        } == expected
        assert row.n_hit == len({pos for pos, _, is_exact in expected if is_exact})
        assert row.n_words == len(plain_words(texts[row.doc_id]))


def test_query_matches_reference_on_sample(spark, sample_dir):
    item_ids_by_ngram = {}
    for item_id, text in read_rows(sample_dir, "benchmark", "item_id", "text"):
        for ngram in windows(text, 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item_id))
    expected = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        words, hit_positions, item_ids = tuple(plain_words(text)), set(), set()
        for size in ngram_sizes:
            for start in (
                i
                for i in range(len(words) - size + 1)
                if words[i : i + size] in item_ids_by_ngram
            ):
                hit_positions.update(range(start, start + size))
                item_ids |= item_ids_by_ngram[words[start : start + size]]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    result = queries.benchmark_overlap(spark, sample_dir)
    assert (
        collect_sorted(
            result,
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_inputs_match_nothing(spark, rows, items):
    result = queries.measure_contamination(
        make_corpus(spark, rows), benchmark(spark, items)
    )
    assert collect_sorted(result, "doc_id", "contaminated") == [
        (doc_id, False) for doc_id, _ in rows
    ]
