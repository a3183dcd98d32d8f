"""Test suffix array construction and substring deduplication against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollhouse.llm import queries
from pollhouse.llm.repeats import remove_repeats
from pollhouse.llm.suffix_array import suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edited,
    max_text_by_id,
    random_text,
    read_rows,
)
from tests.support import collect_sorted


def brute_force(rows, min_length):
    seen_windows = set()
    for doc_id, text in max_text_by_id(rows).items():
        data = text.encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        seen_windows.update(windows)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab\0", max_size=30).map(str.encode) | st.binary(max_size=60),
    st.integers(1, 4),
)
def test_suffixes_are_sorted(chunk, n_repeats):
    data = chunk * n_repeats
    assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@pytest.mark.parametrize("length, copies_per_array", [(50, 128), (50, 2), (7, 3)])
def test_removes_repeats_regardless_of_hot_key_salting(spark, length, copies_per_array):
    rng = random.Random(1)
    base = random_text(rng, 900)
    footer = random_text(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        "q" * 49,
        "q" * 49,
        "q" * 25,
        footer + footer,
    ]
    texts += [edited(rng, base[:400], 3, vocabulary=2) for _ in range(60)]
    texts += [
        f"{random_text(rng, 9, vocabulary=2)} {footer} {random_text(rng, 9)}"
        for _ in range(40)
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, base),
        (900, footer),
        (900, None),
    ]
    result = remove_repeats(
        make_corpus(spark, rows + rows[:5]), length, copies_per_array
    )
    assert collect_sorted(result) == list(brute_force(rows, length))


def test_query_matches_brute_force_and_shuffles_text_once(spark, tiny_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force(
            read_rows(tiny_dir, "documents", "doc_id", "text"), 50
        )
    ]
    result = queries.repeated_passages(spark, tiny_dir)
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert collect_sorted(result) == expected
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []
