"""Tests for the array helpers and the word tokenizer."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pollhouse.llm import arrays
from pollhouse.llm.text import (
    ALPHANUMERIC_TABLE,
    WHITESPACE_TABLE,
    Words,
    rebatch_by_text_bytes,
)
from tests.llm.support import plain_words, spaced_words


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_packed_integers_round_trip(values):
    assert arrays.unpack(arrays.pack(np.array(values, np.int64))).tolist() == values


@settings(deadline=None)
@given(st.lists(st.text("aAbé漢 \t\n\x1c.,-\x00", max_size=40)))
def test_tokenization_matches_reference_tokenizers(texts):
    for lookup_table, tokenize in (
        (WHITESPACE_TABLE, spaced_words),
        (ALPHANUMERIC_TABLE, plain_words),
    ):
        words = Words.of(
            pa.array([text.encode() for text in texts], pa.binary()), lookup_table
        )
        expected = [word for text in texts for word in tokenize(text)]
        assert words.strings().to_pylist() == expected
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_without_overlap_or_adjacency(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, ends = arrays.merge_intervals(starts, starts + lengths)
    assert Counter(
        arrays.concat_ranges(merged_starts, ends - merged_starts)
    ) == Counter(set(arrays.concat_ranges(starts, lengths)))
    assert (merged_starts[1:] > ends[:-1]).all()


def test_rebatch_preserves_rows_and_exceeds_limit_only_for_single_row_batches():
    texts = [b"x" * size for size in (0, 10, 5000, 0, 300, 300, 300, 300)] + [b""] * 200
    batches = list(rebatch_by_text_bytes([pa.record_batch({"text": texts})] * 2, 1000))
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == texts * 2
    assert all(len(batch) == 1 or batch["text"].nbytes <= 1000 for batch in batches)
