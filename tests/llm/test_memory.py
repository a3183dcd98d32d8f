"""Test that chunked processing and memory release preserve results and limit per-task memory use."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pollhouse.llm import phrase_index, shingles, text
from pollhouse.llm.memory import with_memory_release
from tests.llm.support import EDGE_CASE_TEXTS, random_text


def make_text_table(texts):
    return pa.table(
        {
            "doc_id": np.arange(len(texts)),
            "text": [(doc_text or "").encode() for doc_text in texts],
        }
    )


@pytest.mark.parametrize("piece_bytes", [1, 200])
def test_shingles_and_segments_are_independent_of_chunk_size(monkeypatch, piece_bytes):
    rng = random.Random(3)
    block = make_text_table(
        [
            *EDGE_CASE_TEXTS,
            *(random_text(rng, size) for size in range(30)),
            *EDGE_CASE_TEXTS,
        ]
    )
    monkeypatch.setattr(text, "_PIECE_BYTES", 2**30)
    expected_shingles = shingles._BlockShingles.of(block, 5)
    expected_segment = phrase_index._build_segment(block)
    monkeypatch.setattr(text, "_PIECE_BYTES", piece_bytes)
    assert all(
        map(np.array_equal, shingles._BlockShingles.of(block, 5), expected_shingles)
    )
    assert phrase_index._build_segment(block).equals(expected_segment)


def test_indexing_peak_memory_is_under_four_times_input_size():
    block = make_text_table(
        [" ".join(f"word{row + pos}" for pos in range(500)) for row in range(1000)]
    )
    phrase_index._build_segment(block[:1])
    tracemalloc.start()
    try:
        phrase_index._build_segment(block)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * block.nbytes


def test_with_memory_release_yields_all_batches():
    def truncate_batches(max_rows, batches):
        return (batch[:max_rows] for batch in batches)

    batch = pa.record_batch({"doc_id": [1, 2, 3]})
    assert (
        list(with_memory_release(truncate_batches, 2)([batch, batch]))
        == [batch[:2]] * 2
    )
    assert not list(with_memory_release(truncate_batches, 2)([]))
