"""Build each document's set of word shingles, ordered by document frequency."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pollhouse.llm import arrays
from pollhouse.llm.blocks import Blocks, PartialAggregate, GlobalAggregates
from pollhouse.llm.memory import release_memory
from pollhouse.llm.text import WHITESPACE_TABLE, Words

_SHINGLE_SETS_SCHEMA = "doc_id long, size long, digest binary, n_shared long, list_cost long, prefix_size int, shared array<long>"


def shingle_sets(documents: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Return one row per document, prepared for a Jaccard similarity join with threshold ``percent``.

    A shingle is the 64-bit hash of ``shingle_size`` consecutive words, or of all words in a shorter document. ``size``
    is the number of distinct shingles, ``digest`` is a 128-bit hash of the set, and ``n_shared`` is the number of
    shingles that also occur in other documents.

    A set with too few shared shingles cannot reach the threshold and gets an empty ``shared`` array. Otherwise,
    ``shared`` lists them by ascending document frequency, and any two similar sets have their first two common shingles
    within the first ``prefix_size`` entries. ``list_cost`` estimates the cost of adding that prefix to the inverted
    index and sorting the posting lists.
    """
    blocks = Blocks(documents)
    # Truncated keys can collide and overcount a frequency. This is safe because all sets still use the same ordering.
    key_mask = blocks.key_mask(spare_bits=6)

    def count_doc_frequencies(block: pa.Table) -> list[PartialAggregate]:
        shingles = _BlockShingles.of(block, shingle_size)
        release_memory()
        return [
            PartialAggregate(
                shingles.hashes & key_mask, [np.bincount(shingles.shingle)]
            )
        ]

    def summarize_block(block: pa.Table, totals: GlobalAggregates) -> pa.Table:
        summary = _summarize_shingle_sets(
            block["doc_id"],
            _BlockShingles.of(block, shingle_size),
            totals.figures[0][0],
            percent,
        )
        release_memory()
        return summary

    return blocks.with_totals(
        count_doc_frequencies, [np.add], summarize_block, _SHINGLE_SETS_SCHEMA
    )


class _BlockShingles(NamedTuple):
    """A block's distinct shingle hashes in ascending order, and its distinct (document, shingle) index pairs."""

    hashes: np.ndarray
    document: np.ndarray
    shingle: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, shingle_size: int) -> _BlockShingles:
        chunks = (
            _hash_shingles(words, shingle_size)
            for words in Words.in_pieces(block["text"], WHITESPACE_TABLE)
        )
        hashes, counts = map(np.concatenate, zip(*chunks))
        hashes, shingle_indices = arrays.unique_with_inverse(hashes)
        pairs = arrays.distinct(
            arrays.parent_indices(counts).astype(np.int64) << 32 | shingle_indices
        )
        return cls(hashes, (pairs >> 32).astype(np.int32), pairs.astype(np.int32))


def _hash_shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the shingle count per text."""
    pad_counts = np.maximum(shingle_size - words.counts, 0)
    padded = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.counts), pad_counts), 0
    )
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= arrays.GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.counts - shingle_size + 1, np.sign(words.counts))
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.counts + pad_counts)[:-1], counts
    )
    return arrays.mix64(rolling_hashes[starts]), counts


def _summarize_shingle_sets(
    doc_ids: pa.ChunkedArray,
    shingles: _BlockShingles,
    frequencies: np.ndarray,
    percent: int,
) -> pa.Table:
    doc_indices = shingles.document
    hashes = shingles.hashes[shingles.shingle]
    doc_freq = frequencies[shingles.shingle]
    size = np.bincount(doc_indices, minlength=len(doc_ids))
    digest = np.zeros((2, len(size)), np.uint64)
    np.add.at(digest[0], doc_indices, hashes)
    np.add.at(digest[1], doc_indices, arrays.mix64(hashes))

    n_shared = np.bincount(doc_indices[doc_freq > 1], minlength=len(size))
    slack = n_shared + (-percent * size // 100)
    shared_lengths = np.where(slack >= 0, n_shared, 0)
    shared = np.flatnonzero((doc_freq > 1) & (shared_lengths[doc_indices] > 0))
    shared = shared[np.lexsort([doc_freq[shared], doc_indices[shared]])]
    prefix_size = np.minimum(slack + 2, shared_lengths).clip(0)
    prefix = shared[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(shared_lengths)[:-1], prefix_size
        )
    ]
    list_cost = np.bincount(
        doc_indices[prefix], 1 + np.ceil(np.log2(doc_freq[prefix])), len(size)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": size,
            "digest": arrays.binary_array(
                digest.T.copy().reshape(-1), 16 * np.arange(len(size) + 1)
            ),
            "n_shared": n_shared,
            "list_cost": list_cost.astype(np.int64),
            "prefix_size": prefix_size.astype(np.int32),
            "shared": arrays.list_array(hashes[shared].view(np.int64), shared_lengths),
        }
    )
