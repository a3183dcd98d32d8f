"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A corpus is too large for one suffix array, so the text is partitioned across many, keeping identical windows together:

1. A window's *anchor* is its minimizer, the smallest hash among its short substrings. Identical windows have the same
   anchor, and adjacent windows usually do. A window whose anchor occurs only once in the corpus has no duplicates.
2. Every other anchor is assigned a *bucket* (the ``home`` column), identified by one of the text chunks containing it.
   Adjacent windows in the same bucket are shuffled as one passage.
3. The passages of a few buckets share a suffix array, in which identical windows are adjacent.
4. Hot anchors are salted across many suffix arrays. Each array emits only its first occurrence of a window,
   and those are deduplicated in a second pass.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.llm import arrays
from pollhouse.llm.blocks import Blocks, PartialAggregate, assign_blocks
from pollhouse.llm.suffix_array import suffix_array
from pollhouse.llm.text import concat_texts, rebatch_by_text_bytes

_ANCHOR_BYTES = 24
_STRETCH_BYTES = 2048
_STRIP_BYTES = 2**15
_SUFFIX_ARRAY_BYTES = 2**20

_PASSAGES_SCHEMA = "home long, is_salted boolean, doc_id long, start long, text binary"
_REPEATS_SCHEMA = (
    "block int, doc_id long, starts array<long>, length long, undecided binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame, length: int = 50, salt_threshold: int = 128
) -> DataFrame:
    """Remove each byte in a window of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Texts are treated as UTF-8 bytes. Windows never cross documents and are all compared against the original input.
    The result has one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the ``kept``
    bytes. A range boundary may split a multi-byte character. ``salt_threshold`` is the occurrence count above which an
    anchor is salted; it never changes the result.

    Nothing is removed from texts that are null, empty or shorter than a window. Repeats within one document are kept.
    Rows with a null id are dropped, and rows that share an id are deduplicated, keeping the greatest text. Empty input
    yields no rows.
    """
    blocks = Blocks(documents)
    get_anchors = partial(_Anchors.of, length, blocks.key_mask(spare_bits=8))
    passages = blocks.with_totals(
        lambda block: [get_anchors(block).tally()],
        [np.add, np.minimum],
        lambda block, totals: _extract_candidate_passages(
            block, get_anchors(block), *totals.figures[0], length, salt_threshold
        ),
        _PASSAGES_SCHEMA,
    )
    candidates = (
        passages.repartition(blocks.count, "home")
        .sortWithinPartitions("home")
        .mapInArrow(partial(_compare_passages, length, blocks.count), _REPEATS_SCHEMA)
    )
    window_spec = Window.partitionBy(
        "undecided", F.expr("if(undecided IS NULL, doc_id, 0)")
    )
    repeats = candidates.withColumn("first_id", F.min("doc_id").over(window_spec))
    repeats = repeats.filter("undecided IS NULL OR doc_id > first_id")
    return blocks.with_rows(
        repeats.selectExpr("block", "doc_id", "explode(starts) AS start", "length"),
        _remove_ranges,
        _RESULT_SCHEMA,
    )


class _Anchors(NamedTuple):
    """A block's runs of windows that share an anchor and a text chunk (``stretch``). ``anchor`` indexes ``keys``."""

    data: np.ndarray
    offsets: np.ndarray
    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    stretch: np.ndarray
    keys: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, length: int, key_mask: np.uint64, block: pa.Table) -> _Anchors:
        text_bytes, offsets = concat_texts(block["text"])
        data = np.frombuffer(text_bytes + bytes(length), np.uint8)
        changes, hashes = _find_anchor_changes(data, length)
        n_chunks = -(-np.diff(offsets) // _STRETCH_BYTES)
        chunk_starts = (
            np.repeat(offsets[:-1], n_chunks)
            + arrays.concat_ranges(0 * n_chunks, n_chunks) * _STRETCH_BYTES
        )
        window_ends = np.maximum(offsets[:-1], offsets[1:] - length + 1)
        bounds = arrays.distinct(
            np.concatenate([changes, chunk_starts, window_ends, offsets[-1:]])
        )

        doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        valid_idx = np.flatnonzero(bounds[:-1] < window_ends[doc_idx])
        doc_idx = doc_idx[valid_idx]
        start = bounds[valid_idx]
        doc_id = block["doc_id"].to_numpy()[doc_idx]
        chunk_hash = (
            arrays.pair_hash(doc_id, (start - offsets[doc_idx]) // _STRETCH_BYTES) >> 32
        )
        keys = (
            arrays.mix64(hashes[np.searchsorted(changes, start, "right") - 1])
            & key_mask
        )
        return cls(
            data,
            offsets,
            doc_idx,
            start,
            np.diff(bounds)[valid_idx],
            chunk_hash,
            *arrays.unique_with_inverse(keys),
        )

    def tally(self) -> PartialAggregate:
        """Return each anchor's occurrence count and the minimum hash of the chunks containing it."""
        min_chunk_hash = np.full(len(self.keys), 2**32, np.uint64)
        np.minimum.at(min_chunk_hash, self.anchor, self.stretch)
        return PartialAggregate(self.keys, [np.bincount(self.anchor), min_chunk_hash])


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of windows whose anchor differs from the previous window's."""
    byte_hashes = arrays.mix64(np.arange(1, 257))
    positions = []
    hashes = []
    for start in range(0, len(data) - length + 1, _STRIP_BYTES):
        strip = byte_hashes.take(data[start : start + _STRIP_BYTES + length - 1])
        size = min(_ANCHOR_BYTES, length)
        ngram_hashes = _sliding_reduce(
            strip,
            size,
            lambda left, right: (left ^ left >> 29) * arrays.GOLDEN_GAMMA + right,
        )
        min_hashes = _sliding_reduce(ngram_hashes, length - size + 1, np.minimum)
        changes = arrays.runs(min_hashes)[0]
        positions.append(changes + start)
        hashes.append(min_hashes[changes])
    positions = np.concatenate(positions)
    hashes = np.concatenate(hashes)
    changes = arrays.runs(hashes)[0]
    return positions[changes], hashes[changes]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_candidate_passages(
    block: pa.Table,
    anchors: _Anchors,
    counts: np.ndarray,
    buckets: np.ndarray,
    length: int,
    salt_threshold: int,
) -> pa.Table:
    """Extract the text of potentially duplicate windows, splitting it where the salted bucket changes."""
    run_idx = np.flatnonzero(counts[anchors.anchor] > 1)
    anchor = anchors.anchor[run_idx]
    doc_idx = anchors.document[run_idx]
    n_windows = anchors.windows[run_idx]
    n_salts = 2 ** np.ceil(np.log2(counts[anchor] / salt_threshold)).clip(0).astype(
        np.uint64
    )
    bucket = arrays.pair_hash(
        buckets[anchor], n_salts + anchors.stretch[run_idx] % n_salts
    ).view(np.int64)
    first = arrays.runs(
        bucket, doc_idx, run_idx - np.arange(len(run_idx)), anchors.stretch[run_idx]
    )[0]
    starts = anchors.start[run_idx][first]
    sizes = np.add.reduceat(n_windows, first) + length - 1
    return pa.table(
        {
            "home": bucket[first],
            "is_salted": n_salts[first] > 1,
            "doc_id": block["doc_id"].take(doc_idx[first]),
            "start": starts - anchors.offsets[doc_idx[first]],
            "text": pa.array(
                [
                    anchors.data[pos : pos + size].tobytes()
                    for pos, size in zip(starts, sizes)
                ],
                pa.binary(),
            ),
        }
    )


def _compare_passages(
    length: int, blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate ranges, plus first occurrences of salted windows with their bytes in ``undecided``."""

    def build_batch(
        doc_ids: np.ndarray, starts: pa.Array, sizes: np.ndarray, undecided: pa.Array
    ) -> pa.RecordBatch:
        columns = [assign_blocks(doc_ids, blocks), doc_ids, starts, sizes, undecided]
        return pa.record_batch(
            columns, names=["block", "doc_id", "starts", "length", "undecided"]
        )

    def build_duplicates_batch(
        doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.RecordBatch:
        starts = arrays.list_array(starts, np.ones_like(starts))
        return build_batch(doc_ids, starts, sizes, pa.nulls(len(sizes), pa.binary()))

    for passages in _rebatch_by_bucket(batches):
        is_duplicate = _is_duplicate_passage(passages)
        duplicates = passages.filter(is_duplicate)
        passages = passages.filter(~is_duplicate)
        sizes = pc.binary_length(duplicates["text"]).to_numpy().astype(np.int64)
        yield build_duplicates_batch(
            duplicates["doc_id"].to_numpy(), duplicates["start"].to_numpy(), sizes
        )

        text_bytes, offsets = concat_texts(passages["text"], b"\0")
        data = np.frombuffer(text_bytes, np.uint8)
        row_idx = arrays.parent_indices(np.diff(offsets))
        doc_id = passages["doc_id"].to_numpy()[row_idx]
        shift = (passages["start"].to_numpy() - offsets[:-1])[row_idx]
        windows = suffix_array(data)
        windows = windows[windows + length < offsets[row_idx[windows] + 1]]
        window_view = np.ndarray(len(data) - length, f"S{length}", data, strides=1)
        first, counts = arrays.runs(window_view[windows])
        is_repeat = doc_id[windows] > np.repeat(
            np.minimum.reduceat(doc_id[windows], first), counts
        )
        starts, ends = arrays.merge_intervals(
            windows[is_repeat], windows[is_repeat] + length
        )
        yield build_duplicates_batch(
            doc_id[starts], starts + shift[starts], ends - starts
        )

        is_undecided = ~is_repeat & passages["is_salted"].to_numpy()[row_idx[windows]]
        windows, (first, counts) = windows[is_undecided], arrays.runs(
            arrays.parent_indices(counts)[is_undecided]
        )
        sizes = np.full(len(first), length)
        undecided = arrays.binary_array(
            window_view[windows[first]].view(np.uint8), arrays.lengths_to_offsets(sizes)
        )
        yield build_batch(
            doc_id[windows[first]],
            arrays.list_array(windows + shift[windows], counts),
            sizes,
            undecided,
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch passages sorted by bucket into one table per suffix array, without splitting a bucket."""
    pending = []
    for table in rebatch_by_text_bytes(batches, _SUFFIX_ARRAY_BYTES):
        table = pa.concat_tables([*pending, table])
        last_bucket_start = arrays.runs(table["home"].to_numpy())[0][-1]
        if last_bucket_start:
            yield table[:last_bucket_start]
        pending = [table[last_bucket_start:]]
    yield from pending


def _is_duplicate_passage(passages: pa.Table) -> np.ndarray:
    """Flag passages identical to one with a smaller ``doc_id``. Only the earlier one is needed in the suffix array."""
    text_ids = passages["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_id = passages["doc_id"].to_numpy()
    min_doc_id = np.full(len(text_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, text_ids, doc_id)
    return doc_id > min_doc_id[text_ids]


def _remove_ranges(block: pa.Table, repeats: pa.Table) -> pa.Table:
    text_bytes, offsets = concat_texts(block["text"], b"\0")
    doc_idx = np.searchsorted(block["doc_id"].to_numpy(), repeats["doc_id"].to_numpy())
    starts = offsets[doc_idx] + repeats["start"].to_numpy()
    starts, ends = arrays.merge_intervals(starts, starts + repeats["length"].to_numpy())
    doc_idx = np.searchsorted(offsets, starts, "right") - 1

    span_lengths = np.diff(
        np.stack([starts, ends], axis=1).reshape(-1), prepend=0, append=len(text_bytes)
    )
    keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    keep_mask[offsets[1:] - 1] = False
    n_bytes = np.diff(offsets) - 1
    n_kept = n_bytes - np.bincount(doc_idx, ends - starts, len(block)).astype(np.int64)
    removed = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": n_bytes,
            "removed": arrays.list_array(
                removed, np.bincount(doc_idx, minlength=len(block))
            ),
            "kept": arrays.binary_array(
                np.frombuffer(text_bytes, np.uint8)[keep_mask],
                arrays.lengths_to_offsets(n_kept),
            ),
        }
    )
