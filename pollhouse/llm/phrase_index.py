"""Build a positional inverted index of a corpus and search it for benchmark passages.

The index is a Parquet table of segments, each covering a few megabytes of documents with its own terms and postings.
A frequent term's posting list is therefore split across all segments, and neither indexing nor searching shuffles any
text. Once written, the index can be queried with any number of benchmarks without rereading the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm import arrays
from pollhouse.llm.blocks import BLOCK_BYTES, total_bytes
from pollhouse.llm.memory import with_memory_release
from pollhouse.llm.text import (
    ALPHANUMERIC_TABLE,
    Words,
    select_doc_texts,
    rebatch_by_text_bytes,
)
from pollhouse.storage.files import escape_glob
from pollhouse.storage.scratch import checkpoint

# Windows are intersected in slices whose shortest posting lists total this many postings.
_SLICE_POSTINGS = 2**18

_SEGMENTS_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, term_sizes binary, postings binary"
_MATCH_TYPE = "struct<start: long, end: long, item_id: string, is_exact: boolean>"
_MATCHES_SCHEMA = (
    f"segment long, row long, doc_id long, n_words long, matches array<{_MATCH_TYPE}>"
)


def build_index(
    documents: DataFrame, path: str, segment_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Write a positional index of ``text`` to the new directory ``path`` and return the index read back from it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no words.
    Rows with a null ``doc_id`` are dropped, and rows with a duplicate ``doc_id`` are indexed separately.
    """
    segments = select_doc_texts(documents).mapInArrow(
        with_memory_release(_index_segments, segment_bytes), _SEGMENTS_SCHEMA
    )
    segments.withColumn("segment", F.monotonically_increasing_id()).write.parquet(
        path, compression="zstd"
    )
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`build_index`."""
    return spark.read.schema(f"{_SEGMENTS_SCHEMA}, segment long").parquet(
        escape_glob(path)
    )


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    pass_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Find where documents contain ``window`` consecutive words of a benchmark item, or all of a shorter item.

    ``benchmark`` has ``item_id`` and ``text`` columns. It is broadcast in chunks of about ``pass_bytes``, with one
    index scan per chunk. The result has one row per indexed row: ``doc_id``, ``n_words``, ``n_hit`` (words in exact
    matches) and ``matches``, the maximal word ranges covered by each item's windows. A match that is not ``is_exact``
    is a minimal span containing a window's words in order, with 1 to ``slop`` other words in between.

    Items without words match nothing. Duplicate items and items that share an id are all searched for, and an item
    without an id matches under a null id. An empty benchmark yields no matches, and an empty index yields no rows.
    """
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "binary(nvl(string(text), '')) AS text"
    ).distinct()
    n_passes = max(1, ceil(total_bytes(items) / pass_bytes))
    pass_results = []
    for pass_id in range(n_passes):
        pass_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_id}"
        ).toArrow()
        windows = index.sparkSession.sparkContext.broadcast(
            _BenchmarkWindows.of(pass_items, window)._asdict()
        )
        pass_results.append(
            checkpoint(
                index.mapInArrow(
                    with_memory_release(_search_segments, windows, slop),
                    _MATCHES_SCHEMA,
                )
            )
        )
        windows.destroy()
    n_hit_sql = """aggregate(
        filter(matches, match -> match.is_exact),
        (0L AS words, 0L AS upto),
        (seen, match) -> (
            seen.words + greatest(match.end - greatest(match.start, seen.upto), 0) AS words,
            greatest(seen.upto, match.end) AS upto
        )
    ).words"""
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("segment", "row", "doc_id", "n_words")
        .agg(F.expr("sort_array(flatten(collect_list(matches))) AS matches"))
        .selectExpr("doc_id", "n_words", f"{n_hit_sql} AS n_hit", "matches")
    )


def _index_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_build_segment, rebatch_by_text_bytes(batches, segment_bytes))


def _build_segment(chunk: pa.Table) -> pa.RecordBatch:
    """Build one segment. Postings are encoded as ``term * words + position``, so all lists fit one sorted array."""
    strings, counts = zip(
        *(
            (words.strings(), words.counts)
            for words in Words.in_pieces(chunk["text"], ALPHANUMERIC_TABLE)
        )
    )
    encoded = pa.concat_arrays(strings).dictionary_encode()
    del strings
    postings = encoded.indices.to_numpy() * np.int64(len(encoded))
    postings += np.arange(len(encoded), dtype=np.int32)
    postings.sort()
    postings[1:] = np.diff(postings)
    return pa.record_batch(
        {
            "doc_ids": arrays.list_array(chunk["doc_id"].to_numpy(), [len(chunk)]),
            "n_words": arrays.list_array(np.concatenate(counts), [len(chunk)]),
            "terms": pc.binary_join(
                arrays.list_array(encoded.dictionary, [len(encoded.dictionary)]), b""
            ),
            "term_sizes": [
                arrays.pack(pc.binary_length(encoded.dictionary).to_numpy())
            ],
            "postings": [arrays.pack(postings)],
        }
    )


class _BenchmarkWindows(NamedTuple):
    """A benchmark's sliding windows, one per row: the item, and each word's index in ``terms`` and window offset.

    Items shorter than a window are padded by repeating their last word at the same offset.
    """

    item_ids: pa.Array
    terms: pa.Array
    item: np.ndarray
    term: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> _BenchmarkWindows:
        words = Words.of(items["text"], ALPHANUMERIC_TABLE)
        encoded = words.strings().dictionary_encode()
        counts = np.maximum(words.counts - window_size + 1, np.sign(words.counts))
        item = arrays.parent_indices(counts)
        start = arrays.concat_ranges(
            arrays.lengths_to_offsets(words.counts)[:-1], counts
        )
        offset = np.minimum(
            np.arange(window_size), words.counts[item, None] - 1
        ).astype(np.int16)
        term = encoded.indices.to_numpy()[start[:, None] + offset]
        return cls(
            items["item_id"].combine_chunks(), encoded.dictionary, item, term, offset
        )


class _SegmentSearcher:
    """Searches one segment's posting lists for benchmark windows. ``base`` is each term's posting for position 0."""

    def __init__(self, segment: dict, windows: _BenchmarkWindows, slop: int) -> None:
        self.windows, self.slop = windows, slop
        postings = np.cumsum(arrays.unpack(segment["postings"]))
        self.words = len(postings)
        self.postings = np.concatenate([[-(2**62)], postings, [2**62]])
        term_offsets = arrays.lengths_to_offsets(arrays.unpack(segment["term_sizes"]))
        terms = arrays.binary_array(
            np.frombuffer(segment["terms"], np.uint8), term_offsets
        )
        local_term_ids = (
            pc.index_in(windows.terms, value_set=terms).fill_null(len(terms)).to_numpy()
        )
        self.base = local_term_ids.astype(np.int64) * self.words
        self.list_start = np.searchsorted(self.postings, self.base)
        self.list_size = (
            np.searchsorted(self.postings, self.base + self.words) - self.list_start
        )

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the window index and first and last position of each minimal matching span, in bounded slices."""
        min_list_size = self.list_size[self.windows.term].min(axis=1)
        candidates = np.flatnonzero(min_list_size)
        for batch_slice in arrays.slices_by_size(
            min_list_size[candidates], _SLICE_POSTINGS
        ):
            window, column, position = self._intersect(candidates[batch_slice])
            window, first = self._walk(window, position, column, -1)
            window, last = self._walk(window, first, np.zeros_like(window), 1)
            window, first = self._walk(
                window, last, np.full_like(window, self.windows.term.shape[1] - 1), -1
            )
            within_slop = last - first <= self.windows.offset[window, -1] + self.slop
            yield window[within_slop], first[within_slop], last[within_slop]

    def _intersect(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect posting lists, rarest first. Keep rarest-term postings with all other terms near their offsets."""
        by_frequency = np.argsort(self.list_size[self.windows.term[windows]], axis=1)
        terms = np.take_along_axis(self.windows.term[windows], by_frequency, axis=1).T
        offsets = np.take_along_axis(
            self.windows.offset[windows], by_frequency, axis=1
        ).T
        row = arrays.parent_indices(self.list_size[terms[0]])
        rarest_postings = self.postings[
            arrays.concat_ranges(self.list_start[terms[0]], self.list_size[terms[0]])
        ]
        start = rarest_postings - self.base[terms[0, row]] - offsets[0, row]
        for term, offset in zip(terms[1:], offsets[1:]):
            expected = self.base[term[row]] + start + offset[row]
            within_slop = (
                self.postings[np.searchsorted(self.postings, expected - self.slop)]
                <= expected + self.slop
            )
            row, start = row[within_slop], start[within_slop]
        return windows[row], by_frequency[row, 0], start + offsets[0, row]

    def _walk(
        self,
        window: np.ndarray,
        position: np.ndarray,
        start_column: np.ndarray,
        step: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance from ``start_column`` to the window's last or first term, taking each term's nearest posting."""
        for column in range(self.windows.term.shape[1])[::step][1:]:
            base = self.base[self.windows.term[window, column]]
            target = (
                base
                + position
                + self.windows.offset[window, column]
                - self.windows.offset[window, column - step]
            )
            posting_idx = np.searchsorted(self.postings, target + (step < 0)) - (
                step < 0
            )
            position = np.where(
                (column - start_column) * step > 0,
                self.postings[posting_idx] - base,
                position,
            )
            in_bounds = (position >= 0) & (position < self.words)
            window = window[in_bounds]
            position = position[in_bounds]
            start_column = start_column[in_bounds]
        return window, position


def _search_segments(
    shared: Broadcast, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = _BenchmarkWindows(**shared.value)
    for segment in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        # Merge intervals on one axis, with a separate range per (item, is_exact) group and padding between documents.
        offsets = arrays.lengths_to_offsets(segment["n_words"])
        padded_offsets = offsets + np.arange(len(offsets))
        starts = ends = np.zeros(0, np.int64)
        for window, first, last in _SegmentSearcher(segment, windows, slop).matches():
            row = np.searchsorted(offsets, first, "right") - 1
            group_id = 2 * windows.item[window].astype(np.int64) + (
                last - first == windows.offset[window, -1]
            )
            shift = group_id * padded_offsets[-1] + row
            same_doc = last < offsets[row + 1]
            starts = np.append(starts, (shift + first)[same_doc])
            ends = np.append(ends, (shift + last + 1)[same_doc])
            starts, ends = arrays.merge_intervals(starts, ends)

        group_id, start = np.divmod(starts, padded_offsets[-1])
        row = np.searchsorted(padded_offsets, start, "right") - 1
        start -= padded_offsets[row]
        fields = [
            start,
            start + ends - starts,
            windows.item_ids.take(group_id // 2),
            group_id % 2 == 1,
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["start", "end", "item_id", "is_exact"]
        ).take(np.argsort(row))
        n_rows = len(segment["doc_ids"])
        yield pa.record_batch(
            {
                "segment": np.full(n_rows, segment["segment"]),
                "row": np.arange(n_rows),
                "doc_id": segment["doc_ids"],
                "n_words": segment["n_words"],
                "matches": arrays.list_array(
                    matches, np.bincount(row, minlength=n_rows)
                ),
            }
        )
