"""Utilities for packing batches of texts into a single byte array and splitting them into words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    pair_hash,
    concat_ranges,
    mix64,
    slices_by_size,
)

SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Words are separated by ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 16

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Word splitting needs about ten times the text size in memory, so large batches are processed in chunks of this size.
_PIECE_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is suited to short rows. With it, a batch of texts takes tens of megabytes, and each task holds
    several off-heap copies.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def select_doc_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes, and any extra columns.

    Rows with a null id are dropped, and null texts become empty. Also applies :func:`limit_arrow_batch_size` to the
    session.
    """
    limit_arrow_batch_size(documents.sparkSession)
    text = F.expr("binary(nvl(string(text), '')) AS text")
    return documents.select(
        F.expr("bigint(doc_id) AS doc_id"), text, *extra_columns
    ).filter("doc_id IS NOT NULL")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def assign_fold(doc_id: str, n_folds: int) -> Column:
    """Assign a deterministic fold from 0 to ``n_folds - 1``: the CRC-32 of the decimal id, modulo ``n_folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n_folds


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Rebatch rows, in order, to at most ``limit`` bytes of ``text``. An oversized text gets its own batch."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        for row_slice in slices_by_size(sizes, limit // 8):
            size = int(sizes[row_slice].sum())
            if buffered and buffered_bytes + size > limit:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[row_slice])
            buffered_bytes += size
    if buffered:
        yield pa.Table.from_batches(buffered)


def concat_texts(
    texts: pa.Array | pa.ChunkedArray, separator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``separator``, and return the byte string and their offsets."""
    lengths = pc.binary_length(texts).to_numpy() + len(separator)
    return separator.join(
        [*texts.to_numpy(zero_copy_only=False), b""]
    ), lengths_to_offsets(lengths)


def string_hashes(strings: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each non-null byte string."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    padded = np.frombuffer(b"".join([data, bytes(8)]), np.uint8)
    return Words(
        padded, offsets[:-1], np.diff(offsets), np.ones(len(strings), np.int64)
    ).hashes()


class Words(NamedTuple):
    """The words in a batch of texts, stored as offsets and lengths into ``data``, with a word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
        """Split non-null byte strings into words using ``WHITESPACE_TABLE`` or ``ALPHANUMERIC_TABLE``."""
        joined, offsets = concat_texts(texts, b" ")
        data = np.frombuffer(
            b"".join([b" ", joined.translate(translation_table), b" " * 8]), np.uint8
        )
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.diff(np.searchsorted(starts, offsets + 1)),
        )

    @classmethod
    def in_pieces(
        cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes
    ) -> Iterator[Words]:
        """Like :meth:`of`, but yield one result per chunk of consecutive whole texts."""
        for row_slice in slices_by_size(
            pc.binary_length(texts).to_numpy() + ROW_BYTES, _PIECE_BYTES
        ):
            yield cls.of(texts[row_slice], translation_table)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self.data != SPACE], lengths_to_offsets(self.lengths)
        )

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = pair_hash(self.lengths, self.beginnings(8))
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            n_chunks = (self.lengths[long_words] - 1) // 8
            word_indices = long_words[parent_indices(n_chunks)]
            offsets = 8 * concat_ranges(np.ones_like(n_chunks), n_chunks)
            chunks = self._read(
                self.starts[word_indices] + offsets,
                np.minimum(self.lengths[word_indices] - offsets, 8),
            )
            hashes[long_words] += np.add.reduceat(
                pair_hash(mix64(chunks), offsets), lengths_to_offsets(n_chunks)[:-1]
            )
        return hashes

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_view[starts] & _LOW_BYTE_MASKS[sizes]
