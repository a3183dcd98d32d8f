"""Write and read a corpus as range-coded token ids.

The output is Parquet, so Spark can commit it to any storage backend and recover from task failures. Read in file name
order, the documents are sorted by ascending id. Each row is a *segment* of whole documents::

    part, segment    the row's position in that order
    doc_ids          the ids of its documents
    n_tokens         the token count per document, including the end-of-text token
    blocks           the concatenated token ids, encoded as :mod:`pollhouse.llm.range_coder` blocks
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.llm import arrays
from pollhouse.llm.blocks import total_bytes
from pollhouse.llm.memory import with_memory_release
from pollhouse.llm.range_coder import decode_blocks, encode_blocks
from pollhouse.llm.text import select_doc_texts, rebatch_by_text_bytes
from pollhouse.llm.tokenizing import MemoizingTokenizer
from pollhouse.operators.cumulative import add_preceding_sums
from pollhouse.operators.lookup import broadcast_if_small
from pollhouse.storage.files import escape_glob

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SEGMENT_BYTES = 8 * 2**20
_TOKENIZE_BYTES = 4 * 2**20

_SEGMENT_SCHEMA = (
    "segment int, doc_ids array<long>, n_tokens array<long>, blocks array<binary>"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    block_ids: int = 2048,
    file_bytes: int = 32 * 2**20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to the new directory ``path``.

    ``tokenizer_file`` is a JSON definition for the ``tokenizers`` library and defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``. Only the driver needs access to it. Each output file covers about ``file_bytes`` of text, and
    each block holds at most ``block_ids`` token ids.

    A null or empty text yields only ``end_id``, and a long text spans multiple blocks. Invalid UTF-8 is replaced with
    U+FFFD. Rows with a null ``doc_id`` are dropped. Rows with the same ``doc_id`` are all written, sorted by text.
    Empty input produces a directory with no segments.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    shared = documents.sparkSession.sparkContext.broadcast(
        {"settings": (tokenizer_json, end_id)}
    )
    texts = select_doc_texts(
        documents.selectExpr("doc_id", "make_valid_utf8(string(text)) AS text")
    )
    segments = (
        texts.repartitionByRange(
            max(1, ceil(total_bytes(select_doc_texts(documents)) / file_bytes)),
            "doc_id",
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            with_memory_release(_encode_segments, shared, block_ids), _SEGMENT_SCHEMA
        )
    )
    segments.withColumn("part", F.spark_partition_id()).write.parquet(
        path, compression="none"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by :func:`write_tokens`. A corrupt block fails the job.

    Each row has ``doc_id``, ``start`` (its offset in the global token sequence), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(
        escape_glob(path)
    )
    sizes = segments.selectExpr(
        "part", "segment", "aggregate(n_tokens, 0L, (total, n) -> total + n) AS size"
    )
    offsets = add_preceding_sums(
        sizes, [], ["part", "segment"], F.shiftright("part", 10), {"start": "size"}
    )
    segments_with_offsets = segments.join(
        broadcast_if_small(offsets), ["part", "segment"]
    )
    return segments_with_offsets.mapInArrow(
        with_memory_release(_decode_segments), _DOCUMENT_SCHEMA
    )


def _encode_segments(
    shared: Broadcast, block_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the tokenizer there preserves its cache.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = MemoizingTokenizer(*shared.value["settings"])
    tokenizer = shared.value["tokenizer"]
    for segment_index, rows in enumerate(
        rebatch_by_text_bytes(batches, _SEGMENT_BYTES)
    ):
        chunks = rebatch_by_text_bytes(rows.to_batches(), _TOKENIZE_BYTES)
        ids, n_tokens = map(
            np.concatenate, zip(*(tokenizer.encode(chunk["text"]) for chunk in chunks))
        )
        blocks = encode_blocks(
            [ids[start : start + block_ids] for start in range(0, len(ids), block_ids)]
        )
        yield pa.record_batch(
            {
                "segment": pa.array([segment_index], pa.int32()),
                "doc_ids": arrays.list_array(rows["doc_id"].to_numpy(), [len(rows)]),
                "n_tokens": arrays.list_array(n_tokens, [len(rows)]),
                "blocks": [blocks],
            }
        )


def _decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        ids = np.concatenate(decode_blocks(segment["blocks"]))
        offsets = arrays.lengths_to_offsets(segment["n_tokens"])
        if len(ids) != offsets[-1]:
            raise ValueError(
                f"a segment of part {segment['part']} holds {len(ids)} ids instead of {offsets[-1]}"
            )
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"],
                "start": segment["start"] + offsets[:-1],
                "n_tokens": segment["n_tokens"],
                "ids": arrays.binary_array(ids.astype("<u4", copy=False), 4 * offsets),
            }
        )
