"""Partition a corpus into task-sized blocks and compute corpus-wide aggregates for each block's keys.

Counting n-grams with one Spark row per occurrence shuffles many times the size of the corpus. Instead, each block
pre-aggregates its keys and sends them as packed arrays, one per shard (a range of key values). The task that owns a
shard merges the partial aggregates and returns only the totals, in request order. Each key reaches that task once per
block regardless of its frequency, so hot keys cause no skew.

Block and shard assignments depend only on the data, so failed tasks can safely be recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData

from pollhouse.llm.arrays import distinct, lengths_to_offsets, pack, runs, mix64, unpack
from pollhouse.llm.text import ROW_BYTES, select_doc_texts, rebatch_by_text_bytes

BLOCK_BYTES = 8 * 2**20

_REQUEST_SCHEMA = "shard int, block int, tally int, keys binary, figures array<binary>"
_RESPONSE_SCHEMA = "block int, shard int, tally int, figures array<binary>"


class PartialAggregate(NamedTuple):
    """A block's 64-bit hash keys in ascending order, with columns of integer values aligned to them."""

    keys: np.ndarray
    figures: Sequence[np.ndarray]


class GlobalAggregates(NamedTuple):
    """Corpus-wide aggregates for one block's keys.

    Attributes:
        figures: The value columns of each partial aggregate, reduced over all blocks.
        census: If requested, the corpus-wide sum of the first aggregate's first column and the number of distinct keys
            that contribute to it.
    """

    figures: list[list[np.ndarray]]
    census: Sequence[int] | None


class Blocks:
    """Documents hash-partitioned by ``doc_id`` into blocks of about ``block_bytes`` or less.

    Callbacks receive each block as a table of ``doc_id``, ``text`` and ``extra_columns``, sorted by ascending id.
    Rows with a null id are dropped, null texts are treated as empty, and rows are deduplicated by id, keeping the
    lexicographically greatest text.
    """

    def __init__(
        self,
        documents: DataFrame,
        *extra_columns: Column,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        texts = select_doc_texts(documents, *extra_columns)
        self.total_bytes = total_bytes(texts)
        self.count = max(
            ceil(self.total_bytes / block_bytes), shuffle_partitions(texts)
        )
        parts = texts.mapInArrow(
            partial(_compress_block_parts, self.count), "block int, part binary"
        )
        self._parts = _group_one_per_partition(parts, "block", self.count)

    def key_mask(self, spare_bits: int) -> np.uint64:
        """Return a mask of enough high bits to keep a hash's collision probability below ``2 ** -spare_bits``."""
        dropped_bits = max(0, 64 - max(self.total_bytes.bit_length(), 20) - spare_bits)
        return np.uint64(2**64 - 2**dropped_bits)

    def with_totals(
        self,
        count: Callable[[pa.Table], Iterable[PartialAggregate]],
        reducers: Sequence[np.ufunc],
        func: Callable[[pa.Table, GlobalAggregates], pa.Table],
        schema: str,
        with_census: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block and the corpus-wide aggregates for its keys.

        ``count`` yields a block's partial aggregates. ``reducers`` has one ufunc per value column, such as ``np.add``.
        """
        requests = self._parts.applyInArrow(
            _wrap_block_function(partial(_ask, count, self.count)), _REQUEST_SCHEMA
        )
        shards = _group_one_per_partition(requests, "shard", self.count)
        responses = shards.applyInArrow(
            lambda group: _aggregate_shard(reducers, group), _RESPONSE_SCHEMA
        )
        if with_census:
            stats = shards.applyInArrow(
                lambda group: _compute_shard_stats(group), "total long, keys long"
            )
            responses = responses.withColumn(
                "census", stats.selectExpr("array(sum(total), sum(keys))").scalar()
            )
        return self.with_rows(
            responses, lambda block, group: func(block, _merge_responses(group)), schema
        )

    def with_rows(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the blocks with ``df`` on ``block`` and apply ``func`` to each block and its matching rows."""
        cogrouped = self._parts.cogroup(
            _group_one_per_partition(df, "block", self.count)
        )
        return cogrouped.applyInArrow(
            lambda parts, block_rows: func(_decompress_block(parts), block_rows), schema
        )


def assign_blocks(doc_ids: np.ndarray, blocks: int) -> np.ndarray:
    """Return the block id of each document."""
    return (mix64(doc_ids) % blocks).astype(np.int32)


def total_bytes(texts: DataFrame) -> int:
    """Return the total row size in bytes of a DataFrame with a non-null ``text`` column."""
    return texts.selectExpr(f"nvl(sum(octet_length(text) + {ROW_BYTES}L), 0)").first()[
        0
    ]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_one_per_partition(
    df: DataFrame, number: str, num_groups: int
) -> GroupedData:
    """Group by a column of ids below ``num_groups``, with one group per partition.

    Hash partitioning so few keys would assign several groups to some tasks.
    """
    return df.repartitionById(num_groups, number).groupBy(number)


def _shard_slices(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Split sorted 64-bit hashes into equal-width key ranges. Empty input still yields one empty slice."""
    shard_ids = (keys >> 32) * shards >> 32
    for start, length in zip(*runs(shard_ids)):
        yield int(shard_ids[start]), slice(start, start + length)
    if not len(keys):
        yield 0, slice(0)


def _pack_deltas(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_deltas(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64))


def _compress_block_parts(
    blocks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split batches by block and compress each part.

    Zstandard compresses prose to half the size that Spark's shuffle codec does.
    """
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    for chunk in rebatch_by_text_bytes(batches, 2 * BLOCK_BYTES):
        block_ids = assign_blocks(chunk["doc_id"].to_numpy(), blocks)
        order = np.argsort(block_ids)
        block_ids = block_ids[order]
        chunk = chunk.take(order)
        parts = []
        starts, lengths = runs(block_ids)
        for start, length in zip(starts, lengths):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_table(chunk.slice(start, length))
            parts.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"block": block_ids[starts], "part": parts})


def _decompress_block(parts: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    rows = pa.concat_tables(
        pa.ipc.open_stream(part.as_buffer(), options=options).read_all()
        for part in parts["part"]
    )
    tie_breakers = [(name, "descending") for name in rows.column_names[1:]]
    order = pc.sort_indices(rows, [("doc_id", "ascending"), *tie_breakers]).to_numpy()
    return rows.take(order[runs(rows["doc_id"].to_numpy()[order])[0]])


def _wrap_block_function(
    func: Callable[[int, pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    return lambda parts: func(parts["block"][0].as_py(), _decompress_block(parts))


def _ask(
    count: Callable[[pa.Table], Iterable[PartialAggregate]],
    shards: int,
    number: int,
    block: pa.Table,
) -> pa.Table:
    rows = [
        (
            shard,
            number,
            agg_id,
            _pack_deltas(agg.keys[key_slice]),
            [pack(column[key_slice]) for column in agg.figures],
        )
        for agg_id, agg in enumerate(count(block))
        for shard, key_slice in _shard_slices(agg.keys, shards)
    ]
    return _build_message_table(rows, "shard", "block", "tally", "keys", "figures")


def _aggregate_shard(reducers: Sequence[np.ufunc], requests: pa.Table) -> pa.Table:
    rows = []
    for agg_id in requests["tally"].unique():
        agg_requests = requests.filter(pc.equal(requests["tally"], agg_id)).to_pylist()
        keys = [_unpack_deltas(request["keys"]) for request in agg_requests]
        offsets = lengths_to_offsets([len(part) for part in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        starts, lengths = runs(keys[order])
        columns = []
        for index, reducer in enumerate(reducers):
            values = np.concatenate(
                [unpack(request["figures"][index]) for request in agg_requests]
            )
            values[order] = np.repeat(reducer.reduceat(values[order], starts), lengths)
            columns.append(values)
        for request, start, end in zip(agg_requests, offsets, offsets[1:]):
            totals = [pack(column[start:end]) for column in columns]
            rows.append((request["block"], request["shard"], request["tally"], totals))
    return _build_message_table(rows, "block", "shard", "tally", "figures")


def _compute_shard_stats(requests: pa.Table) -> pa.Table:
    total, keys = 0, [np.zeros(0, np.uint64)]
    for request in requests.filter(pc.equal(requests["tally"], 0)).to_pylist():
        counts = unpack(request["figures"][0])
        total += int(counts.sum())
        keys.append(_unpack_deltas(request["keys"])[counts != 0])
    return pa.table({"total": [total], "keys": [len(distinct(np.concatenate(keys)))]})


def _build_message_table(rows: list[tuple], *names: str) -> pa.Table:
    columns = (
        pa.array(column, pa.int32() if isinstance(column[0], int) else None)
        for column in zip(*rows)
    )
    return pa.table(dict(zip(names, columns)))


def _merge_responses(responses: pa.Table) -> GlobalAggregates:
    responses = responses.sort_by([("tally", "ascending"), ("shard", "ascending")])
    packed = responses["figures"].to_pylist()
    totals = [
        [
            np.concatenate([unpack(part) for part in column])
            for column in zip(*packed[start : start + length])
        ]
        for start, length in zip(*runs(responses["tally"].to_numpy()))
    ]
    return GlobalAggregates(
        totals,
        responses["census"][0].as_py() if "census" in responses.column_names else None,
    )
